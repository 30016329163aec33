"""DataFrame transformations. Monetary amounts use decimal types throughout."""
