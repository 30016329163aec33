"""Training, evaluation and explanation of the churn model."""
