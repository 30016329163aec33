"""Seller analytics and churn early warning for online marketplaces, built on PySpark."""

__version__ = "0.1.0"
