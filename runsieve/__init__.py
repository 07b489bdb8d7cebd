"""Outlier and drift detection for logs of machine-learning training runs, on Apache Spark."""

__version__ = "0.1.0"
