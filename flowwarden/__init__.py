"""Prepare, classify and monitor large, imbalanced tables of network flows on Spark."""

__version__ = "0.1.0"
