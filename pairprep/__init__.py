"""Collect, clean, tokenize and evaluate text-to-text training data with Apache Spark."""

__version__ = "0.1.0"
