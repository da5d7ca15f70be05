"""Spark pipelines for bank branch reviews: page parsing, sentiment analysis, topic modelling and a star schema."""

__version__ = "0.1.0"
