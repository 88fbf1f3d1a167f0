"""Bike-share analytics on Spark: builds tables, reports and models from trip and station feeds."""

__version__ = "0.1.0"
