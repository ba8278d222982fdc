"""Hashtag and mention trend analytics on Apache Spark, over tables and streams."""

__version__ = "0.1.0"
