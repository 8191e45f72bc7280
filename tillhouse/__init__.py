"""Tillhouse: a retail warehouse on Apache Spark, from change feeds to a star schema."""

__version__ = "0.1.0"
