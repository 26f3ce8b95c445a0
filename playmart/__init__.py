"""A music-listening warehouse on Spark: event log, star schema, reports, streams and models."""

__version__ = "0.1.0"
