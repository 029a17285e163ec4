"""Movie rating analytics on Spark: cleaning, reports, streaming and user preference models."""

__version__ = "0.1.0"
