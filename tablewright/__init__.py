"""Clean, query, profile, model and cluster tables on Apache Spark."""

__version__ = "0.1.0"
