"""A marketplace sales warehouse on PySpark: ETL, quality checks, reports, streaming and models."""

__version__ = "0.1.0"
