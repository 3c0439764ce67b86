"""Customer and order data on Spark: ingestion, validation, SCD Type 2 history and spend reporting."""

__version__ = "0.1.0"
