"""Clinical-trial operations data on Spark: ingestion, validation, reporting and monitoring."""

__version__ = "0.1.0"
