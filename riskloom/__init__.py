"""Health-insurance risk analytics, underwriting and data loading on Apache Spark."""

__version__ = "0.1.0"
