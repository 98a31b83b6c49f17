"""A retail star-schema warehouse on PySpark, with ETL jobs, data quality checks and reports."""

__version__ = "0.1.0"
