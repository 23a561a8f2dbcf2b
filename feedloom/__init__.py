"""A Spark content warehouse that turns raw feed responses into clean tables, data quality checks and reports."""

__version__ = "0.1.0"
