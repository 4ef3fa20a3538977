"""Compare company financial statements at scale with PySpark."""

__version__ = "0.1.0"
