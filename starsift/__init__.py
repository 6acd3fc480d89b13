"""Reports, statistics and models for business-review data, built on PySpark."""

__version__ = "0.1.0"
