"""Health-care claims warehousing and revenue-cycle analytics on PySpark."""

__version__ = "0.1.0"
