"""Change-data-capture analytics on PySpark: state, history, audit and spend reporting."""

__version__ = "0.1.0"
