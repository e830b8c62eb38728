"""Trip analytics for connected-vehicle GPS feeds on PySpark."""

__version__ = "0.1.0"
