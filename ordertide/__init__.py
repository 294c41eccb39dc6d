"""Order-stream analytics on Spark: compute sales metrics from a topic of JSON orders."""

__version__ = "0.1.0"
