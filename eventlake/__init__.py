"""Order and payment event analytics on Spark, from broker messages to metrics and models."""

__version__ = "0.1.0"
