"""Restaurant inspection analytics on Spark: from a raw feed to features, models and predictions."""

__version__ = "0.1.0"
