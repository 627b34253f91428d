"""RFM segments, lifetime value tiers and clusters on Spark."""

__version__ = "0.1.0"
