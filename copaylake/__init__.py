"""Prescription price and benefit analytics on Spark: raw feeds to Bronze, Silver and Gold."""

__version__ = "0.1.0"
