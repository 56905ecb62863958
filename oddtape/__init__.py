"""Spark pipeline for anomaly detection in daily stock prices, from raw feeds to ranked results."""

__version__ = "0.1.0"
