"""Prepare, forecast, evaluate and serve daily time series at scale on Spark."""

__version__ = "0.1.0"
