"""Weekly demand analytics and forecasting for large delivery networks, on Apache Spark."""

__version__ = "0.1.0"
