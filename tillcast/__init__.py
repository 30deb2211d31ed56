"""Weekly retail sales forecasting on Apache Spark."""

__version__ = "0.1.0"
