"""Trading-card prices on PySpark: feed ingestion, price history, search and forecasts."""

__version__ = "0.1.0"
