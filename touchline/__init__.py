"""Spark jobs that turn scraped soccer results into audited tables and forecasts."""

__version__ = "0.1.0"
