"""Forecast IPO auction clearing price markups over the floor price with Apache Spark."""

__version__ = "0.1.0"
