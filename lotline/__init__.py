"""Lotline: prepare, explore and model property records and price-estimate errors on Spark."""

__version__ = "0.1.0"
