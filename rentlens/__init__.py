"""Rental-listing analytics on Spark: from stored search pages to market statistics."""

__version__ = "0.1.0"
