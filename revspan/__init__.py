"""Recurring-revenue analytics on Spark: from billing lines to the ARR bridge."""

__version__ = "0.2.0"
