"""Tillbook: a versioned weekly sales data warehouse on Spark, with reports and audits."""

__version__ = "0.1.0"
