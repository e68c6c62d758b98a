"""Spark ETL, recommendations and dashboards for a web shop's logs and ratings."""

__version__ = "0.1.0"
