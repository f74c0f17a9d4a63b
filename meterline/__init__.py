"""Usage and cost trend reporting for many data warehouse accounts, on Apache Spark."""

__version__ = "0.1.0"
