"""Bronze, silver and gold tables for cab trips and transit feeds, on Apache Spark."""

__version__ = "0.1.0"
