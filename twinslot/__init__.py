"""Load, merge and publish keyed tables for many sites with Spark."""

__version__ = "0.1.0"
