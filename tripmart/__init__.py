"""A taxi-trip warehouse on Apache Spark that builds a validated star schema from monthly files."""

__version__ = "0.1.0"
