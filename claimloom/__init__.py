"""Medical insurance claims cleaning, validation and reporting with Apache Spark."""

__version__ = "0.1.0"
