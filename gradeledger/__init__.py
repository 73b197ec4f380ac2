"""A Spark warehouse for university grade records, from raw portal pages to honors lists."""

__version__ = "0.1.0"
