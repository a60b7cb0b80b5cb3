"""Extract the location, date and topic of news articles with Spark."""

__version__ = "0.1.0"
