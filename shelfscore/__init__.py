"""Product-search relevance on Spark: features, models and search-quality reports."""

__version__ = "0.1.0"
