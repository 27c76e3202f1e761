"""Market analytics for scraped shop listings, on Spark.

Transforms stored pages and JSON feeds into a clean listings table for analyzing prices, ratings, reviews and
competition. See the README for an overview.
"""

__version__ = "0.1.0"
