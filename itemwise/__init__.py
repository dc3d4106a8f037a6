"""itemwise: item-response warehouse analytics on Spark.

Load and clean long response tables (who answered which item and how), reshape
them into person-by-item matrices with diagnostics, and profile, catalog,
search and cite many study tables at once.
"""

__version__ = "0.1.0"
