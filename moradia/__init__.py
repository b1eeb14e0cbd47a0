"""Spark jobs for public-housing portfolio analytics.

Cleaning rules, portfolio reports, delivery indicators and their batch and
streaming jobs, each written as DataFrame transformations of built-in Spark
expressions so that the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
