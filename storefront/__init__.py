"""Storefront analytics on Spark.

Batch and streaming jobs over the tables of a digital game shop: best-seller
rankings, catalog cleaning and search, customer libraries, carts, coupons,
wallet ledgers and serial order settlement. Every job is a function from
DataFrames to DataFrames built from Spark SQL expressions, so Catalyst can
prune, push down and pick join strategies for the whole plan.
"""

from storefront.sources.tables import Shop, load_shop, load_log

__all__ = ["Shop", "load_shop", "load_log"]
