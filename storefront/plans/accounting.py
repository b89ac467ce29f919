"""Accounting jobs: revenue after discounts, and orders against wallet payments."""

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import accounting as A
from storefront.sources.tables import load_shop


def net_revenue_by_game(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return A.net_revenue_by_game(shop.shop_orders, shop.order_items)


def match_orders_to_payments(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return A.match_orders_to_payments(shop.shop_orders, shop.wallet_ledger)


NET_REVENUE_BY_GAME_SQL = A.NET_REVENUE_BY_GAME_SQL
MATCH_ORDERS_TO_PAYMENTS_SQL = A.MATCH_ORDERS_TO_PAYMENTS_SQL
