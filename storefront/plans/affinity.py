"""Co-purchase and recommendation jobs, and approximate monthly statistics."""

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import affinity as A
from storefront.operators import sketches as K
from storefront.sources.tables import load_shop


def also_bought(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return A.also_bought(shop.order_items, shop.games)


def recommend_games(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return A.recommend_games(shop.order_items, shop.games)


def approx_buyers_per_month(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return K.approx_buyers_per_month(shop.shop_orders, shop.order_items)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return K.approx_order_value_quantiles(load_shop(spark, source).shop_orders)


def approx_heavy_hitter_games(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return K.approx_heavy_hitter_games(shop.shop_orders, shop.order_items)


ALSO_BOUGHT_SQL = A.ALSO_BOUGHT_SQL
