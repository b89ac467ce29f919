"""Sales and leaderboard jobs."""

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import sales
from storefront.plans import defaults as D
from storefront.sources.tables import load_shop


def top_sellers_all(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_sellers(load_shop(spark, source), D.BASE_URL, "all")


def top_sellers_day(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_sellers(load_shop(spark, source), D.BASE_URL, "day", D.DAY)


def top_sellers_month(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_sellers(load_shop(spark, source), D.BASE_URL, "month", D.MONTH)


def top_sellers_year(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_sellers(load_shop(spark, source), D.BASE_URL, "year", D.YEAR)


def top_sellers_every_month(spark: SparkSession, source: str) -> DataFrame:
    return sales.top_sellers_every_month(load_shop(spark, source))


def period_sales(spark: SparkSession, source: str) -> DataFrame:
    return sales.period_sales(load_shop(spark, source), "month", D.MONTH)


def game_sales(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return sales.game_sales(shop.games, shop.order_items)


def sales_rank(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return sales.sales_rank(shop.games, shop.order_items)


def game_detail(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return sales.game_detail(shop.games, shop.order_items, D.BASE_URL)


def last_purchases(spark: SparkSession, source: str) -> DataFrame:
    return sales.last_purchases(load_shop(spark, source))


def user_library(spark: SparkSession, source: str) -> DataFrame:
    return sales.user_library(load_shop(spark, source))


def price_drift(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return sales.price_drift(shop.games, shop.order_items)


def category_sales(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return sales.category_sales(shop.games, shop.order_items)


# Reference SQL of the jobs above, with the same default parameters.
TOP_SELLERS_ALL_SQL = sales.top_sellers_sql(D.BASE_URL, "all")
TOP_SELLERS_DAY_SQL = sales.top_sellers_sql(D.BASE_URL, "day", D.DAY)
TOP_SELLERS_MONTH_SQL = sales.top_sellers_sql(D.BASE_URL, "month", D.MONTH)
TOP_SELLERS_YEAR_SQL = sales.top_sellers_sql(D.BASE_URL, "year", D.YEAR)
PERIOD_SALES_SQL = sales.period_sales_sql("month", D.MONTH)
GAME_DETAIL_SQL = sales.game_detail_sql(D.BASE_URL)
GAME_SALES_SQL = sales.GAME_SALES_SQL
SALES_RANK_SQL = sales.SALES_RANK_SQL
LAST_PURCHASES_SQL = sales.LAST_PURCHASES_SQL
USER_LIBRARY_SQL = sales.USER_LIBRARY_SQL
PRICE_DRIFT_SQL = sales.PRICE_DRIFT_SQL
CATEGORY_SALES_SQL = sales.CATEGORY_SALES_SQL
TOP_SELLERS_EVERY_MONTH_SQL = sales.TOP_SELLERS_EVERY_MONTH_SQL


def period_bounds(spark: SparkSession, source: str) -> DataFrame:
    return sales.order_periods(load_shop(spark, source).shop_orders)


PERIOD_BOUNDS_SQL = sales.ORDER_PERIODS_SQL
