"""Order reports, integrity checks, snapshot loading and order-export merges."""

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas
from storefront.operators import reports as R
from storefront.sources import versions
from storefront.sources.tables import load_shop, read_checked_table, read_table


def daily_sales_series(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return R.daily_sales_series(shop.shop_orders, shop.order_items)


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    return R.monthly_revenue(read_table(spark, source, "shop_orders"))


def customer_spend(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return R.customer_spend(shop.shop_orders, shop.order_items)


def first_purchase_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return R.first_purchase_cohorts(read_table(spark, source, "shop_orders"))


def order_total_check(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return R.order_total_check(shop.shop_orders, shop.order_items)


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    return R.orphan_rows(load_shop(spark, source))


def merge_order_export(spark: SparkSession, source: str) -> DataFrame:
    return R.merge_order_exports(read_table(spark, source, "shop_orders"))


def load_shop_snapshot(spark: SparkSession, source: str) -> DataFrame:
    tables = {name: read_checked_table(spark, source, name) for name in schemas.STATE_TABLES}
    return R.snapshot_report(spark, tables)


def publish_clean_snapshot(spark: SparkSession, source: str, root: str, version: int) -> str:
    """Publish the seven tables without their bad rows, and these beside them as ``<table>_rejected``."""
    parts = {}
    for name in schemas.STATE_TABLES:
        rows = read_checked_table(spark, source, name).distinct()
        bad = R.lacks_value(name, rows.columns)
        parts |= {name: rows.where(~bad), f"{name}_rejected": rows.where(bad)}
    return versions.publish(spark, parts, root, version)


def publish_merged_orders(spark: SparkSession, source: str, root: str, version: int) -> str:
    """Merge the order export of ``source`` into the orders of the latest committed version
    under ``root`` and publish it, partitioned by month, as ``version`` (a no-op when committed)."""
    current = versions.latest_version(spark, root)
    export = read_table(spark, source, "shop_orders")
    if current is None:
        merged = R.merge_order_exports(export)
    else:
        folder = versions.committed_attempt(spark, root, current)
        previous = spark.read.parquet(f"{folder}/shop_orders.parquet").select(*export.columns)
        merged = R.merge_order_exports(previous, export)
    return versions.publish(spark, {"shop_orders": merged}, root, version, {"shop_orders": ["month"]})


DAILY_SALES_SERIES_SQL = R.DAILY_SALES_SERIES_SQL
MONTHLY_REVENUE_SQL = R.MONTHLY_REVENUE_SQL
CUSTOMER_SPEND_SQL = R.CUSTOMER_SPEND_SQL
FIRST_PURCHASE_COHORTS_SQL = R.FIRST_PURCHASE_COHORTS_SQL
ORDER_TOTAL_CHECK_SQL = R.ORDER_TOTAL_CHECK_SQL
ORPHAN_ROWS_SQL = R.ORPHAN_ROWS_SQL
MERGE_ORDER_EXPORT_SQL = R.MERGE_ORDER_EXPORT_SQL
LOAD_SHOP_SNAPSHOT_SQL = R.LOAD_SHOP_SNAPSHOT_SQL
