"""Approximate monthly statistics of orders and items.

* Order-value quantiles use ``percentile_approx``: a mergeable Greenwald-Khanna
  sketch per month, built map-side, so no month is ever sorted in one task.
  The accuracy is chosen so the rank error stays far below 1% of a month.
* Distinct buyers per (month, game) and heavy hitters per month are counted
  exactly with two-phase aggregation. Those groups hold a handful of rows
  each (one row per buyer and game), so a per-group sketch would be larger
  than the rows it summarises; the exact count is the cheaper plan and
  meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.sources.tables import distinct_orders

# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY per month.
QUANTILE_ACCURACY = 100_000
HEAVY_HITTER_SHARE = 0.01


def _item_months(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    months = distinct_orders(orders.select("id", "created_at")).select(
        F.col("id").alias("order_id"), F.trunc("created_at", "month").alias("month")
    )
    return order_items.select("order_id", "user_id", "game_id").join(months, "order_id")


def approx_buyers_per_month(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct buyers per (month, game) with at least one item, as a double."""
    rows = _item_months(orders, order_items)
    return (
        rows.select("month", "game_id", "user_id").distinct()
        .groupBy("month", "game_id").agg(F.count(F.lit(1)).cast("double").alias("buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Per month: order count and the 50th, 90th and 99th percentile of total_paid."""
    o = distinct_orders(orders.select("id", "created_at", "total_paid")).withColumn(
        "month", F.trunc("created_at", "month")
    )
    q = o.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("total_paid", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "month", "orders", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_heavy_hitter_games(orders: DataFrame, order_items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Per month, games with more than ``share`` of the month's items, and their item counts."""
    rows = _item_months(orders, order_items)
    per_game = rows.groupBy("month", "game_id").agg(F.count(F.lit(1)).alias("purchases"))
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_game.join(per_month, "month")
        .where(F.col("purchases") > F.col("_n") * F.lit(share))
        .select("month", "game_id", F.col("purchases").cast("double").alias("purchases"))
    )
