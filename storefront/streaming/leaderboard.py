"""Daily best-seller boards from the order and item streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.money import money
from storefront.functions.ranking import positions
from storefront.sources import versions
from storefront.streaming.common import start_batches


def start_order_streams(spark: SparkSession, orders: DataFrame, items: DataFrame, root: str,
                        available_now: bool = True):
    """Log orders (deduplicated by id across batches) and items, once per batch each."""
    unique_orders = orders.dropDuplicates(["id"])
    unique_items = items.dropDuplicates(["id"])

    def log(kind: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            versions.publish(spark, {kind: batch}, f"{root}/{kind}", batch_id)

        return handle

    return (
        start_batches(unique_orders, log("shop_orders"), f"{root}/checkpoint-orders", available_now),
        start_batches(unique_items, log("order_items"), f"{root}/checkpoint-items", available_now),
    )


def daily_boards(spark: SparkSession, games: DataFrame, root: str) -> DataFrame:
    """Per day with sales, each catalog game sold that day with purchases, revenue, rank and population.

    Late orders land in their own day because the day comes from the order's
    created_at, whenever the row arrived. A day's board holds one row per game
    sold that day, and the catalog grows with the data, so ranks come from the
    distributed ranking rather than a window holding a whole day in one task.
    """
    orders = versions.read_committed(spark, f"{root}/shop_orders", "shop_orders", schemas.ORDERS).dropDuplicates(["id"])
    items = versions.read_committed(spark, f"{root}/order_items", "order_items", schemas.ORDER_ITEMS).dropDuplicates(["id"])
    days = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"))
    catalog = games.select(F.col("id").alias("game_id"))
    per = (
        items.select("order_id", "game_id", "unit_price").join(days, "order_id")
        .groupBy("day", "game_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("revenue"))
        .join(catalog, "game_id", "left_semi")
    )
    ranked = positions(
        per, ["day", "game_id"], [("purchases", False), ("game_id", True)], "rank", group=["day"], total="population"
    )
    return ranked.select(
        "day", "game_id", F.col("purchases").cast("bigint"), money("revenue").alias("revenue"), "rank", "population"
    )
