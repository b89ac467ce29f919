"""Command logs that share their seq numbers, read together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.sources.tables import load_log

GAME_ACTIONS = ("add_game", "patch_game", "delete_game")
COUPON_ACTIONS = ("create_coupon", "update_coupon", "delete_coupon")
ACCOUNT_ACTIONS = ("register", "update")


def logged(spark: SparkSession, source: str, logs: tuple[str, ...], actions: tuple[str, ...]) -> DataFrame:
    """The rows with one of ``actions`` from several logs that share their seq numbers."""
    found = [load_log(spark, source, name).where(F.col("action").isin(*actions)) for name in logs]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return found if "added_seq" in found.columns else found.withColumn("added_seq", F.lit(None).cast("bigint"))


def day_logs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The commands of a day by what they concern."""
    return {
        "accounts": logged(spark, source, ("account_commands", "account_followups"), ACCOUNT_ACTIONS),
        "catalog": logged(spark, source, ("admin_commands", "catalog_followups"), GAME_ACTIONS),
        "coupons": logged(spark, source, ("admin_commands",), COUPON_ACTIONS),
        "shoppers": load_log(spark, source, "shopper_commands"),
        "purchases": load_log(spark, source, "purchase_requests"),
    }
