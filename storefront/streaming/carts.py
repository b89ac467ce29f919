"""Cart state from the shopper command stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import carts as C
from storefront.sources import versions
from storefront.sources.tables import Shop
from storefront.streaming.common import start_batches

CART_ACTIONS = ("cart_add", "cart_remove", "checkout")


def start_cart_stream(spark: SparkSession, commands: DataFrame, shop: Shop, root: str, available_now: bool = True):
    """Apply cart commands batch by batch, keeping a versioned cart table.

    A batch replays, for the users it touches, their snapshot rows and every
    cart command logged for them so far (in seq order), and keeps the other
    users' rows from the previous version. The result is exact even when a
    command arrives after others with higher seq.
    """
    cmds = commands.where(F.col("action").isin(*CART_ACTIONS)).dropDuplicates(["seq"])
    id_base = shop.cart_items.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if versions.committed_attempt(spark, f"{root}/carts", batch_id) is not None:
            return
        earlier = versions.read_committed(spark, f"{root}/carts", "commands", schemas.SHOPPER_COMMANDS)
        touched = batch.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        history = earlier.unionByName(batch).join(touched, "user_id", "left_semi")
        latest = versions.latest_version(spark, f"{root}/carts")
        if latest is None:
            previous = shop.cart_items
        else:
            folder = versions.committed_attempt(spark, f"{root}/carts", latest)
            previous = spark.read.schema(schemas.CART_ITEMS).parquet(f"{folder}/cart_items.parquet")
        start = shop.cart_items.join(touched, "user_id", "left_semi")
        fresh = C.replay_cart_commands(history, start, shop.users, shop.games, shop.order_items, id_base)
        carts = previous.join(touched, "user_id", "left_anti").unionByName(fresh.select(*previous.columns))
        versions.publish(spark, {"commands": batch, "cart_items": carts}, f"{root}/carts", batch_id)

    return start_batches(cmds, handle, f"{root}/checkpoint", available_now)


def current_carts(spark: SparkSession, shop: Shop, root: str) -> DataFrame:
    """The cart table of the latest committed version (the snapshot before any batch)."""
    latest = versions.latest_version(spark, f"{root}/carts")
    if latest is None:
        return shop.cart_items
    folder = versions.committed_attempt(spark, f"{root}/carts", latest)
    return spark.read.schema(schemas.CART_ITEMS).parquet(f"{folder}/cart_items.parquet")
