"""Purchase settlement on the request stream, one table version per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storefront import schemas
from storefront.operators import purchases as P
from storefront.sources import versions
from storefront.sources.tables import Shop, load_shop
from storefront.streaming.common import start_batches

OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("total_paid", schemas.MONEY),
        T.StructField("balance_after", schemas.MONEY),
    ]
)


def start_settlement_stream(spark: SparkSession, requests: DataFrame, shop: Shop, root: str,
                            available_now: bool = True):
    """Settle each micro-batch against the tables left by the previous one and publish the next version.

    Version ``batch_id`` holds every shop table after the batch plus the
    batch's outcomes; it is committed only when all of them are written. A
    batch whose version is already committed (a replay after a restart) is
    skipped, so no request is applied twice and none is lost.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables_root = f"{root}/tables"
        if versions.committed_attempt(spark, tables_root, batch_id) is not None:
            return
        latest = versions.latest_version(spark, tables_root)
        current = shop if latest is None else load_shop(spark, versions.committed_attempt(spark, tables_root, latest))
        outcomes = P.settle_purchase_requests(batch, current).checkpoint()
        tables = P.settlement_tables(current, outcomes)
        tables["outcomes"] = outcomes.select(*OUTCOMES.fieldNames())
        versions.publish(spark, tables, tables_root, batch_id)

    return start_batches(requests.dropDuplicates(["seq"]), handle, f"{root}/checkpoint", available_now)


def settlement_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of every request settled so far, across all committed versions."""
    return versions.read_committed(spark, f"{root}/tables", "outcomes", OUTCOMES)


def settled_shop(spark: SparkSession, shop: Shop, root: str) -> Shop:
    latest = versions.latest_version(spark, f"{root}/tables")
    return shop if latest is None else load_shop(spark, versions.committed_attempt(spark, f"{root}/tables", latest))
