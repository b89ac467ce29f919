"""Wallet top-ups from the shopper command stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import wallet as W
from storefront.sources import versions
from storefront.streaming.common import start_batches


def start_topup_stream(spark: SparkSession, commands: DataFrame, users: DataFrame, ledger: DataFrame, root: str,
                       available_now: bool = True):
    """Log deduplicated top-up commands and their TOPUP ledger entries, once per batch.

    Each batch's commands and ledger entries are published together as the
    version numbered by the batch id. Entry ids are ``highest ledger id +
    seq``, so a re-run batch would write the same rows -- and is skipped anyway.
    """
    topups = commands.where(F.col("action") == "topup").dropDuplicates(["seq"])
    ledger_base = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if versions.committed_attempt(spark, f"{root}/log", batch_id) is not None:
            return
        earlier = versions.read_committed(spark, f"{root}/log", "commands", schemas.SHOPPER_COMMANDS)
        log = earlier.unionByName(batch)
        outcomes = W.apply_wallet_topups(users, log).join(batch.select("seq"), "seq", "left_semi")
        entries = W.topup_ledger_entries(outcomes, spark.createDataFrame([(ledger_base,)], "id bigint"))
        versions.publish(spark, {"commands": batch, "ledger": entries}, f"{root}/log", batch_id)

    return start_batches(topups, handle, f"{root}/checkpoint", available_now)


def topup_results(spark: SparkSession, users: DataFrame, root: str) -> DataFrame:
    """Outcomes over every top-up logged so far; equal to the batch job over the same commands."""
    log = versions.read_committed(spark, f"{root}/log", "commands", schemas.SHOPPER_COMMANDS)
    return W.apply_wallet_topups(users, log).select("seq", "user_id", "reason", "amount", "balance_after", "note")


def appended_ledger(spark: SparkSession, root: str) -> DataFrame:
    return versions.read_committed(spark, f"{root}/log", "ledger", schemas.WALLET_LEDGER)
