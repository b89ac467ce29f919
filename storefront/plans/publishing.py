"""Batch jobs that publish what they decide: the outcome of each command, and the tables that follow from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storefront.sources import versions
from storefront.streaming.common import new_state_root

Judge = Callable[[], DataFrame]
Tables = Callable[[DataFrame], dict[str, DataFrame]]


def publish_outcomes(spark: SparkSession, root: str, version: int, judge: Judge, tables: Tables) -> str:
    """Publish the outcomes that ``judge`` gives and the new ``tables`` after them; returns the version's folder.

    All appear together or not at all. A version that is committed already
    stays as it is, so a job that is run again changes nothing.
    """
    folder = versions.committed_attempt(spark, root, version)
    if folder is None:
        outcomes = judge().checkpoint()
        folder = versions.publish(spark, {"outcomes": outcomes, **tables(outcomes)}, root, version)
    return folder


def published(spark: SparkSession, job: str, judge: Judge, tables: Tables) -> DataFrame:
    """Run a job once into a folder of its own and return the outcomes as read back from there."""
    folder = publish_outcomes(spark, new_state_root(spark, job), 0, judge, tables)
    return spark.read.parquet(f"{folder}/outcomes.parquet")
