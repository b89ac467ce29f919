"""Fixed-point loops over DataFrames with the lineage cut between rounds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storefront.session import ensure_checkpoint_dir


def iterate_until_stable(
    spark: SparkSession,
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``done(state)`` holds, checkpointing every round.

    Each round's state is written to the checkpoint folder, so a lost
    executor re-reads it instead of replaying every earlier round, and plans
    stay small. ``step`` must settle at least one more row in each round, so
    that the loop ends.
    """
    ensure_checkpoint_dir(spark)
    current = state.checkpoint()
    while not done(current):
        current = step(current).checkpoint()
    return current
