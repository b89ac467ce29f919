"""Running sums and previous values within a group, without gathering a group into one task.

A window partitioned by user sorts all of one user's rows in a single task,
so a customer holding a third of the ledger would make one task do a third of
the work. These helpers split every group over range partitions instead:

1. range-partition on (group, order) and tag each row with its partition;
   the tagged rows are written once as a reliable checkpoint, so both
   branches below see the same partition numbers and a lost executor
   recomputes from the files;
2. within each (partition, group) chunk, a window computes the local result;
   a chunk holds at most one range partition's rows;
3. a chunk table (one row per partition and group) carries each chunk's total
   or last value, and a window over that small table, ordered by partition,
   gives what the earlier chunks of the same group contribute;
4. the local result is combined with the chunk offset.

``order`` must end with a unique tie-break so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import ensure_checkpoint_dir


def _sort_exprs(group: Sequence[str], order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(g).asc() for g in group] + [
        F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in order
    ]


def _chunked(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    return (
        df.repartitionByRange(n, *_sort_exprs(group, order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )


def _chunk_columns(group: Sequence[str]) -> list[Column]:
    """The chunk key of a per-chunk table, renamed so it can be joined back null-safely."""
    return [F.col("_part").alias("_opart"), *[F.col(g).alias(f"_o{i}") for i, g in enumerate(group)]]


def _on_chunk(group: Sequence[str]) -> Column:
    condition = F.col("_part") == F.col("_opart")
    for i, g in enumerate(group):
        condition = condition & F.col(g).eqNullSafe(F.col(f"_o{i}"))
    return condition


def running_sum(
    df: DataFrame,
    value: str,
    name: str,
    group: Sequence[str],
    order: Sequence[tuple[str, bool]],
    partitions: int | None = None,
) -> DataFrame:
    """Every row of ``df`` with ``name`` = sum of ``value`` over the group's rows up to this one.

    Null values add nothing; the sum over only nulls is null, as in a window.
    ``df`` should carry only the columns the caller needs, since all of them
    are checkpointed.
    """
    group = list(group)
    chunks = _chunked(df, group, order, partitions)
    local_order = [F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in order]
    upto = Window.partitionBy("_part", *group).orderBy(*local_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunks.withColumn("_local", F.sum(value).over(upto))
    totals = chunks.groupBy("_part", *group).agg(F.sum(value).alias("_chunk"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*_chunk_columns(group), F.sum("_chunk").over(before).alias("_offset"))
    j = local.join(offsets, _on_chunk(group), "left")
    both_null = F.col("_offset").isNull() & F.col("_local").isNull()
    total = F.when(~both_null, F.coalesce("_offset", F.lit(0)) + F.coalesce("_local", F.lit(0)))
    return j.select(*df.columns, total.alias(name))


def previous_value(
    df: DataFrame,
    value: str,
    name: str,
    group: Sequence[str],
    order: Sequence[tuple[str, bool]],
    partitions: int | None = None,
) -> DataFrame:
    """Every row of ``df`` with ``name`` = ``value`` of the group's previous row (null for the first)."""
    group = list(group)
    chunks = _chunked(df, group, order, partitions)
    local_order = [F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in order]
    within = Window.partitionBy("_part", *group).orderBy(*local_order)
    local = chunks.withColumn("_prev", F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = (
        chunks.withColumn("_last", F.last(value).over(whole))
        .groupBy("_part", *group)
        .agg(F.first("_last").alias("_last"))
    )
    earlier = Window.partitionBy(*group).orderBy("_part")
    carried = last.select(*_chunk_columns(group), F.lag("_last").over(earlier).alias("_carried"))
    j = local.join(carried, _on_chunk(group), "left")
    return j.select(*df.columns, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev")).alias(name))
