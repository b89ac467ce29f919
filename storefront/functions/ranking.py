"""Whole-frame positions without gathering the frame into one task.

``Window.orderBy(...)`` with no partition moves every row into a single task.
Leaderboards and catalog listings rank one row per game, and the catalog grows
with the data, so positions are computed the way a distributed sort works:

1. range-partition the sort keys and sort each partition locally;
2. number rows inside each partition with ``monotonically_increasing_id``;
3. count rows per partition (a tiny table: one row per partition and group)
   and turn the counts into running offsets;
4. position = offset of the partition + local row number.

The numbered rows are written to the checkpoint folder, so that both branches
see the same partitions and row numbers however the plan is executed.
The input is first written once as a reliable checkpoint (into the session's
shared checkpoint folder). That computes an upstream aggregation exactly
once for every branch, survives lost executors, and makes the range
partitioner's sampling read stable files, so both branches number
partitions identically. Wide inputs (a base table rather than an aggregate)
checkpoint only their key and sort columns, and the ranks are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import ensure_checkpoint_dir


def positions(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[tuple[str, bool]],
    name: str = "position",
    group: Sequence[str] = (),
    total: str | None = None,
    partitions: int | None = None,
    carry_all: bool = True,
) -> DataFrame:
    """Add a 1-based position by ``order`` over the whole frame, or within ``group``.

    ``order`` is a list of ``(column, ascending)`` pairs. ``key`` must identify
    a row uniquely and ``order`` must end with a unique tie-break, so positions
    never tie and are deterministic. When ``total`` is given, the group's row
    count is added under that name. ``carry_all`` checkpoints every column
    (for narrow aggregated inputs); otherwise only the key and sort columns are
    checkpointed and the ranks joined back to ``df``.

    The offsets table has one row per partition and group. Without ``group``
    that is at most one row per range partition, a proven bound, so it is
    broadcast. With ``group`` (months, coupons, users) it grows with the
    groups, so it is joined without a hint and the planner picks a broadcast
    only while it measures under the broadcast threshold. A group with very
    many rows is still spread over several range partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    needed = list(dict.fromkeys([*key, *group, *(c for c, _ in order)]))
    sort_exprs = [F.col(g).asc() for g in group] + [
        F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in order
    ]
    ensure_checkpoint_dir(spark)
    source = (df if carry_all else df.select(*needed)).checkpoint()
    staged = (
        source.select(*needed)
        .repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = staged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        *group,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"),
    )
    ranked = staged.join(offsets if group else F.broadcast(offsets), ["_part", *group]).select(
        *needed,
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias(name),
        *([F.col("_total").cast("bigint").alias(total)] if total else []),
    )
    return (source if carry_all else df).join(ranked, needed)
