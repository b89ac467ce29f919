"""Join helpers for fact rows against the game catalog.

A tenth of all order items belong to one hit game, and carts and baskets lean
the same way, so a plain shuffle join on ``game_id`` sends that game's rows to
a single task. ``salted_join`` spreads every key over several tasks instead:
each fact row gets a deterministic salt, and the dimension side is replicated
once per salt value. The dimension (one row per game) is small next to the
facts, so the replication is cheap while the hot key is split evenly.

The planner estimates the replicated side by its size before replication, and
would broadcast many times what its threshold allows, text columns included.
So this join always shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """How many partitions the largest of ``tables`` needs, so that a task's memory does not grow with it.

    The session's number of shuffle partitions is fixed, and adaptive execution
    never raises it. Meant for stored tables, whose rows are counted without
    reading any column.
    """
    return max(1, *[ceil(df.count() / ROWS_PER_TASK) for df in tables])


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "inner",
    salt_from: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on column ``on`` with the hot keys split.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti' (the fact side is
    always kept on the left). The salt is a hash of ``salt_from`` (default:
    every fact column), so reruns place rows identically.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    cols = list(salt_from or facts.columns)
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    spread = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(spread.hint("merge"), [on, "_salt"], how).drop("_salt")


def with_group_stats(df: DataFrame, keys: Sequence[str], *aggs) -> DataFrame:
    """Attach per-key aggregates (``aggs``, named Columns) to every row of ``df``.

    The aggregate is a groupBy, which combines map-side, joined back on the
    key with null-safe equality (null keys form one group, as in a window).
    Unlike a window partitioned by the key, a hot key's rows are not sorted in
    one task, and adaptive execution can split a skewed key in the join.
    """
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    stats = df.groupBy(*renamed).agg(*aggs)
    condition = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        condition = term if condition is None else condition & term
    return df.join(stats, condition, "left").drop(*[f"_key{i}" for i in range(len(keys))])
