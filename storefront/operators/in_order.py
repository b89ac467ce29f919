"""Commands that run one at a time, in seq order, on entities whose names must stay unique.

Accounts, games and coupons are created, changed and deleted by commands. A
name given up by one command is free for the next, so whether a command is
accepted depends on all earlier ones that touch the same entity or the same
name. Commands that share neither, directly or through others, do not affect
each other. So the entities and names form groups, and each group is run in
seq order by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.iterate import iterate_until_stable
from storefront.operators.joins import tasks_for

#: What a command does to its entity.
ADD, CHANGE, DELETE = "add", "change", "delete"


def linked_groups(pairs: DataFrame) -> DataFrame:
    """``entity`` and ``group`` for the entities of ``pairs`` (``entity``, ``name``), both 64-bit numbers.

    Entities that share a name, directly or through others, get the same group.
    At first each task groups the pairs that it holds. Every round then takes
    the smallest group seen at an entity's names and then the group of that
    group, so long chains close in few rounds. All joins shuffle: broadcasts of
    every round would pile up in the driver.
    """
    dealt = pairs.distinct().repartition(tasks_for(pairs), "name")
    start = dealt.select("entity", "name").mapInArrow(_group_by_task(), "entity long, name long, group long, moved boolean")

    def step(df: DataFrame) -> DataFrame:
        nearest = df.groupBy("name").agg(F.min("group").alias("_near"))
        df = df.drop("moved").join(nearest.hint("merge"), "name")
        found = df.groupBy("entity").agg(F.min("_near").alias("_near"), F.min("group").alias("group"))
        onward = found.select(F.col("entity").alias("_near"), F.col("_near").alias("_next"))
        found = found.join(onward.hint("merge"), "_near", "left").select(
            "entity", F.least("_near", "_next").alias("_new"), (F.least("_near", "_next") < F.col("group")).alias("moved")
        )
        return df.select("entity", "name").join(found.hint("merge"), "entity").select("entity", "name", F.col("_new").alias("group"), "moved")

    settled = iterate_until_stable(pairs.sparkSession, start, step, lambda df: df.where("moved").isEmpty())
    return settled.select("entity", "group").distinct()


def _group_by_task():
    """Gives each pair the smallest entity that the pairs of its task link it to; a closure, as executors need no copy of this package."""

    def group(batches):
        import pyarrow as pa

        parent, pairs = {}, []

        def root(node):
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        first = {}
        for batch in batches:
            pairs.append(batch)
            for entity, name in zip(*[column.to_pylist() for column in batch.columns]):
                parent.setdefault(entity, entity)
                low, high = sorted((root(entity), root(first.setdefault(name, entity))))
                parent[high] = low
        for batch in pairs:
            groups = pa.array([root(entity) for entity in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, groups, pa.array([True] * len(batch))], ["entity", "name", "group", "moved"])

    return group


def judge_in_order(commands: DataFrame, existing: DataFrame, unique: Sequence[Sequence[int]], unknown: str,
                   whole_name: bool) -> DataFrame:
    """The reason why each command is rejected, or null: ``seq`` and ``reason``.

    ``commands`` has ``seq``, ``kind`` (add, change or delete), ``target`` (a
    label of the entity; null for none), ``parts`` (the parts of its names,
    null where the command does not supply one) and ``fault`` (the reason why
    its fields alone rule it out, or null). ``existing`` has ``target`` and
    ``parts`` of all entities before the first command.

    ``unique`` lists the names that no two entities may share, each as the
    numbers of its parts. With ``whole_name``, a change is checked against all
    names the entity then has, otherwise only against those with a supplied
    part. A change or delete of an entity that does not exist at that point
    gives ``unknown``, then ``fault`` counts, then a taken name (DUPLICATE).
    """
    commands = commands.withColumn("target", F.coalesce("target", F.concat(F.lit("none "), "seq"))).checkpoint()
    targets = commands.select("target").distinct().hint("merge")
    touched = existing.join(targets, "target", "left_semi")
    untouched = existing.join(targets, "target", "left_anti")

    # The first part of a name links entities: names can only be equal if it is.
    number = lambda i, part: F.xxhash64(F.lit(i), part)
    entity = F.xxhash64("target")
    held = touched.select("target", "parts").unionByName(commands.where(F.col("fault").isNull()).select("target", "parts"))
    firsts = [held.select(entity.alias("entity"), number(i, F.get("parts", F.lit(i))).alias("name"))
              .where(F.get("parts", F.lit(i)).isNotNull()) for i, *_ in unique]
    alone = commands.select(entity.alias("entity"), F.xxhash64(F.lit("itself"), "target").alias("name"))
    pairs = reduce(DataFrame.unionByName, firsts, alone).distinct().checkpoint()
    groups = linked_groups(pairs).checkpoint().hint("merge")

    names = pairs.join(groups, "entity").select("name", "group").distinct().hint("merge")
    rows = [
        commands.select(entity.alias("entity"), F.lit(1).alias("turn"), "seq", "kind", "target", "parts", "fault").join(groups, "entity"),
        touched.select(entity.alias("entity"), F.lit(0).alias("turn"), F.lit(None).cast("bigint").alias("seq"),
                       F.lit("exists").alias("kind"), "target", "parts", F.lit(None).cast("string").alias("fault")).join(groups, "entity"),
    ]
    for part_numbers in unique:
        # Entities that no command touches only keep their names taken. Those with the same name count once.
        kept = F.array(*[F.get("parts", F.lit(i)) if i in part_numbers else F.lit(None).cast("string")
                         for i in range(1 + max(map(max, unique)))])
        taken = untouched.select(kept.alias("parts")).distinct()
        first = part_numbers[0]
        rows.append(taken.withColumn("name", number(first, F.get("parts", F.lit(first)))).join(names, "name").select(
            F.lit(None).cast("bigint").alias("entity"), F.lit(0).alias("turn"), F.lit(None).cast("bigint").alias("seq"),
            F.lit("taken").alias("kind"), F.lit(None).cast("string").alias("target"), "parts",
            F.lit(None).cast("string").alias("fault"), "group",
        ))
    ordered = reduce(DataFrame.unionByName, rows).repartition("group").sortWithinPartitions("group", "turn", "seq")
    columns = ["group", "seq", "kind", "target", "parts", "fault"]
    run = _run_groups([tuple(name) for name in unique], unknown, whole_name)
    return ordered.select(*columns).mapInArrow(run, "seq bigint, reason string").checkpoint()


def _run_groups(unique: list, unknown: str, whole_name: bool):
    """Runs the commands of each group in turn; a closure, so that executors need no copy of this package."""

    def names_of(parts):
        return {(name, *(parts[i] for i in name)) for name in unique if all(parts[i] is not None for i in name)}

    def run(batches):
        from collections import Counter

        import pyarrow as pa

        current, taken, entities = None, Counter(), {}

        def judge(kind, target, parts, fault):
            old = entities.get(target)
            if kind != "add" and old is None:
                return unknown
            if fault is not None:
                return fault
            mine = names_of(old) if old else set()
            if kind == "delete":
                new = None
            else:
                new = [x if x is not None else y for x, y in zip(parts, old or parts)]
                checked = names_of(new)
                if not whole_name:
                    checked = {name for name in checked if any(parts[i] is not None for i in name[0])}
                if any(taken[name] > (name in mine) for name in checked):
                    return "DUPLICATE"
            taken.subtract(mine)
            if new is None:
                del entities[target]
            else:
                entities[target] = new
                taken.update(names_of(new))
            return None

        for batch in batches:
            seqs, reasons = [], []
            for group, seq, kind, target, parts, fault in zip(*[column.to_pylist() for column in batch.columns]):
                if group != current:
                    current, taken, entities = group, Counter(), {}
                if kind == "taken" or kind == "exists":
                    taken.update(names_of(parts))
                    if kind == "exists":
                        entities[target] = parts
                else:
                    seqs.append(seq)
                    reasons.append(judge(kind, target, parts, fault))
            yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array(reasons, pa.string())], ["seq", "reason"])

    return run


def values_after(commands: DataFrame, existing: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``commands`` with the values that each accepted one leaves its entity with.

    Both tables have ``target`` and ``fields``; in ``commands`` these are
    structs of one value, null where the command keeps what is there. Rejected
    commands and deletes get nulls.
    """
    counts = F.col("reason").isNull()
    old = existing.join(commands.select("target").distinct().hint("merge"), "target", "left_semi")
    old = old.select("target", *[F.struct(F.col(name).alias("value")).alias(name) for name in fields])
    supplied = [F.when(counts, F.col(name)).alias(name) for name in fields]
    others = [name for name in commands.columns if name not in fields]
    rows = commands.select(*others, *supplied).unionByName(old, allowMissingColumns=True)
    so_far = Window.partitionBy("target").orderBy(F.col("seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    shown = counts & (F.col("kind") != DELETE)
    latest = {name: F.last(name, ignorenulls=True).over(so_far)["value"] for name in fields}
    valued = rows.select(*others, *[value.alias(name) for name, value in latest.items()]).where(F.col("seq").isNotNull())
    return valued.select(*others, *[F.when(shown, F.col(name)).alias(name) for name in fields])


def next_version(table: DataFrame, outcomes: DataFrame, fields: Sequence[str], created: dict[str, Column]) -> DataFrame:
    """``table`` after the accepted commands in ``outcomes``.

    These have ``id``, ``seq``, ``kind``, ``at`` and the ``fields`` after each
    command. Changed rows get ``at`` as ``updated_at``. New rows take their
    other columns from ``created``, whose expressions may use ``first_at``.
    """
    last = F.max_by(F.struct("kind", "at", *fields), "seq")
    added = F.bool_or(F.col("kind") == ADD)
    changes = outcomes.where(F.col("reason").isNull()).groupBy("id").agg(
        last.alias("_last"), added.alias("_added"), F.min("at").alias("first_at")
    ).withColumnRenamed("id", "_id")
    joined = table.join(changes, F.col("id") == F.col("_id"), "full_outer")
    joined = joined.where(~F.col("_last.kind").eqNullSafe(DELETE))
    changed = F.col("_last").isNotNull()

    def value(name: str) -> Column:
        if name == "id":
            return F.coalesce("id", "_id")
        if name in fields:
            return F.when(changed, F.col(f"_last.{name}")).otherwise(F.col(name))
        kept = F.when(changed, F.col("_last.at")).otherwise(F.col(name)) if name == "updated_at" else F.col(name)
        return F.when(F.coalesce("_added", F.lit(False)), created.get(name, F.lit(None))).otherwise(kept)

    return joined.select(*[value(name).cast(table.schema[name].dataType).alias(name) for name in table.columns])


def highest_id(*columns: tuple[DataFrame, str]) -> int:
    """The largest id in any of the given columns, 0 if there is none; new ids start above it.

    Numbers of 2^62 and more, as typed into some commands, are ignored: no new id gets there.
    """
    found = [df.select(F.col(name).cast("bigint").alias("id")).where(F.col("id") < 2**62).agg(F.max("id").alias("id"))
             for df, name in columns]
    return reduce(DataFrame.unionByName, found).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
