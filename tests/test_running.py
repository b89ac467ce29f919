"""Running sums and previous values split over range partitions, against a serial model.

The rows are made up for the test: one hot group holds most of them, so it
spans several range partitions, and there are null values, null order keys
and a null group.
"""

from decimal import Decimal

import pytest

from storefront.functions.running import previous_value, running_sum


def _rows():
    rows = []
    for i in range(1, 401):
        group = "hot" if i % 5 else ("cold" if i % 2 else None)
        t = None if i % 37 == 0 else (i * 7919) % 503
        amount = None if i % 11 == 0 else Decimal(i % 13 - 4) + Decimal("0.25")
        rows.append((i, group, t, amount))
    rows.append((1000, "lonely", 1, None))
    return rows


def _serial(rows):
    """Per group in (t nulls first, id) order: running sum (null until a value appears) and previous value."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
        total = None
        prev = None
        for k, r in enumerate(members):
            if r[3] is not None:
                total = r[3] if total is None else total + r[3]
            out[r[0]] = (total, prev if k else None)
            prev = r[3]
    return out


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "id int, g string, t int, amount decimal(10,2)")


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_running_sum_matches_serial_model(spark, frame, partitions):
    got = running_sum(frame, "amount", "s", ["g"], [("t", True), ("id", True)], partitions=partitions)
    want = _serial(_rows())
    rows = got.select("id", "s").collect()
    assert len(rows) == len(want)
    assert {r["id"]: r["s"] for r in rows} == {k: v[0] for k, v in want.items()}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_previous_value_matches_serial_model(spark, frame, partitions):
    got = previous_value(frame, "amount", "p", ["g"], [("t", True), ("id", True)], partitions=partitions)
    want = _serial(_rows())
    rows = got.select("id", "p").collect()
    assert len(rows) == len(want)
    assert {r["id"]: r["p"] for r in rows} == {k: v[1] for k, v in want.items()}


def test_hot_group_spans_several_partitions(spark, frame):
    from pyspark.sql import functions as F

    spread = (
        frame.repartitionByRange(7, "g", "t", "id")
        .where(F.col("g") == "hot")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread > 1
