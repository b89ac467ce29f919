"""Distributed positions equal a plain window, whichever way the plan is executed."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storefront.functions.ranking import positions


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("group", [(), ("team",)])
def test_positions_equal_a_window(spark, reuse, group):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(0, 100_000, numPartitions=5).select(
            "id", (F.col("id") % 3).alias("team"), F.pmod(F.xxhash64("id"), F.lit(997)).alias("score")
        )
        found = positions(rows, ["id"], [("score", False), ("id", True)], "place", group)
        window = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        expected = rows.select("id", F.row_number().over(window).alias("expected"))
        both = found.join(expected, "id", "full")
        assert found.count() == 100_000
        assert both.filter(~F.col("place").eqNullSafe(F.col("expected"))).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
