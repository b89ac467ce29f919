"""Single values that must neither end a job nor slip through."""

import pytest
from pyspark.sql import functions as F

from storefront.functions.categories import parse_categories
from storefront.functions.money import round_cents
from storefront.functions.periods import period_bounds
from storefront.functions.validation import parse_price, valid_price
from storefront.operators.affinity import recommend_games
from storefront.sources.versions import committed_attempt, publish, version_path


def test_amounts_round_once_and_overflow_to_null(spark):
    rows = spark.createDataFrame([(0.00499999999999,), (0.005,), (1e17,)], "a double")
    assert [str(r[0]) for r in rows.select(round_cents("a")).collect()] == ["0.00", "0.01", "None"]


def test_prices_beyond_the_money_type_are_invalid(spark):
    row = spark.createDataFrame([("1e20",)], "p string").select(valid_price(F.col("p")), parse_price(F.col("p"))).first()
    assert tuple(row) == (False, None)


def test_text_after_a_json_array_is_not_json(spark):
    text = '["a"],"v2":["b"]'
    assert spark.createDataFrame([(text,)], "c string").select(parse_categories("c")).first()[0] != ["a"]


@pytest.mark.parametrize("date", ["2024-03\n", "๒๐๒๔-๐๓"])
def test_period_dates_are_plain_digits(date):
    with pytest.raises(ValueError):
        period_bounds("month", date)


def test_a_stop_before_the_marker_leaves_the_version_open(spark, tmp_path):
    root = str(tmp_path)
    # Made-up leftovers of a stopped attempt: a table and a half-written marker in its own folder.
    stopped = tmp_path / version_path("", 1).strip("/") / "attempt=stopped"
    stopped.mkdir(parents=True)
    (stopped / "_COMMITTED.json").write_text('{"attem')
    assert committed_attempt(spark, root, 1) is None
    folder = publish(spark, {"t": spark.range(3)}, root, 1)
    assert publish(spark, {"t": spark.range(9)}, root, 1) == folder
    assert spark.read.parquet(f"{folder}/t.parquet").count() == 3


def test_every_buyer_gets_a_full_list(spark):
    games = spark.range(1, 16).withColumn("category_name", F.lit(None).cast("string"))
    items = spark.createDataFrame([(1, g) for g in range(1, 9)] + [(2, 99)], "user_id long, game_id long")
    lists = {}
    for row in recommend_games(items, games).orderBy("user_id", "rank").collect():
        lists.setdefault(row.user_id, []).append((row.rank, row.game_id))
    assert lists[1] == list(enumerate(range(9, 16), 1))
    assert lists[2] == list(enumerate(range(1, 11), 1))
