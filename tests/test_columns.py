"""Column functions on hand-made edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storefront.functions.baskets import normalize_basket
from storefront.functions.categories import canonical_categories, canonical_category_string, parse_categories, split_categories
from storefront.functions.clock import epoch_millis, shop_time
from storefront.functions.money import amount_paid, discount_amount, round_cents
from storefront.functions.periods import period_bounds
from storefront.functions.text import trim_ws
from storefront.functions.urls import asset_url


def one(spark, column, value=None, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(column(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw,expected", [
    ('["RPG", 1, null, " RPG ", "rpg", ""]', ["RPG", "rpg"]),
    ("Action, ,RPG,Action", ["Action", "RPG"]),
    ('["a,b", "c"]', ["a,b", "c"]),
    ('["a"] trailing', ['["a"] trailing']),
    ('["a"] ["b"]', ['["a"] ["b"]']),
    ("\u3000Indie\t,Puzzle ", ["Indie", "Puzzle"]),
])
def test_parse_categories(spark, raw, expected):
    assert one(spark, parse_categories, raw) == expected


def test_parse_categories_of_null_is_null(spark):
    assert one(spark, parse_categories, None) is None


def test_canonical_order_and_idempotence(spark):
    assert one(spark, canonical_categories, ["RPG", "Racing", "Action"], "array<string>") == "Action, Racing, RPG"
    once = one(spark, canonical_category_string, "rpg, RPG , Éco,eco,Zed,")
    assert once == "eco, Éco, rpg, RPG, Zed"
    assert one(spark, canonical_category_string, once) == once
    assert one(spark, canonical_category_string, None) == ""


def test_split_keeps_repeats_and_null_is_empty(spark):
    assert one(spark, split_categories, "A, B,,A ,") == ["A", "B", "A"]
    assert one(spark, split_categories, None) == []


def test_trim_strips_unicode_spaces(spark):
    assert one(spark, trim_ws, "　  a b\t\n﻿") == "a b"


def test_period_bounds():
    assert period_bounds("day", "2024-02-29") == (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1))
    assert period_bounds("month", "2024-12") == (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1))
    assert period_bounds("year", "2024") == (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    assert period_bounds("all") is None
    for bad in [("month", "2024-13"), ("day", "2024-02-30"), ("week", "2024-01"), ("month", "2024-1")]:
        with pytest.raises(ValueError):
            period_bounds(*bad)


@pytest.mark.parametrize("path,url", [
    ("/uploads/a.png", "B/uploads/a.png"), ("//a.png", "B/uploads/a.png"), ("a.png", "B/uploads/a.png"),
    ("UPLOADS/a.png", "B/UPLOADS/a.png"), (" a.png ", "B/uploads/a.png"),
    (None, None), ("", None), ("HTTPS://x/a.png", None), ("http://x/a.png", None),
])
def test_asset_url(spark, path, url):
    assert one(spark, lambda c: asset_url(c, "B"), path) == url


@pytest.mark.parametrize("value,discount,paid", [
    ("50", "10.00", "9.99"), ("150", "19.99", "0.00"), ("-5", "0.00", "19.99"), (None, "0.00", "19.99"),
])
def test_discount_clamps_and_rounds_half_up(spark, value, discount, paid):
    df = spark.createDataFrame([(Decimal("19.99"), None if value is None else Decimal(value))], "t decimal(18,2), v decimal(18,2)")
    row = df.select(discount_amount("t", "v").alias("d"), amount_paid("t", "v").alias("p")).first()
    assert (str(row.d), str(row.p)) == (discount, paid)


def test_cents_rounding_of_doubles(spark):
    df = spark.createDataFrame([(0.004,), (0.005,), (1.005,), (200.0,)], "a double")
    assert [str(r.c) for r in df.select(round_cents("a").alias("c")).collect()] == ["0.00", "0.01", "1.01", "200.00"]


def test_shop_time_and_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 18, 0),)], "ts timestamp_ntz")
    row = df.select(shop_time("ts").alias("local"), epoch_millis("ts").alias("ms")).first()
    assert row.local == dt.datetime(2024, 2, 1, 1, 0)
    assert row.ms == int(dt.datetime(2024, 1, 31, 18, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_basket_normalization(spark):
    df = spark.createDataFrame(
        [(["3", "3", "0"], None), ([" +5 ", "1.5", "abc", "-2", "99999999999999999999", "007"], None), ([], "4"), (None, None)],
        "ids array<string>, one string",
    )
    got = [r.b for r in df.select(normalize_basket("ids", "one").alias("b")).collect()]
    assert got == [[3], [5, 7], [4], []]
