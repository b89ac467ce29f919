"""Forecasts against the known latest month, which they must not look at."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from storefront.operators import forecasts as O
from storefront.plans import forecasts as P
from storefront.sources.tables import load_shop


def test_sales_forecast_is_as_good_as_a_quarter_year_mean(spark, sf001, tmp_path):
    folder = P.publish_sales_forecast(spark, sf001, str(tmp_path), 0)
    quality = spark.read.parquet(f"{folder}/quality.parquet").first()
    assert 0 < quality.error <= 1.02 * quality.plain_error
    shop = load_shop(spark, sf001)
    sales = O.monthly_sales(shop.shop_orders, shop.order_items)
    month = quality.year * 12 + quality.month - 1
    found = {r.game_id: r.expected_sales for r in spark.read.parquet(f"{folder}/forecast.parquet").collect()}
    sold = {}
    for r in sales.where(F.col("month") < month).collect():
        sold.setdefault(r.game_id, {})[r.month] = r.sold
    n = quality.months_averaged
    assert found.keys() == sold.keys()
    assert all(abs(found[g] - sum(s.get(month - k, 0) for k in range(1, n + 1)) / n) < 1e-9 for g, s in sold.items())
    assert spark.read.parquet(f"{folder}/next_month.parquet").count() >= len(found)


def test_returning_buyers_are_ranked_and_counted_well(spark, sf001, tmp_path):
    folder = P.publish_returning_buyers(spark, sf001, str(tmp_path), 0)
    quality = spark.read.parquet(f"{folder}/quality.parquet").first()
    assert quality.ranked_right >= quality.ranked_right_by_orders - 0.01 > 0.5
    assert abs(quality.mean_score - quality.share_returned) <= 0.25 * quality.share_returned
    scores = spark.read.parquet(f"{folder}/scores.parquet")
    assert scores.where("score between 0 and 1").count() == scores.select("user_id").distinct().count() == scores.count()


def test_the_latest_month_is_not_looked_at(spark, sf0001):
    orders = load_shop(spark, sf0001).shop_orders
    month, counts = O.latest_month(orders), O.monthly_orders(orders)
    one = counts.where(F.col("month") == month).limit(1)
    changed = counts.where(F.col("month") < month).unionByName(one)
    plain, other = ({r.user_id: r.score for r in O.predict_returning_buyers(c, month).collect()} for c in (counts, changed))
    assert plain.keys() == other.keys() and all(abs(plain[u] - other[u]) < 1e-6 for u in plain)


def test_no_orders(spark, sf0001, tmp_path):
    for name in ("shop_orders", "order_items"):
        table = load_shop(spark, sf0001).table(name).limit(0)
        table.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    source = str(Path(tmp_path))
    assert P.forecast_game_sales(spark, source).count() == P.predict_returning_buyers(spark, source).count() == 0
