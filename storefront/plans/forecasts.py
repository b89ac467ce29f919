"""Monthly forecasts: each run publishes the forecast for the latest month, that for the next one, and a report.

The latest month is known, so its forecast, made from earlier months alone,
shows how far the one for the coming month can be trusted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import forecasts as O
from storefront.session import ensure_checkpoint_dir
from storefront.sources import versions
from storefront.sources.tables import load_shop
from storefront.streaming.common import new_state_root


def publish_sales_forecast(spark: SparkSession, source: str, root: str, version: int) -> str:
    """Publish ``forecast``, ``next_month`` and ``quality`` (summed errors, learned and plain); returns their folder."""
    ensure_checkpoint_dir(spark)
    shop = load_shop(spark, source)
    sales = O.monthly_sales(shop.shop_orders, shop.order_items).checkpoint()
    month = O.latest_month(shop.shop_orders) or 0
    expected, window = O.forecast_game_sales(sales, month)
    errors = O.sales_errors(sales, month, month)
    quality = spark.createDataFrame(
        [(month // 12, month % 12 + 1, window, float(errors[window]), float(errors[O.PLAIN_WINDOW]))],
        "year int, month int, months_averaged int, error double, plain_error double",
    )
    upcoming, _ = O.forecast_game_sales(sales, month + 1)
    return versions.publish(spark, {"forecast": expected, "next_month": upcoming, "quality": quality}, root, version)


def publish_returning_buyers(spark: SparkSession, source: str, root: str, version: int) -> str:
    """Publish ``scores``, ``next_month`` and ``quality`` (ranking and mean score against the truth); returns their folder."""
    ensure_checkpoint_dir(spark)
    orders = load_shop(spark, source).shop_orders
    counts = O.monthly_orders(orders).checkpoint()
    month = O.latest_month(orders) or 0
    scores = O.predict_returning_buyers(counts, month).checkpoint()
    known = O.buyers_in(counts, scores.join(O.buyer_history(counts, month), "user_id"), month).checkpoint()
    mean, share = known.agg(F.avg("score"), F.avg("label")).first()
    ranked = [O.chance_of_order(known, by) if share else None for by in ("score", "orders")]
    quality = spark.createDataFrame(
        [(month // 12, month % 12 + 1, *ranked, mean, share)],
        "year int, month int, ranked_right double, ranked_right_by_orders double, mean_score double, share_returned double",
    )
    upcoming = O.predict_returning_buyers(counts, month + 1)
    return versions.publish(spark, {"scores": scores, "next_month": upcoming, "quality": quality}, root, version)


def forecast_game_sales(spark: SparkSession, source: str) -> DataFrame:
    """Expected sales of every game in the latest month, from the months before it."""
    folder = publish_sales_forecast(spark, source, new_state_root(spark, "sales-forecast"), 0)
    return spark.read.parquet(f"{folder}/forecast.parquet")


def predict_returning_buyers(spark: SparkSession, source: str) -> DataFrame:
    """How likely each earlier customer was to order in the latest month, from the months before it."""
    folder = publish_returning_buyers(spark, source, new_state_root(spark, "returning-buyers"), 0)
    return spark.read.parquet(f"{folder}/scores.parquet")
