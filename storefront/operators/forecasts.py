"""Forecasts for the coming month, learned from the months before: sales of games, and buyers who return.

Months are numbered from year 0. Everything is counted per month first, so the
history is read once, and the models learn from these counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.sources.tables import distinct_orders

#: Numbers of past months whose mean can serve as a forecast.
WINDOWS = (1, 2, 3, 4, 6, 9, 12)
#: The plain forecast that the learned one is compared with.
PLAIN_WINDOW = 3
#: Past months on which models are tried out or learned.
TRIAL_MONTHS = 6
FEATURES = ("orders", "recent", "idle")


def month_number(ts) -> Column:
    return (F.year(ts) * 12 + F.month(ts) - 1).alias("month")


def latest_month(orders: DataFrame) -> int | None:
    """The month of the latest order, None if there is none."""
    return orders.agg(F.max(month_number("created_at"))).first()[0]


def monthly_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """(game_id, month, sold) for every month in which a game sold."""
    months = distinct_orders(orders).select(F.col("id").alias("order_id"), month_number("created_at"))
    return order_items.join(months, "order_id").groupBy("game_id", "month").agg(F.count(F.lit(1)).alias("sold"))


def _means(sales: DataFrame, first: int, last: int) -> DataFrame:
    """Per game and month from ``first`` to ``last``, the mean of sales over each of WINDOWS before it."""
    later = F.explode(F.sequence(F.col("month") + 1, F.col("month") + max(WINDOWS))).alias("target")
    spread = sales.select("game_id", "month", "sold", later).where(F.col("target").between(first, last))
    age = F.col("target") - F.col("month")
    return spread.groupBy("game_id", F.col("target").alias("month")).agg(
        *[(F.coalesce(F.sum(F.when(age <= w, F.col("sold"))), F.lit(0)) / w).alias(f"mean_{w}") for w in WINDOWS]
    )


def sales_errors(sales: DataFrame, first: int, last: int) -> dict[int, float]:
    """For each of WINDOWS, how far its forecasts for the months from ``first`` to ``last`` were off in all."""
    tried = _means(sales, first, last).join(sales, ["game_id", "month"], "left")
    off = [F.sum(F.abs(F.col(f"mean_{w}") - F.coalesce("sold", F.lit(0)))) for w in WINDOWS]
    return {w: total or 0.0 for w, total in zip(WINDOWS, tried.agg(*off).first())}


def forecast_game_sales(sales: DataFrame, month: int) -> tuple[DataFrame, int]:
    """``expected_sales`` in ``month`` for every game sold before it, and the number of months averaged for it.

    That number is the one which would have forecast the TRIAL_MONTHS before
    ``month`` best; of equally good ones, the smallest. Sales in ``month`` and later are not looked at.
    """
    past = sales.where(F.col("month") < month)
    errors = sales_errors(past, month - TRIAL_MONTHS, month - 1)
    window = min(WINDOWS, key=errors.get)
    mean = _means(past, month, month).select("game_id", F.col(f"mean_{window}").alias("expected_sales"))
    return past.select("game_id").distinct().join(mean, "game_id", "left").fillna(0.0, ["expected_sales"]), window


def monthly_orders(orders: DataFrame) -> DataFrame:
    """(user_id, month, orders) for every month in which a customer ordered."""
    return distinct_orders(orders).groupBy("user_id", month_number("created_at")).agg(F.count(F.lit(1)).alias("n"))


def buyer_history(counts: DataFrame, month: int) -> DataFrame:
    """What is known before ``month`` about each customer who ordered by then.

    ``orders`` and ``recent``: logarithms of their orders in all and in the six
    months before; ``idle``: that of the months since the last one.
    """
    n, age = F.col("n"), F.lit(month) - F.col("month")
    return counts.where(F.col("month") < month).groupBy("user_id").agg(
        F.log1p(F.sum(n)).alias("orders"),
        F.log1p(F.coalesce(F.sum(F.when(age <= 6, n)), F.lit(0))).alias("recent"),
        F.log(F.min(age)).alias("idle"),
    )


def buyers_in(counts: DataFrame, history: DataFrame, month: int) -> DataFrame:
    """``history`` with ``label``: 1 for customers who ordered in ``month``, else 0."""
    back = counts.where(F.col("month") == month).select("user_id", F.lit(1.0).alias("label"))
    return history.join(back, "user_id", "left").fillna(0.0, ["label"])


def learn_returns(counts: DataFrame, month: int) -> LogisticRegressionModel:
    """A logistic regression learned from who returned in the TRIAL_MONTHS before ``month``.

    Customers with the same history count as one weighted row. Two invented
    customers, of whom one returned, make sure that there is something to learn from.
    """
    months = range(month - TRIAL_MONTHS, month)
    seen = reduce(DataFrame.unionByName, [buyers_in(counts, buyer_history(counts, m), m) for m in months])
    rows = seen.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    invented = counts.sparkSession.createDataFrame([(0.7, 0.7, 0.0, label, 1.0) for label in (0.0, 1.0)], rows.schema)
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.unionByName(invented))
    return LogisticRegression(weightCol="weight", maxIter=20).fit(table)


def predict_returning_buyers(counts: DataFrame, month: int) -> DataFrame:
    """``score``: how likely each customer who ordered before ``month`` is to order in it.

    Orders in ``month`` and later are not looked at.
    """
    past = counts.where(F.col("month") < month)
    history = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(buyer_history(past, month))
    scored = learn_returns(past, month).transform(history)
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))


def chance_of_order(labelled: DataFrame, score: str) -> float:
    """The chance that a random row with label 1 has a higher ``score`` than one with label 0; ties count half."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, numBins=0).evaluate(labelled.select(score, "label"))
