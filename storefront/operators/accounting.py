"""What games earned after discounts, and whether orders and wallet payments agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.joins import tasks_for
from storefront.sources.tables import distinct_ledger, distinct_orders

_CENTS = "decimal(18,0)"
_WIDE = "decimal(28,2)"


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast(_CENTS)


def net_revenue_by_game(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sales, list revenue and revenue after discounts per game and calendar month.

    What was paid for an order is shared among its items by price, in whole
    cents: each share is rounded down, and the cents still missing go to the
    items that lost the largest fraction of one, lower ids first. So the
    shares of an order always add up to what was paid. Where the prices add up
    to 0, all items weigh the same.

    All items of one order are ranked in one task; a basket holds each game
    once, so the catalog bounds them.
    """
    tasks = tasks_for(orders, order_items)
    paid = distinct_orders(orders.repartition(tasks, "id")).select(
        F.col("id").alias("order_id"), _cents("total_paid").alias("_paid"),
        F.trunc("created_at", "month").alias("month"),
    )
    basket = Window.partitionBy("order_id")
    prices = F.sum(_cents("unit_price")).over(basket)
    items = order_items.repartition(tasks, "order_id").join(paid, "order_id").select(
        "order_id", "id", "game_id", "month", "unit_price", "_paid", _cents("unit_price").alias("_price"),
        prices.cast(_CENTS).alias("_prices"), F.count(F.lit(1)).over(basket).cast(_CENTS).alias("_items"),
    )
    even = F.col("_prices") == 0
    # The exact share is _part / _whole cents, with a positive _whole.
    weight = F.when(even, F.lit(1).cast(_CENTS)).otherwise(F.col("_price") * F.signum("_prices").cast("decimal(1,0)"))
    items = items.select(
        "order_id", "id", "game_id", "month", "unit_price",
        (F.col("_paid") * weight.cast(_CENTS)).cast("decimal(38,0)").alias("_part"),
        F.when(even, F.col("_items")).otherwise(F.abs("_prices")).cast("decimal(38,0)").alias("_whole"),
    ).withColumn("_lost", F.pmod("_part", "_whole"))
    missing = F.expr("sum(_lost) OVER (PARTITION BY order_id) div _whole")
    most_lost = Window.partitionBy("order_id").orderBy(F.desc("_lost"), F.asc("id"))
    share = F.expr("(_part - _lost) div _whole") + (F.row_number().over(most_lost) <= missing).cast("long")
    return items.withColumn("_share", share).groupBy("game_id", "month").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("unit_price").cast(_WIDE).alias("gross"),
        (F.sum(F.col("_share").cast("decimal(28,0)")) / 100).cast(_WIDE).alias("net"),
    )


def match_orders_to_payments(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Users and amounts for which the number of orders differs from that of wallet payments.

    Orders and ledger entries don't name each other, and their clocks differ,
    so both are counted per user and amount paid. Free orders count as well.
    """
    none, one = F.lit(0), F.lit(1)
    bought = distinct_orders(orders).select("user_id", F.col("total_paid").alias("paid"), one.alias("o"), none.alias("p"))
    payments = distinct_ledger(ledger).where(F.col("type") == "PURCHASE").select(
        "user_id", (-F.col("amount")).cast("decimal(18,2)").alias("paid"), none.alias("o"), one.alias("p")
    )
    counts = bought.unionByName(payments).groupBy("user_id", "paid").agg(F.sum("o").alias("orders"), F.sum("p").alias("payments"))
    return counts.where(F.col("orders") != F.col("payments"))


NET_REVENUE_BY_GAME_SQL = """
WITH o AS (SELECT DISTINCT id, CAST(total_paid * 100 AS HUGEINT) AS paid, CAST(date_trunc('month', created_at) AS DATE) AS month
           FROM shop_orders),
i AS (SELECT i.*, o.paid, o.month, CAST(unit_price * 100 AS HUGEINT) AS price,
             sum(CAST(unit_price * 100 AS HUGEINT)) OVER (PARTITION BY order_id) AS prices,
             count(*) OVER (PARTITION BY order_id) AS items
      FROM order_items i JOIN o ON o.id = i.order_id),
e AS (SELECT *, CASE WHEN prices = 0 THEN paid ELSE paid * price * sign(prices) END AS part,
             CASE WHEN prices = 0 THEN items ELSE abs(prices) END AS whole FROM i),
f AS (SELECT *, ((part % whole) + whole) % whole AS lost FROM e),
s AS (SELECT *, (part - lost) // whole
             + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, id)
                         <= sum(lost) OVER (PARTITION BY order_id) // whole THEN 1 ELSE 0 END AS share FROM f)
SELECT game_id, month, count(*) AS purchases, CAST(sum(unit_price) AS DECIMAL(28,2)) AS gross,
       CAST(CAST(sum(share) AS DECIMAL(28,2)) / 100 AS DECIMAL(28,2)) AS net
FROM s GROUP BY game_id, month
"""

MATCH_ORDERS_TO_PAYMENTS_SQL = """
WITH o AS (SELECT user_id, total_paid AS paid, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL),
p AS (SELECT user_id, CAST(-amount AS DECIMAL(18,2)) AS paid, count(*) AS n
      FROM (SELECT DISTINCT * FROM wallet_ledger) WHERE type = 'PURCHASE' GROUP BY ALL)
SELECT user_id, paid, coalesce(o.n, 0) AS orders, coalesce(p.n, 0) AS payments
FROM o FULL JOIN p USING (user_id, paid) WHERE coalesce(o.n, 0) <> coalesce(p.n, 0)
"""
