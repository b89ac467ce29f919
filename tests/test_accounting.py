"""Whole cents shared among items, unmatched payments, and sign-ins."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from storefront.operators import accounting as A
from storefront.sources.tables import distinct_orders, load_shop


def test_net_revenue_adds_up_to_what_was_paid(spark, sf001):
    shop = load_shop(spark, sf001)
    net = A.net_revenue_by_game(shop.shop_orders, shop.order_items).agg(F.sum("net")).first()[0]
    with_items = distinct_orders(shop.shop_orders).join(shop.order_items, F.col("order_id") == shop.shop_orders.id, "left_semi")
    assert net == with_items.agg(F.sum("total_paid")).first()[0]


def test_cents_go_to_the_largest_fractions(spark):
    # Made-up orders: thirds of a cent, prices of 0, a negative amount, and an order without items.
    orders = [(1, 1, D("1.00")), (2, 1, D("0.05")), (3, 1, D("-0.01")), (4, 1, D("9.00")), (1, 1, D("1.00"))]
    items = [(1, 1, 10, D("5.00")), (2, 1, 11, D("5.00")), (3, 1, 12, D("5.00")), (4, 2, 13, D("0.00")), (5, 2, 14, D("0.00")),
             (6, 3, 15, D("1.00")), (7, 3, 16, D("3.00")), (8, 99, 17, D("3.00"))]
    orders = spark.createDataFrame(orders, "id long, user_id long, total_paid decimal(18,2)").withColumn(
        "created_at", F.lit("2024-02-03").cast("timestamp_ntz"))
    items = spark.createDataFrame(items, "id long, order_id long, game_id long, unit_price decimal(18,2)")
    found = {r.game_id: r.net for r in A.net_revenue_by_game(orders, items).collect()}
    assert found == {10: D("0.34"), 11: D("0.33"), 12: D("0.33"), 13: D("0.03"), 14: D("0.02"), 15: D("0.00"), 16: D("-0.01")}


def test_unmatched_orders_and_payments(spark):
    # Made-up books: a lost payment, a payment without an order, and a free order that is booked.
    orders = spark.createDataFrame([(1, 7, D("5.00")), (2, 7, D("5.00")), (3, 8, D("0.00"))], "id long, user_id long, total_paid decimal(18,2)")
    ledger = [(1, 7, "PURCHASE", D("-5.00")), (1, 7, "PURCHASE", D("-5.00")), (2, 8, "PURCHASE", D("0.00")),
              (3, 9, "PURCHASE", D("-2.00")), (4, 7, "TOPUP", D("-5.00"))]
    ledger = spark.createDataFrame(ledger, "id long, user_id long, type string, amount decimal(18,2)")
    found = {tuple(r) for r in A.match_orders_to_payments(orders, ledger).collect()}
    assert found == {(7, D("5.00"), 2, 1), (9, D("2.00"), 0, 1)}
