"""Streaming jobs run over a shop folder until they have caught up with it.

Each run takes a fresh state folder inside the session's shared checkpoint
folder, reads the command or order tables as streams, and returns the
result computed from what the stream committed.
"""

from pyspark.sql import DataFrame, SparkSession

from storefront.sources.tables import load_shop
from storefront.streaming import carts, leaderboard, settlement, topups
from storefront.streaming.common import new_state_root, read_stream, run_until_caught_up, table_glob


def streaming_wallet_topups(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    root = new_state_root(spark, "wallet-topups")
    stream = read_stream(spark, table_glob(source, "shopper_commands"), "shopper_commands")
    run_until_caught_up(topups.start_topup_stream(spark, stream, shop.users, shop.wallet_ledger, root))
    return topups.topup_results(spark, shop.users, root)


def streaming_cart_state(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    root = new_state_root(spark, "cart-state")
    stream = read_stream(spark, table_glob(source, "shopper_commands"), "shopper_commands")
    run_until_caught_up(carts.start_cart_stream(spark, stream, shop, root))
    return carts.current_carts(spark, shop, root).select("user_id", "game_id", "qty")


def streaming_daily_top_sellers(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    root = new_state_root(spark, "daily-top-sellers")
    orders = read_stream(spark, table_glob(source, "shop_orders"), "shop_orders")
    items = read_stream(spark, table_glob(source, "order_items"), "order_items")
    for q in leaderboard.start_order_streams(spark, orders, items, root):
        run_until_caught_up(q)
    return leaderboard.daily_boards(spark, shop.games, root)


def streaming_purchase_settlement(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    root = new_state_root(spark, "purchase-settlement")
    stream = read_stream(spark, table_glob(source, "purchase_requests"), "purchase_requests")
    run_until_caught_up(settlement.start_settlement_stream(spark, stream, shop, root))
    return settlement.settlement_outcomes(spark, root)


STREAMING_DAILY_TOP_SELLERS_SQL = """
WITH o AS (SELECT DISTINCT id, created_at FROM shop_orders),
s AS (SELECT CAST(o.created_at AS DATE) AS day, i.game_id, count(*) AS purchases, sum(i.unit_price) AS revenue
      FROM (SELECT DISTINCT * FROM order_items) i JOIN o ON o.id = i.order_id
      WHERE i.game_id IN (SELECT id FROM games) GROUP BY 1, 2)
SELECT day, game_id, CAST(purchases AS BIGINT) AS purchases, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(row_number() OVER (PARTITION BY day ORDER BY purchases DESC, game_id) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY day) AS BIGINT) AS population
FROM s
"""
