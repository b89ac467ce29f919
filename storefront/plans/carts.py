"""Cart jobs."""

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import carts as C
from storefront.operators import purchases as P
from storefront.plans import defaults as D
from storefront.plans.publishing import published
from storefront.sources.tables import load_log, load_shop


def _cmds(spark, source):
    return load_log(spark, source, "shopper_commands")


def cart_lines(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return C.cart_lines(shop.cart_items, shop.games, D.BASE_URL)


def cart_subtotals(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return C.cart_subtotals(shop.cart_items, shop.games, shop.users)


def cart_add_eligibility(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return C.cart_add_eligibility(_cmds(spark, source), shop.users, shop.games, shop.order_items)


def stale_cart_rows(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return C.stale_cart_rows(shop.cart_items, shop.games, shop.order_items)


def _new_carts(spark: SparkSession, job: str, judge) -> DataFrame:
    """Publish the carts that ``judge`` gives, which are both outcome and new table."""
    return published(spark, job, judge, lambda carts: {"cart_items": carts}).select("user_id", "game_id", "qty")


def add_to_cart(spark: SparkSession, source: str) -> DataFrame:
    """The carts after all accepted adds, published as the new table."""
    shop = load_shop(spark, source)
    return _new_carts(spark, "cart-adds", lambda: C.add_to_cart(
        _cmds(spark, source), shop.cart_items, shop.users, shop.games, shop.order_items
    ))


def remove_from_cart(spark: SparkSession, source: str) -> DataFrame:
    """Judge the removals from carts; publishes the carts without the removed rows."""
    carts = load_shop(spark, source).cart_items
    return published(
        spark, "cart-removals", lambda: C.remove_from_cart(_cmds(spark, source), carts),
        lambda outcomes: {"cart_items": C.drop_removed(carts, outcomes)},
    )


def clear_carts(spark: SparkSession, source: str) -> DataFrame:
    """Judge the checkouts; publishes the carts without the emptied ones."""
    carts = load_shop(spark, source).cart_items
    return published(
        spark, "checkouts", lambda: C.clear_carts(_cmds(spark, source), carts),
        lambda outcomes: {"cart_items": C.drop_cleared(carts, outcomes)},
    )


def replay_cart_commands(spark: SparkSession, source: str) -> DataFrame:
    """The carts after all commands in order, published as the new table."""
    shop = load_shop(spark, source)
    return _new_carts(spark, "carts", lambda: C.replay_cart_commands(
        _cmds(spark, source), shop.cart_items, shop.users, shop.games, shop.order_items
    ))


def cart_conversion(spark: SparkSession, source: str) -> DataFrame:
    """How many customers went from cart to request to purchase of each game."""
    shop, requests = load_shop(spark, source), load_log(spark, source, "purchase_requests")
    outcomes = P.settle_purchase_requests(requests, shop)
    return C.cart_conversion(_cmds(spark, source), P.baskets(requests), shop.games, outcomes)


CART_LINES_SQL = C.cart_lines_sql(D.BASE_URL)
CART_SUBTOTALS_SQL = C.CART_SUBTOTALS_SQL
CART_ADD_ELIGIBILITY_SQL = C.CART_ADD_ELIGIBILITY_SQL
STALE_CART_ROWS_SQL = C.STALE_CART_ROWS_SQL
REMOVE_FROM_CART_SQL = C.REMOVE_FROM_CART_SQL
CLEAR_CARTS_SQL = C.CLEAR_CARTS_SQL
