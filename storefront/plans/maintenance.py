"""Jobs that change the catalog, the accounts and the coupons, and publish what they decide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import catalog as G
from storefront.operators import coupons as K
from storefront.operators import customers as U
from storefront.operators.in_order import highest_id
from storefront.plans.publishing import published
from storefront.sources.logs import ACCOUNT_ACTIONS, COUPON_ACTIONS, GAME_ACTIONS, logged
from storefront.sources.tables import load_shop


def _in_order(spark: SparkSession, source: str, name: str, table: str, commands: DataFrame, id_column: str,
              run: Callable, after: Callable) -> DataFrame:
    stored = load_shop(spark, source).table(table)

    def judge():
        return run(commands, stored, highest_id((stored, "id"), (commands, id_column)))

    outcomes = published(spark, name, judge, lambda outcomes: {table: after(stored, outcomes)})
    return outcomes.join(commands.select("seq", "action").hint("merge"), "seq")


def apply_catalog_commands(spark: SparkSession, source: str) -> DataFrame:
    """Every add, patch and delete of a game, run in order; publishes the new catalog."""
    commands = logged(spark, source, ("admin_commands", "catalog_followups"), GAME_ACTIONS)
    found = _in_order(spark, source, "catalog", "games", commands, "game_id", G.run_catalog_commands, G.catalog_after)
    return found.select("seq", "action", "reason", *G.GAME_FIELDS)


def apply_account_commands(spark: SparkSession, source: str) -> DataFrame:
    """Every sign-up and profile update, run in order; publishes the new accounts."""
    commands = logged(spark, source, ("account_commands", "account_followups"), ACCOUNT_ACTIONS)
    found = _in_order(spark, source, "accounts", "users", commands, "user_id", U.run_account_commands, U.accounts_after)
    return found.select("seq", "action", "reason", *U.ACCOUNT_FIELDS)


def apply_coupon_commands(spark: SparkSession, source: str) -> DataFrame:
    """Every creation, update and delete of a coupon, run in order; publishes the new coupons."""
    commands = logged(spark, source, ("admin_commands",), COUPON_ACTIONS)
    found = _in_order(spark, source, "coupons", "discount_codes", commands, "coupon_id", K.run_coupon_commands, K.coupons_after)
    return found.select("seq", "action", "reason", *K.COUPON_FIELDS)
