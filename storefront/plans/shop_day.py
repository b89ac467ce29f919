"""One day of the shop: all commands of the day, applied in stages and published as one version."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import carts, catalog, coupons, customers, purchases, wallet
from storefront.operators.in_order import highest_id
from storefront.operators.reports import version_changes
from storefront.session import ensure_checkpoint_dir, together
from storefront.sources import versions
from storefront.sources.logs import day_logs
from storefront.sources.tables import Shop, load_shop
from storefront.streaming.common import new_state_root

DAYS = "days"


def day_key(logs: dict[str, DataFrame]) -> str:
    """A digest that tells days apart: equal for the same commands in any order or number of files."""
    sums = [log.agg(F.lit(name).alias("name"), F.count(F.lit(1)), F.sum(F.xxhash64(*log.columns).cast("decimal(38,0)")))
            for name, log in logs.items()]
    parts = [f"{name}:{rows}:{total}" for name, rows, total in sorted(reduce(DataFrame.union, sums).collect())]
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def apply_day(shop: Shop, logs: dict[str, DataFrame]) -> tuple[Shop, DataFrame]:
    """The shop after a day's commands, and the outcome of each: ``stage``, ``seq``, ``action`` and ``reason``.

    The result is that of stages in a fixed order, each on the tables that the
    one before left: accounts, catalog, coupons, top-ups, carts, purchases.
    Stages that don't need each other's tables run at the same time. New accounts
    and games get ids above every id that a table or command mentions, so
    nothing that names an unknown id ever reaches one.
    """
    ensure_checkpoint_dir(shop.spark)

    def accounts_and_topups() -> tuple[DataFrame, DataFrame, DataFrame]:
        named = [shop.shop_orders, shop.order_items, shop.wallet_ledger, shop.cart_items, logs["accounts"], logs["shoppers"], logs["purchases"]]
        base = highest_id((shop.users, "id"), *[(df, "user_id") for df in named])
        found = customers.run_account_commands(logs["accounts"], shop.users, base).checkpoint()
        users = customers.accounts_after(shop.users, found).checkpoint()
        topups = wallet.apply_wallet_topups(users, logs["shoppers"]).checkpoint()
        return found, topups, wallet.raise_balances(users, topups).checkpoint()

    def catalog_changes() -> tuple[DataFrame, DataFrame]:
        wanted = purchases.normalize_baskets(logs["purchases"]).select(F.explode("basket").alias("game_id"))
        named = [shop.order_items, shop.cart_items, logs["catalog"], logs["shoppers"], wanted]
        base = highest_id((shop.games, "id"), *[(df, "game_id") for df in named])
        found = catalog.run_catalog_commands(logs["catalog"], shop.games, base).checkpoint()
        return found, catalog.catalog_after(shop.games, found).checkpoint()

    def coupon_changes() -> tuple[DataFrame, DataFrame]:
        base = highest_id((shop.discount_codes, "id"), (shop.shop_orders, "discount_code_id"), (logs["coupons"], "coupon_id"))
        found = coupons.run_coupon_commands(logs["coupons"], shop.discount_codes, base).checkpoint()
        return found, coupons.coupons_after(shop.discount_codes, found).checkpoint()

    (accounts, topups, users), (games_found, games), (codes_found, codes) = together(accounts_and_topups, catalog_changes, coupon_changes)
    ledger = shop.wallet_ledger.unionByName(wallet.topup_ledger_entries(topups, shop.wallet_ledger))
    open_shop = shop.replace(users=users, games=games, discount_codes=codes, wallet_ledger=ledger)

    def cart_changes() -> tuple[DataFrame, DataFrame]:
        tables = (open_shop.cart_items, users, games, open_shop.order_items)
        eligible = carts.cart_add_eligibility(logs["shoppers"], *tables[1:]).checkpoint()
        judged = carts.judge_cart_commands(logs["shoppers"], *tables, eligible=eligible)
        return judged, carts.replay_cart_commands(logs["shoppers"], *tables, eligible=eligible).checkpoint()

    # Whether a purchase is accepted does not depend on carts; it only empties them.
    (judged, filled), bought = together(cart_changes, lambda: purchases.settle_purchase_requests(logs["purchases"], open_shop).checkpoint())
    action = lambda log: logs[log].select("seq", "action")
    outcomes = {
        "accounts": accounts.join(action("accounts"), "seq"),
        "catalog": games_found.join(action("catalog"), "seq"),
        "coupons": codes_found.join(action("coupons"), "seq"),
        "topups": topups.withColumn("action", F.lit("topup")),
        "carts": judged,
        "purchases": bought.withColumn("action", F.lit("purchase")),
    }
    closed = open_shop.replace(cart_items=filled)
    closed = closed.replace(**purchases.settlement_tables(closed, bought))
    rows = [found.select(F.lit(stage).alias("stage"), "seq", "action", "reason") for stage, found in outcomes.items()]
    return closed, reduce(DataFrame.unionByName, rows)


def run_day(spark: SparkSession, shop: Shop, logs: dict[str, DataFrame], root: str) -> Shop:
    """Apply a day to ``shop`` and publish all tables as the next version under ``root``; returns it as read back.

    Every version lists the days that are in it. If the newest one has this day
    already, it is returned as it is. So a job that was stopped can be started
    again, wherever it stopped, and no day counts twice.
    """
    key = day_key(logs)
    committed = versions.committed_folders(spark, root)
    days = spark.createDataFrame([], "day string")
    if committed:
        days = spark.read.parquet(f"{committed[-1][1]}/{DAYS}.parquet")
        if not days.where(F.col("day") == key).isEmpty():
            return load_shop(spark, committed[-1][1])
    after, outcomes = apply_day(shop, logs)
    tables = {name: after.table(name) for name in schemas.STATE_TABLES}
    days = days.unionByName(spark.createDataFrame([(key,)], "day string")).coalesce(1)
    version = committed[-1][0] + 1 if committed else 0
    return load_shop(spark, versions.publish(spark, {**tables, "day_outcomes": outcomes, DAYS: days}, root, version))


def run_shop_day(spark: SparkSession, source: str) -> DataFrame:
    """What one day of account, catalog, coupon, wallet, cart and purchase commands changes in each shop table."""
    shop = load_shop(spark, source)
    return version_changes(shop, run_day(spark, shop, day_logs(spark, source), new_state_root(spark, "shop-day")))
