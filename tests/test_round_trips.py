"""Next table versions and documents: write them, read them back, and check the invariants."""

import datetime as dt
import os

from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import catalog as G
from storefront.operators import coupons as K
from storefront.operators import customers as U
from storefront.operators import purchases as P
from storefront.operators import wallet as W
from storefront.plans import exports
from storefront.sources import versions
from storefront.sources.tables import load_log, load_shop
from tests.oracle import rows_of_spark

NOW = dt.datetime(2025, 2, 1)


def test_catalog_maintenance_publishes_a_readable_version(spark, sf001, tmp_path):
    shop = load_shop(spark, sf001)
    cmds = load_log(spark, sf001, "admin_commands")
    added = G.ingest_game_submissions(cmds, shop.games)
    games = G.append_games(shop.games, added)
    patched = G.apply_game_patches(games, G.patch_games(cmds, games), NOW)
    deleted = G.delete_games(cmds, patched)
    final = G.drop_deleted(patched, deleted)
    folder = versions.publish(spark, {"games": final}, str(tmp_path / "shop"), 1)
    back = spark.read.schema(schemas.GAMES).parquet(f"{folder}/games.parquet")
    n_added = added.where(F.col("reason").isNull()).count()
    n_deleted = deleted.where(F.col("reason").isNull()).count()
    assert back.count() == shop.games.count() + n_added - n_deleted
    assert back.select("id").distinct().count() == back.count()
    highest = shop.games.agg(F.max("id")).first()[0]
    new_ids = [r.id for r in back.where(F.col("id") > highest).collect()]
    assert len(new_ids) == n_added - deleted.where(F.col("reason").isNull() & (F.col("game_id") > highest)).count()


def test_registrations_get_unique_new_ids(spark, sf001):
    users = load_shop(spark, sf001).users
    outcomes = U.register_users(users, load_log(spark, sf001, "account_commands"))
    after = U.append_registrations(users, outcomes)
    assert after.select("id").distinct().count() == after.count()
    accepted = outcomes.where(F.col("reason").isNull())
    keys = accepted.select(F.lower("username")).distinct().count(), accepted.select("email").distinct().count()
    assert keys == (accepted.count(), accepted.count())


def test_profile_patches_stamp_only_changed_users(spark, sf001):
    users = load_shop(spark, sf001).users
    outcomes = U.patch_users(users, load_log(spark, sf001, "account_commands"))
    after = U.apply_user_patches(users, outcomes, NOW)
    stamped = after.where(F.col("updated_at") == F.lit(NOW)).count()
    assert stamped == outcomes.where(F.col("reason").isNull()).select("user_id").distinct().count()
    assert after.count() == users.count()


def test_coupon_maintenance_keeps_codes_unique(spark, sf001):
    coupons = load_shop(spark, sf001).discount_codes
    cmds = load_log(spark, sf001, "admin_commands")
    created = K.append_coupons(coupons, K.create_coupons(cmds, coupons))
    updated = K.apply_coupon_updates(created, K.update_coupons(cmds, created), NOW)
    final = G.drop_deleted(updated, K.delete_coupons(cmds, updated), "coupon_id")
    assert final.select("id").distinct().count() == final.count()
    assert final.select(F.lower("code")).distinct().count() == final.count()


def test_topups_raise_balances_by_the_new_ledger_amounts(spark, sf001):
    shop = load_shop(spark, sf001)
    outcomes = W.apply_wallet_topups(shop.users, load_log(spark, sf001, "shopper_commands"))
    entries = W.topup_ledger_entries(outcomes, shop.wallet_ledger)
    raised = W.raise_balances(shop.users, outcomes)
    before = shop.users.agg(F.sum(F.coalesce("wallet_balance", F.lit(0)))).first()[0]
    after = raised.agg(F.sum(F.coalesce("wallet_balance", F.lit(0)))).first()[0]
    assert after - before == entries.agg(F.sum("amount")).first()[0]
    assert entries.select("id").distinct().count() == entries.count()
    assert entries.join(shop.wallet_ledger.select("id"), "id").count() == 0


def test_settlement_invariants(spark, sf001):
    shop = load_shop(spark, sf001)
    outcomes = P.settle_purchase_requests(load_log(spark, sf001, "purchase_requests"), shop)
    tables = P.settlement_tables(shop, outcomes)
    assert tables["users"].where(F.col("wallet_balance") < 0).join(
        shop.users.where(F.col("wallet_balance") >= 0).select("id"), "id").count() == 0
    pairs = tables["order_items"].groupBy("user_id", "game_id").count()
    assert pairs.where(F.col("count") > 1).count() == shop.order_items.groupBy("user_id", "game_id").count().where(
        F.col("count") > 1).count()
    spent = outcomes.where(F.col("reason").isNull()).agg(F.sum("total_paid")).first()[0]
    new_entries = tables["wallet_ledger"].join(shop.wallet_ledger.select("id"), "id", "left_anti")
    assert -new_entries.agg(F.sum("amount")).first()[0] == spent
    over = tables["discount_codes"].where(F.col("used_count") > F.col("total_quota")).select("id")
    already = shop.discount_codes.where(F.col("used_count") >= F.col("total_quota")).select("id")
    assert over.join(already, "id", "left_anti").count() == 0


def test_json_documents_round_trip(spark, sf0001, tmp_path):
    for name, job, writer in [
        ("carts", exports.export_customer_carts, exports.write_customer_carts),
        ("statements", exports.export_customer_statements, exports.write_customer_statements),
        ("libraries", exports.export_customer_libraries, exports.write_customer_libraries),
    ]:
        docs = job(spark, sf0001)
        path = os.path.join(str(tmp_path), name)
        writer(spark, sf0001, path)
        back = spark.read.schema(docs.schema).json(path)
        assert rows_of_spark(back) == rows_of_spark(docs)
