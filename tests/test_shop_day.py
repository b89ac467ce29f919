"""One day of the shop as one version, and settlement with several coupons of one code."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from storefront import schemas
from storefront.operators import carts as C
from storefront.operators import purchases as P
from storefront.operators.reports import version_changes
from storefront.plans import shop_day
from storefront.plans.purchases import settle_in_batches
from storefront.sources import versions
from storefront.sources.tables import load_log, load_shop
from tests import models
from tests.conftest import data_root
from tests.oracle import duck, rows_of_spark
from tests.shop_builders import D, T, frame


def save(shop, folder):
    """The tables of ``shop`` as single files."""
    for name in schemas.STATE_TABLES:
        pq.write_table(shop.table(name).toArrow(), f"{folder}/{name}.parquet")


def test_coupons_of_one_code_take_turns(spark, tmp_path):
    """Made-up requests for codes that several coupons have, with few uses each."""
    rnd = random.Random(6)
    stamp = T("2024-01-01")
    users = frame(spark, schemas.USERS, [dict(id=i, username=f"u{i}", email=f"u{i}", role="user", wallet_balance=D(300)) for i in range(1, 21)])
    games = frame(spark, schemas.GAMES, [dict(id=i, title=f"g{i}", price=D(i), created_at=stamp) for i in range(1, 60)])
    coupons = frame(spark, schemas.DISCOUNT_CODES, [
        dict(id=i, code=("ten", "solo", " Ten", "TEN ")[i % 4], type="percent", value=D(i * 5), total_quota=i % 2 + 3,
             used_count=1, per_user_limit=3, is_active=True, created_at=stamp, updated_at=stamp) for i in range(1, 5)])
    requests = frame(spark, schemas.PURCHASE_REQUESTS, [
        dict(seq=s, ts=stamp, user_id=rnd.randint(1, 21), game_ids=[str(rnd.randint(1, 60))], coupon_code=rnd.choice(["TEN", "Solo", None]))
        for s in range(1, 60)])
    empty = {name: frame(spark, schemas.STATE_TABLES[name], []) for name in ("shop_orders", "order_items", "wallet_ledger", "cart_items")}
    save(P.Shop.of(spark, users=users, games=games, discount_codes=coupons, **empty), tmp_path)
    pq.write_table(requests.toArrow(), tmp_path / "purchase_requests.parquet")
    want = models.purchases(str(tmp_path))
    shop = load_shop(spark, str(tmp_path))
    got = {r.seq: (r.reason, r.total_paid, r.balance_after) for r in P.settle_purchase_requests(requests, shop).collect()}
    assert got == want
    assert sum(reason == "COUPON_NOT_FOUND" for reason, *_ in want.values()) > 3
    changes = [rows_of_spark(version_changes(shop, settle_in_batches(spark, requests, shop, str(tmp_path / f"in-{n}"), n))) for n in (1, 2)]
    assert changes[0] == changes[1]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_outcomes_of_cart_commands(spark, name):
    source = os.path.join(data_root(), name)
    shop, con = load_shop(spark, source), duck(source)
    cart = set(con.execute("SELECT user_id, game_id FROM cart_items").fetchall())
    tables = (shop.cart_items, shop.users, shop.games, shop.order_items)
    refused = {r.seq: r.reason for r in C.cart_add_eligibility(load_log(spark, source, "shopper_commands"), *tables[1:]).collect()}
    want = {}
    for seq, action, user, game in con.execute(
        "SELECT DISTINCT seq, action, user_id, game_id FROM shopper_commands "
        "WHERE action IN ('cart_add', 'cart_remove', 'checkout') ORDER BY seq"
    ).fetchall():
        if action == "cart_add":
            want[seq] = refused[seq]
            if refused[seq] is None:
                cart.add((user, game))
        elif action == "cart_remove":
            want[seq] = "BAD_ID" if game is None or game <= 0 else None if (user, game) in cart else "NOT_IN_CART"
            cart.discard((user, game))
        else:
            mine = {pair for pair in cart if pair[0] == user}
            want[seq] = None if mine else "CART_EMPTY"
            cart -= mine
    assert {r.seq: r.reason for r in C.judge_cart_commands(load_log(spark, source, "shopper_commands"), *tables).collect()} == want


def test_a_day_is_published_once_and_whole(spark, sf0001, tmp_path, monkeypatch):
    shop, logs, root = load_shop(spark, sf0001), shop_day.day_logs(spark, sf0001), str(tmp_path / "shop")
    write = versions.publish

    def stop(spark, tables, root, version):
        tables["users"].write.parquet(f"{versions.version_path(root, version)}/attempt=stopped/users.parquet")
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        shop_day.run_day(spark, shop, logs, root)
    assert versions.committed_folders(spark, root) == []
    monkeypatch.setattr(versions, "publish", write)

    # Without purchases the day ends with the carts; what follows must equal buying one request at a time from there.
    nothing = logs["purchases"].selectExpr("seq", "ts", "user_id", "CAST(NULL AS ARRAY<STRING>) AS game_ids", "CAST(NULL AS STRING) AS game_id", "coupon_code")
    before, _ = shop_day.apply_day(shop, logs | {"purchases": nothing})
    save(before, tmp_path)
    shutil.copy(f"{sf0001}/purchase_requests.parquet", tmp_path)
    after = shop_day.run_day(spark, shop, logs, root)
    (_, folder), = versions.committed_folders(spark, root)
    outcomes = spark.read.parquet(f"{folder}/day_outcomes.parquet")
    got = {r.seq: r.reason for r in outcomes.where("stage = 'purchases'").collect()}
    assert got == {seq: reason for seq, (reason, *_) in models.purchases(str(tmp_path)).items()}
    commands = sum(log.select("seq").distinct().count() for log in logs.values()) - logs["shoppers"].where("action = 'coupon_check'").count()
    assert outcomes.count() == outcomes.select("stage", "seq").distinct().count() == commands

    again = shop_day.run_day(spark, after, logs, root)
    assert again.source == after.source and len(versions.committed_folders(spark, root)) == 1
