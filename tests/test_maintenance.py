"""Maintenance jobs against plain-Python serial models, on sf0.01 and on the odd-rows copy."""

import os

import pytest

from storefront import schemas
from storefront.operators import catalog as G
from storefront.operators import coupons as K
from storefront.operators import customers as U
from storefront.operators import wallet as W
from storefront.sources.tables import load_log, load_shop
from tests import models_admin as M
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


def _reasons(df):
    return {r["seq"]: r["reason"] for r in df.collect()}


def test_ingest_game_submissions(spark, source):
    got = {r.seq: (r.reason, r.title, r.price) for r in
           G.ingest_game_submissions(load_log(spark, source, "admin_commands"), load_shop(spark, source).games).collect()}
    assert got == M.ingest(source)


def test_validate_games_matches_the_field_rules(spark, source):
    got = _reasons(G.validate_games(load_log(spark, source, "admin_commands")))
    want = {s: (r if r not in ("BAD_DATE", "DUPLICATE") else None) for s, (r, _, _) in M.ingest(source).items()}
    assert got == want


def test_patch_games(spark, source):
    got = _reasons(G.patch_games(load_log(spark, source, "admin_commands"), load_shop(spark, source).games))
    assert got == M.patch_games(source)


def test_delete_games(spark, source):
    got = _reasons(G.delete_games(load_log(spark, source, "admin_commands"), load_shop(spark, source).games))
    assert got == M.delete_games(source)


def test_register_users(spark, source):
    got = _reasons(U.register_users(load_shop(spark, source).users, load_log(spark, source, "account_commands")))
    assert got == M.register(source)


def test_patch_users(spark, source):
    got = _reasons(U.patch_users(load_shop(spark, source).users, load_log(spark, source, "account_commands")))
    assert got == M.patch_users(source)


def test_coupon_maintenance(spark, source):
    cmds = load_log(spark, source, "admin_commands")
    coupons = load_shop(spark, source).discount_codes
    creates, updates, deletes = M.coupons(source)
    assert _reasons(K.create_coupons(cmds, coupons)) == creates
    assert _reasons(K.update_coupons(cmds, coupons)) == updates
    assert _reasons(K.delete_coupons(cmds, coupons)) == deletes


def test_wallet_topups(spark, source):
    out = W.apply_wallet_topups(load_shop(spark, source).users, load_log(spark, source, "shopper_commands"))
    got = {r.seq: (r.reason, r.amount, r.balance_after, r.note) for r in out.collect()}
    assert got == M.topups(source)


def test_game_conflicts(spark, source):
    got = {(r.seq, r.conflicting_game_id) for r in
           G.game_conflicts(load_log(spark, source, "admin_commands"), load_shop(spark, source).games).collect()}
    assert got == M.game_conflicts(source)


def test_parse_categories(spark, source):
    got = {r.seq: r.categories for r in G.parsed_command_categories(load_log(spark, source, "admin_commands")).collect()}
    assert got == M.parsed_categories(source)


def test_validate_user_changes(spark, source):
    assert _reasons(U.validate_user_changes(load_log(spark, source, "account_commands"))) == M.user_changes(source)


def test_add_to_cart(spark, source):
    from storefront.operators import carts as C

    shop = load_shop(spark, source)
    out = C.add_to_cart(load_log(spark, source, "shopper_commands"), shop.cart_items, shop.users, shop.games, shop.order_items)
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert {(r.user_id, r.game_id): r.qty for r in rows} == M.cart_adds(source)


def test_purchase_funnel(spark, source):
    import datetime as dt
    from collections import defaultdict
    from decimal import Decimal

    from storefront.operators import purchases as P
    from tests import models
    from tests.oracle import duck

    judged = models.purchases(source, serial=False)
    ts = dict(duck(source).execute("SELECT seq, ts FROM purchase_requests").fetchall())
    want = defaultdict(lambda: [0, Decimal("0.00")])
    for seq, (reason, paid, _) in judged.items():
        key = ((ts[seq] + dt.timedelta(hours=7)).date(), reason or "ACCEPTED")
        want[key][0] += 1
        if reason is None:
            want[key][1] += paid
    got = {(r.day, r.outcome): [r.requests, r.amount] for r in
           P.purchase_funnel(load_log(spark, source, "purchase_requests"), load_shop(spark, source)).collect()}
    assert got == dict(want)


def test_two_updates_cannot_take_one_name(spark):
    users = spark.createDataFrame([(i, f"name{i}", f"m{i}@x.org", "user", None, None, None) for i in (1, 2, 3)], schemas.USERS)
    commands = spark.createDataFrame(
        [(1, None, "update", 1, "carol", None, None), (2, None, "update", 2, " Carol", None, None),
         (3, None, "update", 3, None, None, "a.png")], schemas.ACCOUNT_COMMANDS)
    assert _reasons(U.patch_users(users, commands)) == {1: None, 2: "DUPLICATE", 3: None}


def test_a_submission_may_have_any_finite_price(spark):
    row = (1, None, "add_game", None, None, "Title", "1e20", "aa,bb,cc,dd,ee", "x.png", None, None, None, None, None, None, None)
    commands = spark.createDataFrame([row], schemas.ADMIN_COMMANDS)
    games = spark.createDataFrame([], schemas.GAMES)
    assert _reasons(G.validate_games(commands)) == {1: None}
    # It cannot be stored, though.
    assert _reasons(G.ingest_game_submissions(commands, games)) == {1: "BAD_PRICE"}
