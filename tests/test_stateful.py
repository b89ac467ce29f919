"""Stateful jobs against plain-Python serial models on the sf0.01 tables."""

from decimal import Decimal

from storefront.operators import carts as C
from storefront.operators import purchases as P
from storefront.plans import carts
from storefront.sources.tables import load_log, load_shop
from tests import models
from tests.oracle import duck


def _as_dict(df):
    return {
        r["seq"]: (r["reason"], r["total_paid"], r["balance_after"] if "balance_after" in r else None)
        for r in df.collect()
    }


def test_settlement_matches_serial_model(spark, sf001):
    out = P.settle_purchase_requests(load_log(spark, sf001, "purchase_requests"), load_shop(spark, sf001))
    got = {r["seq"]: (r["reason"], r["total_paid"], r["balance_after"]) for r in out.collect()}
    want = models.purchases(sf001, serial=True)
    assert got.keys() == want.keys()
    diff = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert not diff, diff[:5]
    reasons = {v[0] for v in want.values()}
    assert {"NO_ITEMS", "UNKNOWN_USER", "ROLE_NOT_ALLOWED", "UNKNOWN_GAME", "ALREADY_OWNED",
            "COUPON_NOT_FOUND", "INSUFFICIENT_FUNDS", None} <= reasons


def test_pricing_matches_model_judging_alone(spark, sf001):
    out = P.price_purchase_requests(load_log(spark, sf001, "purchase_requests"), load_shop(spark, sf001))
    got = {r["seq"]: (r["reason"], r["total_paid"] if r["reason"] is None else None) for r in out.collect()}
    want = {s: (v[0], v[1]) for s, v in models.purchases(sf001, serial=False).items()}
    diff = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert not diff, diff[:5]


def test_settlement_split_by_seq_gives_same_outcomes(spark, sf0001):
    requests = load_log(spark, sf0001, "purchase_requests")
    shop = load_shop(spark, sf0001)
    whole = {r["seq"]: r["reason"] for r in P.settle_purchase_requests(requests, shop).collect()}
    seqs = sorted(whole)
    cut = seqs[len(seqs) // 2]
    first = P.settle_purchase_requests(requests.where(requests.seq <= cut), shop)
    tables = P.settlement_tables(shop, first)
    second_shop = shop.replace(**tables)
    second = P.settle_purchase_requests(requests.where(requests.seq > cut), second_shop)
    pieces = {r["seq"]: r["reason"] for r in first.collect()}
    pieces.update({r["seq"]: r["reason"] for r in second.collect()})
    assert pieces == whole


def test_cart_replay_matches_serial_model(spark, sf001):
    shop = load_shop(spark, sf001)
    out = C.replay_cart_commands(
        load_log(spark, sf001, "shopper_commands"), shop.cart_items, shop.users, shop.games, shop.order_items
    )
    got = {(r["user_id"], r["game_id"]): r["qty"] for r in out.collect()}
    assert got == models.cart_replay(sf001)


def test_discount_rounds_half_up_exactly():
    assert models.discount(Decimal("19.99"), 50) == Decimal("10.00")


def test_cart_conversion(spark, sf001):
    """Counted customer by customer from the serial settlement."""
    con, outcomes = duck(sf001), models.purchases(sf001)
    games = {g for (g,) in con.execute("SELECT id FROM games").fetchall()}
    first = {}
    for user, game, ts in con.execute("SELECT user_id, game_id, ts FROM shopper_commands WHERE action = 'cart_add'").fetchall():
        if user is not None and game in games:
            first[user, game] = min(ts, first.get((user, game), ts))
    asked, bought = set(), set()
    for seq, ts, user, ids, single in con.execute("SELECT seq, ts, user_id, game_ids, game_id FROM purchase_requests").fetchall():
        for game in models.basket(ids, single):
            if (user, game) in first and ts >= first[user, game]:
                asked.add((user, game))
                if outcomes[seq][0] is None:
                    bought.add((user, game))
    want = {g: tuple(sum(game == g for _, game in pairs) for pairs in (first, asked, bought)) for _, g in first}
    assert {row[0]: tuple(row)[1:] for row in carts.cart_conversion(spark, sf001).collect()} == want
