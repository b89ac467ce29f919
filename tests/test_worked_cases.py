"""Worked cases on the tiny shop: leaderboards, badges, libraries, carts, search, coupons, settlement."""

from decimal import Decimal

import pytest

from storefront.operators import carts as C
from storefront.operators import coupons as K
from storefront.operators import customers as U
from storefront.operators import purchases as P
from storefront.operators import sales as S
from storefront import schemas
from tests.shop_builders import frame, purchase_requests, tiny_shop

BASE = "https://cdn.test"


@pytest.fixture(scope="module")
def shop(spark):
    return tiny_shop(spark)


def test_all_time_board_ranks_unsold_games_last(shop):
    rows = S.top_sellers(shop, BASE, "all").orderBy("rank").collect()
    assert [(r.game_id, r.purchases, r.rank) for r in rows] == [(1, 2, 1), (2, 2, 2), (3, 0, 3), (4, 0, 4)]
    assert {r.population for r in rows} == {4}
    assert all(r.image_url == "default-image-url.jpg" for r in rows)


def test_monthly_board_keeps_only_games_sold_in_the_month(shop):
    rows = S.top_sellers(shop, BASE, "month", "2024-01").orderBy("rank").collect()
    assert [(r.game_id, r.purchases) for r in rows] == [(1, 1), (2, 1)]
    assert {r.population for r in rows} == {2}
    assert str(rows[0].period_start) == "2024-01-01 00:00:00" and str(rows[0].period_end) == "2024-02-01 00:00:00"


@pytest.mark.parametrize("period,date", [("month", "2024-13"), ("day", "2024-02-30"), ("week", "2024-01"), ("year", "24")])
def test_bad_periods_are_errors(shop, period, date):
    with pytest.raises(ValueError):
        S.top_sellers(shop, BASE, period, date)


def test_badge_breaks_ties_by_revenue(shop):
    rows = {r.game_id: r.badge for r in S.game_detail(shop.games, shop.order_items, BASE).collect()}
    assert rows == {1: 2, 2: 1, 3: None, 4: None}


def test_library_lists_newest_first_with_store_revenue(shop):
    rows = S.user_library(shop).where("user_id = 1").orderBy("position").collect()
    assert [(r.game_id, r.revenue, r.game_count) for r in rows] == [(2, Decimal("40.00"), 2), (1, Decimal("20.00"), 2)]


def test_cart_subtotal_reads_null_quantity_as_one(shop):
    rows = {r.user_id: r.subtotal for r in C.cart_subtotals(shop.cart_items, shop.games, shop.users).collect()}
    assert rows[4] == Decimal("25.00") and rows[1] == Decimal("0.00")


def test_user_search_ignores_case(shop):
    rows = U.search_users(shop.users, "  ann ").orderBy("position").collect()
    assert [r.username for r in rows] == ["Ann", "Joanna"]
    with pytest.raises(ValueError):
        U.search_users(shop.users, " \t")


def test_coupon_preview(spark, shop):
    checks = frame(spark, schemas.SHOPPER_COMMANDS, [
        dict(seq=1, action="coupon_check", user_id=1, coupon_code="TEN"),
        dict(seq=2, action="coupon_check", user_id=2, coupon_code="TEN"),
        dict(seq=3, action="coupon_check", user_id=1, coupon_code="HALF"),
        dict(seq=4, action="coupon_check", user_id=1, coupon_code="GONE"),
        dict(seq=5, action="coupon_check", user_id=1, coupon_code=""),
    ])
    rows = {r.seq: r.reason for r in K.coupon_eligibility(checks, shop.discount_codes, shop.shop_orders).collect()}
    assert rows == {1: None, 2: "ALREADY_USED", 3: "COUPON_NOT_FOUND", 4: "COUPON_EXHAUSTED", 5: "MISSING_FIELDS"}


SETTLEMENT = [
    (1, 3, ["3"], None, "ROLE_NOT_ALLOWED", None),
    (2, 1, ["1", "3"], None, "ALREADY_OWNED", None),
    (3, 1, ["1", "9"], None, "UNKNOWN_GAME", None),
    (4, 2, ["3", "4"], "HALF", "INSUFFICIENT_FUNDS", None),
    (5, 1, ["3", "3", "0"], "half", None, ("9.99", "90.01")),
    (6, 4, ["3"], "HALF", "COUPON_NOT_FOUND", None),
    (7, 2, ["4"], "TEN", None, ("4.50", "5.50")),
    (8, 2, ["3"], "TEN", "COUPON_LIMIT", None),
    (9, 4, ["4"], "GONE", "COUPON_EXHAUSTED", None),
    (10, 4, ["1"], None, None, ("10.00", "40.00")),
    (11, 4, ["1"], None, "ALREADY_OWNED", None),
    (12, 9, ["0"], None, "NO_ITEMS", None),
    (13, 9, ["1"], None, "UNKNOWN_USER", None),
]


def test_settlement_of_the_tiny_shop(spark, shop):
    requests = purchase_requests(spark, [(s, u, g, c) for s, u, g, c, _, _ in SETTLEMENT])
    got = {r.seq: r for r in P.settle_purchase_requests(requests, shop).collect()}
    for seq, _, _, _, reason, money in SETTLEMENT:
        assert got[seq].reason == reason, seq
        if money:
            assert (str(got[seq].total_paid), str(got[seq].balance_after)) == money, seq


def test_settlement_tables_of_the_tiny_shop(spark, shop):
    requests = purchase_requests(spark, [(s, u, g, c) for s, u, g, c, _, _ in SETTLEMENT])
    outcomes = P.settle_purchase_requests(requests, shop)
    tables = P.settlement_tables(shop, outcomes)
    balances = {r.id: r.wallet_balance for r in tables["users"].collect()}
    assert balances == {1: Decimal("90.01"), 2: Decimal("5.50"), 3: None, 4: Decimal("40.00")}
    assert {r.code for r in tables["discount_codes"].collect()} == {"TEN", "GONE"}
    assert tables["cart_items"].count() == 0
    notes = sorted(r.note for r in tables["wallet_ledger"].collect())
    assert notes == sorted(["ซื้อ 1 เกม (ใช้โค้ด HALF)", "ซื้อ 1 เกม (ใช้โค้ด TEN)", "ซื้อ 1 เกม"])
    assert tables["order_items"].count() == 4 + 3
    assert tables["shop_orders"].select("id").distinct().count() == 2 + 3


def test_cart_adds_cap_and_keep_odd_quantities(spark, shop):
    cart = frame(spark, schemas.CART_ITEMS, [dict(id=1, user_id=1, game_id=3, qty=98), dict(id=2, user_id=2, game_id=3, qty=None)])
    cmds = frame(spark, schemas.SHOPPER_COMMANDS, [
        dict(seq=s, action="cart_add", user_id=u, game_id=g)
        for s, (u, g) in enumerate([(4, 2), (4, 2), (4, 2), (1, 3), (1, 3), (2, 3), (3, 3), (1, 1), (1, -1)], start=1)
    ])
    rows = {(r.user_id, r.game_id): r.qty for r in C.add_to_cart(cmds, cart, shop.users, shop.games, shop.order_items).collect()}
    assert rows == {(4, 2): 3, (1, 3): 99, (2, 3): None}
