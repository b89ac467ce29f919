"""Build small shop tables in tests, with every unlisted column null."""

import datetime as dt
from decimal import Decimal

from storefront import schemas
from storefront.sources.tables import Shop


def frame(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def T(text):
    return dt.datetime.fromisoformat(text)


def tiny_shop(spark) -> Shop:
    """The tiny shop of the worked cases: four users, four games, two orders, three coupons, two cart rows."""
    users = frame(spark, schemas.USERS, [
        dict(id=1, username="Ann", email="ann@x.test", role="user", wallet_balance=D(100)),
        dict(id=2, username="bob", email="bob@x.test", role="user", wallet_balance=D(10)),
        dict(id=3, username="Joanna", email="jo@x.test", role="admin", wallet_balance=None),
        dict(id=4, username="dee", email="dee@x.test", role="user", wallet_balance=D(50)),
    ])
    games = frame(spark, schemas.GAMES, [
        dict(id=1, title="Alpha", price=D(10), created_at=T("2023-01-01")),
        dict(id=2, title="Beta", price=D(20), created_at=T("2023-01-02")),
        dict(id=3, title="Gamma", price=D("19.99"), created_at=T("2023-01-03")),
        dict(id=4, title="Delta", price=D(5), created_at=T("2023-01-04")),
    ])
    orders = frame(spark, schemas.ORDERS, [
        dict(id=1, user_id=1, total_before=D(30), discount_amount=D(0), total_paid=D(30), created_at=T("2024-01-31 23:59:59")),
        dict(id=2, user_id=2, total_before=D(30), discount_code_id=2, discount_amount=D(0), total_paid=D(30),
             created_at=T("2024-02-01 00:00:00")),
    ])
    items = frame(spark, schemas.ORDER_ITEMS, [
        dict(id=1, order_id=1, user_id=1, game_id=1, unit_price=D(10)),
        dict(id=2, order_id=1, user_id=1, game_id=2, unit_price=D(20)),
        dict(id=3, order_id=2, user_id=2, game_id=1, unit_price=D(10)),
        dict(id=4, order_id=2, user_id=2, game_id=2, unit_price=D(20)),
    ])
    stamp = T("2023-01-01")
    coupons = frame(spark, schemas.DISCOUNT_CODES, [
        dict(id=1, code="HALF", type="fixed", value=D(50), total_quota=1, used_count=0, per_user_limit=None,
             is_active=False, created_at=stamp, updated_at=stamp),
        dict(id=2, code="TEN", type="percent", value=D(10), total_quota=5, used_count=1, per_user_limit=2,
             is_active=True, created_at=stamp, updated_at=stamp),
        dict(id=3, code="GONE", type="percent", value=D(10), total_quota=1, used_count=1, per_user_limit=1,
             is_active=True, created_at=stamp, updated_at=stamp),
    ])
    carts = frame(spark, schemas.CART_ITEMS, [dict(id=1, user_id=4, game_id=1, qty=2), dict(id=2, user_id=4, game_id=4, qty=None)])
    ledger = frame(spark, schemas.WALLET_LEDGER, [])
    return Shop.of(spark, users=users, games=games, shop_orders=orders, order_items=items, discount_codes=coupons,
                   cart_items=carts, wallet_ledger=ledger)


def purchase_requests(spark, rows):
    """rows: (seq, user_id, [game ids as text], coupon code or None)."""
    return frame(spark, schemas.PURCHASE_REQUESTS, [
        dict(seq=s, ts=T("2025-01-01") + dt.timedelta(minutes=s), user_id=u, game_ids=g, coupon_code=c)
        for s, u, g, c in rows
    ])
