"""Plain-Python serial models of the stateful jobs, used as brute-force references.

They read the Parquet tables with DuckDB into Python objects and replay the
commands one at a time, exactly as the store would serve them.
"""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from tests.oracle import duck

_WS = "[\\t\\n\\x0b\\x0c\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"
_OUTER = re.compile(f"^{_WS}+|{_WS}+$")


def trim(text):
    return None if text is None else _OUTER.sub("", text)


def basket(game_ids, game_id):
    src = list(game_ids) if game_ids else ([game_id] if game_id is not None else [])
    out = []
    for x in src:
        if x is None:
            continue
        x = trim(x)
        if re.fullmatch(r"\+?[0-9]+", x):
            v = int(x)
            if 0 < v < 2**63 and v not in out:
                out.append(v)
    return out


def cents(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def discount(total, value):
    p = min(max(Decimal(value or 0), Decimal(0)), Decimal(100))
    return min(cents(total * p / 100), total)


def _snapshot(source):
    con = duck(source)
    users = {r[0]: [r[1], Decimal(r[2] or 0)] for r in con.execute("SELECT id, role, wallet_balance FROM users").fetchall()}
    games = {r[0]: Decimal(r[1] or 0) for r in con.execute("SELECT id, price FROM games").fetchall()}
    owned = set(con.execute("SELECT user_id, game_id FROM order_items").fetchall())
    coupons = {}
    for cid, code, value, quota, used, limit in con.execute(
        "SELECT id, code, value, total_quota, used_count, per_user_limit FROM discount_codes ORDER BY id"
    ).fetchall():
        coupon = {"id": cid, "value": value, "quota": quota, "used": used, "limit": limit or 1}
        coupons.setdefault(trim(code).upper(), []).append(coupon)
    prior = Counter(
        con.execute(
            "SELECT user_id, discount_code_id FROM (SELECT DISTINCT id, user_id, discount_code_id FROM shop_orders) "
            "WHERE discount_code_id IS NOT NULL"
        ).fetchall()
    )
    requests = con.execute(
        "SELECT seq, user_id, game_ids, game_id, coupon_code FROM purchase_requests ORDER BY seq"
    ).fetchall()
    return users, games, owned, coupons, prior, requests


def purchases(source, serial=True):
    """{seq: (reason, total_paid, balance_after)}; ``serial=False`` judges each request alone."""
    users, games, owned, coupons, prior, requests = _snapshot(source)
    out = {}
    for seq, user_id, game_ids, game_id, coupon_code in requests:
        b = basket(game_ids, game_id)
        code = trim(coupon_code).upper() if coupon_code is not None and trim(coupon_code) else None
        coupon = coupons[code][0] if coupons.get(code) else None
        reason, paid = None, None
        if not b:
            reason = "NO_ITEMS"
        elif user_id not in users:
            reason = "UNKNOWN_USER"
        elif users[user_id][0] != "user":
            reason = "ROLE_NOT_ALLOWED"
        elif any(g not in games for g in b):
            reason = "UNKNOWN_GAME"
        elif any((user_id, g) in owned for g in b):
            reason = "ALREADY_OWNED"
        elif code and coupon is None:
            reason = "COUPON_NOT_FOUND"
        elif coupon and coupon["used"] >= coupon["quota"]:
            reason = "COUPON_EXHAUSTED"
        elif coupon and prior[(user_id, coupon["id"])] >= coupon["limit"]:
            reason = "COUPON_LIMIT"
        else:
            total = sum((games[g] for g in b), Decimal(0))
            paid = total - (discount(total, coupon["value"]) if coupon else Decimal(0))
            if users[user_id][1] < paid:
                reason = "INSUFFICIENT_FUNDS"
        if reason is None and serial:
            users[user_id][1] -= paid
            owned.update((user_id, g) for g in b)
            if coupon:
                prior[(user_id, coupon["id"])] += 1
                before = coupon["used"]
                coupon["used"] += 1
                if before < coupon["quota"] <= coupon["used"]:
                    del coupons[code][0]
        out[seq] = (reason, paid if reason is None else None, users[user_id][1] if reason is None else None)
    return out


def cart_replay(source):
    """{(user_id, game_id): qty} after replaying cart commands serially."""
    con = duck(source)
    users = dict(con.execute("SELECT id, role FROM users").fetchall())
    games = {r[0] for r in con.execute("SELECT id FROM games").fetchall()}
    owned = set(con.execute("SELECT user_id, game_id FROM order_items").fetchall())
    cart = {(u, g): q for u, g, q in con.execute("SELECT user_id, game_id, qty FROM cart_items").fetchall()}
    cmds = con.execute(
        "SELECT DISTINCT seq, action, user_id, game_id FROM shopper_commands "
        "WHERE action IN ('cart_add', 'cart_remove', 'checkout') ORDER BY seq"
    ).fetchall()
    for _, action, u, g in cmds:
        if action == "cart_add":
            ok = u in users and users[u] != "admin" and g is not None and g > 0 and g in games and (u, g) not in owned
            if not ok:
                continue
            if (u, g) in cart:
                q = cart[(u, g)]
                if q is not None and q <= 99:
                    cart[(u, g)] = min(99, q + 1)
            else:
                cart[(u, g)] = 1
        elif action == "cart_remove":
            cart.pop((u, g), None)
        else:
            for key in [k for k in cart if k[0] == u]:
                del cart[key]
    return cart
