"""Plain-Python serial models of the admin and account maintenance jobs.

Commands are replayed one at a time in seq order over Python copies of the
tables, following the rules each job documents.
"""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.models import _WS, trim
from tests.oracle import duck

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_categories(raw):
    if raw is None:
        return None
    t = trim(raw)
    pieces = None
    if t.startswith("[") and t.endswith("]"):
        try:
            value = json.loads(t, parse_constant=lambda c: None)
            if isinstance(value, list):
                pieces = [x for x in value if isinstance(x, str)]
        except ValueError:
            pieces = None
    if pieces is None:
        pieces = raw.split(",")
    out = []
    for p in pieces:
        p = trim(p)
        if p and p not in out:
            out.append(p)
    return out


def split_categories(csv):
    return [p for p in (trim(x) for x in (csv or "").split(",")) if p]


def catalog_key(title, tags):
    """Lower-cased trimmed title and the lower-cased tag multiset (the canonical string compared ignoring case)."""
    distinct = []
    for t in tags:
        if t not in distinct:
            distinct.append(t)
    return trim(title).lower(), tuple(sorted(t.lower() for t in distinct))


def canonical_len(tags):
    distinct = []
    for t in tags:
        if t not in distinct:
            distinct.append(t)
    return sum(len(t) for t in distinct) + 2 * max(len(distinct) - 1, 0)


def valid_price(text):
    if text is None:
        return False
    t = trim(text)
    if not NUMBER.fullmatch(t):
        return False
    v = float(t)
    return math.isfinite(v) and v >= 0


def valid_date(text):
    t = trim(text)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return False
    try:
        dt.date.fromisoformat(t)
        return True
    except ValueError:
        return False


def blank(text):
    return text is None or trim(text) == ""


def category_failure(parsed):
    if parsed is None or len(parsed) < 5:
        return "FEW_CATEGORIES"
    if any(len(t) < 2 for t in parsed):
        return "SHORT_CATEGORY"
    if canonical_len(parsed) > 80:
        return "CATEGORIES_TOO_LONG"
    return None


def _games(con):
    return {r[0]: {"title": r[1], "tags": split_categories(r[2])} for r in con.execute(
        "SELECT id, title, category_name FROM games").fetchall()}


def ingest(source):
    con = duck(source)
    games = _games(con)
    keys = {catalog_key(g["title"], g["tags"]) for g in games.values()}
    out = {}
    for seq, title, price, cats, image, date in con.execute(
        "SELECT seq, title, price, categories, image, release_date FROM admin_commands WHERE action = 'add_game' ORDER BY seq"
    ).fetchall():
        parsed = parse_categories(cats)
        if title is None or len(trim(title)) < 2:
            r = "BAD_TITLE"
        elif not valid_price(price):
            r = "BAD_PRICE"
        elif category_failure(parsed):
            r = category_failure(parsed)
        elif blank(image):
            r = "NO_IMAGE"
        elif not blank(date) and not valid_date(date):
            r = "BAD_DATE"
        elif catalog_key(title, parsed) in keys:
            r = "DUPLICATE"
        else:
            r = None
            keys.add(catalog_key(title, parsed))
        out[seq] = (r, trim(title) if r is None else None,
                    Decimal(trim(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) if r is None else None)
    return out


def patch_games(source):
    con = duck(source)
    games = _games(con)
    keys = {}
    for gid, g in games.items():
        keys.setdefault(catalog_key(g["title"], g["tags"]), set()).add(gid)
    seen = set()
    out = {}
    for seq, gid, title, price, cats, image, desc, date, clear in con.execute(
        "SELECT seq, game_id, title, price, categories, image, description, release_date, clear_description "
        "FROM admin_commands WHERE action = 'patch_game' ORDER BY seq"
    ).fetchall():
        parsed = parse_categories(cats)
        if gid is not None and gid in seen:
            r = "DUPLICATE_COMMAND"
        elif gid is None or gid not in games:
            r = "UNKNOWN_GAME"
        elif cats is not None and category_failure(parsed):
            r = category_failure(parsed)
        elif title is not None and len(trim(title)) < 2:
            r = "BAD_TITLE"
        elif price is not None and not valid_price(price):
            r = "BAD_PRICE"
        elif not blank(date) and not valid_date(date):
            r = "BAD_DATE"
        elif all(v is None for v in (title, price, cats, image, desc)) and blank(date) and not clear:
            r = "NOTHING_TO_CHANGE"
        else:
            new_title = trim(title) if title is not None else games[gid]["title"]
            new_tags = parsed if cats is not None else games[gid]["tags"]
            others = keys.get(catalog_key(new_title, new_tags), set()) - {gid}
            r = "DUPLICATE" if others else None
        if gid is not None:
            seen.add(gid)
        out[seq] = r
    return out


def register(source):
    con = duck(source)
    names = {trim(u).lower() for (u,) in con.execute("SELECT username FROM users").fetchall()}
    emails = {trim(e).lower() for (e,) in con.execute("SELECT email FROM users").fetchall()}
    out = {}
    for seq, name, email in con.execute(
        "SELECT seq, username, email FROM account_commands WHERE action = 'register' ORDER BY seq"
    ).fetchall():
        n = trim(name) if name is not None else None
        e = trim(email).lower() if email is not None else None
        if not n or not e:
            out[seq] = "MISSING_FIELDS"
        elif n.lower() in names or e in emails:
            out[seq] = "DUPLICATE"
        else:
            out[seq] = None
            names.add(n.lower())
            emails.add(e)
    return out


EMAIL_WS = re.compile(_WS)


def email_ok(email):
    e = trim(email).lower()
    if EMAIL_WS.search(e) or e.count("@") != 1:
        return False
    local, domain = e.split("@")
    return bool(local) and re.search(r".\..", domain) is not None


def patch_users(source):
    con = duck(source)
    users = {r[0]: r for r in con.execute("SELECT id, username, email FROM users").fetchall()}
    seen, taken = set(), set()
    out = {}
    for seq, uid, name, email, avatar in con.execute(
        "SELECT seq, user_id, username, email, avatar_url FROM account_commands WHERE action = 'update' ORDER BY seq"
    ).fetchall():
        if uid is not None and uid in seen:
            r = "DUPLICATE_COMMAND"
        elif uid is None or uid not in users:
            r = "UNKNOWN_USER"
        elif name is None and email is None and avatar is None:
            r = "NOTHING_TO_CHANGE"
        elif name is not None and not 2 <= len(trim(name)) <= 50:
            r = "BAD_USERNAME"
        elif email is not None and not email_ok(email):
            r = "BAD_EMAIL"
        elif any(
            oid != uid and ((name is not None and trim(name).lower() == trim(u).lower())
                            or (email is not None and trim(email).lower() == trim(e).lower()))
            for oid, u, e in users.values()
        ) or (name is not None and trim(name).lower() in taken) or (email is not None and trim(email).lower() in taken):
            r = "DUPLICATE"
        else:
            r = None
            taken |= {trim(x).lower() for x in (name, email) if x is not None}
        if uid is not None:
            seen.add(uid)
        out[seq] = r
    return out


def _missing(code, ctype, value, quota):
    return code is None or code == "" or ctype is None or ctype == "" or value is None or value == 0 or not quota


def coupons(source):
    """Outcomes of create_coupon, update_coupon and delete_coupon commands, each judged as its job does."""
    con = duck(source)
    stored = {r[0]: r[1] for r in con.execute("SELECT id, code FROM discount_codes").fetchall()}
    codes = {c.lower() for c in stored.values()}
    creates, updates, deletes = {}, {}, {}
    seen_upd, deleted = set(), set()
    for seq, action, cid, code, ctype, value, quota in con.execute(
        "SELECT seq, action, coupon_id, code, coupon_type, value, total_quota FROM admin_commands "
        "WHERE action IN ('create_coupon', 'update_coupon', 'delete_coupon') ORDER BY seq"
    ).fetchall():
        if action == "create_coupon":
            if _missing(code, ctype, value, quota):
                creates[seq] = "MISSING_FIELDS"
            elif code.lower() in codes:
                creates[seq] = "DUPLICATE"
            else:
                creates[seq] = None
                codes.add(code.lower())
        elif action == "update_coupon":
            if cid is not None and cid in seen_upd:
                r = "DUPLICATE_COMMAND"
            elif cid is None or cid not in stored:
                r = "UNKNOWN_COUPON"
            elif _missing(code, ctype, value, quota):
                r = "MISSING_FIELDS"
            elif any(o != cid and c.lower() == code.lower() for o, c in stored.items()):
                r = "DUPLICATE"
            else:
                r = None
            if cid is not None:
                seen_upd.add(cid)
            updates[seq] = r
        else:
            if cid is None or cid not in stored or cid in deleted:
                deletes[seq] = "UNKNOWN_COUPON"
            else:
                deletes[seq] = None
                deleted.add(cid)
    return creates, updates, deletes


def delete_games(source):
    con = duck(source)
    ids = {r[0] for r in con.execute("SELECT id FROM games").fetchall()}
    out, gone = {}, set()
    for seq, gid in con.execute("SELECT seq, game_id FROM admin_commands WHERE action = 'delete_game' ORDER BY seq").fetchall():
        if gid is None or gid not in ids or gid in gone:
            out[seq] = "UNKNOWN_GAME"
        else:
            out[seq] = None
            gone.add(gid)
    return out


def topups(source):
    con = duck(source)
    balances = {r[0]: Decimal(r[1] or 0) for r in con.execute("SELECT id, wallet_balance FROM users").fetchall()}
    out = {}
    for seq, uid, amount, note in con.execute(
        "SELECT DISTINCT seq, user_id, amount, note FROM shopper_commands WHERE action = 'topup' ORDER BY seq"
    ).fetchall():
        if amount is None or math.isnan(amount) or math.isinf(amount) or amount <= 0:
            out[seq] = ("INVALID_AMOUNT", None, None, None)
        elif uid is None or uid not in balances:
            out[seq] = ("UNKNOWN_USER", None, None, None)
        else:
            a = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            balances[uid] += a
            out[seq] = (None, a, balances[uid], (note if note is not None else "เติมเงิน")[:255])
    return out


def game_conflicts(source):
    """{(seq, conflicting game id)} for add and patch commands."""
    con = duck(source)
    games = _games(con)
    out = set()
    for seq, action, gid, title, cats in con.execute(
        "SELECT seq, action, game_id, title, categories FROM admin_commands WHERE action IN ('add_game', 'patch_game')"
    ).fetchall():
        parsed = parse_categories(cats)
        target = games.get(gid) if action == "patch_game" else None
        t = title if title is not None else (target["title"] if target else None)
        tags = parsed if parsed is not None else (target["tags"] if target else None)
        if t is None or tags is None:
            continue
        key = catalog_key(t, tags)
        for other, g in games.items():
            if catalog_key(g["title"], g["tags"]) == key and not (action == "patch_game" and other == gid):
                out.add((seq, other))
    return out


def parsed_categories(source):
    con = duck(source)
    return {seq: parse_categories(c) for seq, c in con.execute(
        "SELECT seq, categories FROM admin_commands WHERE categories IS NOT NULL").fetchall()}


def user_changes(source):
    con = duck(source)
    out = {}
    for seq, name, email, avatar in con.execute(
        "SELECT seq, username, email, avatar_url FROM account_commands WHERE action = 'update'"
    ).fetchall():
        if name is None and email is None and avatar is None:
            out[seq] = "NOTHING_TO_CHANGE"
        elif name is not None and not 2 <= len(trim(name)) <= 50:
            out[seq] = "BAD_USERNAME"
        elif email is not None and not email_ok(email):
            out[seq] = "BAD_EMAIL"
        else:
            out[seq] = None
    return out


def cart_adds(source):
    """{(user_id, game_id): qty} after applying only the cart adds, judged against the snapshot."""
    con = duck(source)
    users = dict(con.execute("SELECT id, role FROM users").fetchall())
    games = {r[0] for r in con.execute("SELECT id FROM games").fetchall()}
    owned = set(con.execute("SELECT user_id, game_id FROM order_items").fetchall())
    cart = {(u, g): q for u, g, q in con.execute("SELECT user_id, game_id, qty FROM cart_items").fetchall()}
    for _, u, g in con.execute(
        "SELECT DISTINCT seq, user_id, game_id FROM shopper_commands WHERE action = 'cart_add' ORDER BY seq"
    ).fetchall():
        if u in users and users[u] != "admin" and g is not None and g > 0 and g in games and (u, g) not in owned:
            if (u, g) in cart:
                q = cart[(u, g)]
                if q is not None and q <= 99:
                    cart[(u, g)] = min(99, q + 1)
            else:
                cart[(u, g)] = 1
    return cart
