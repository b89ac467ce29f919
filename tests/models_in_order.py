"""Plain-Python runs of catalog, account and coupon commands, one at a time over dictionaries."""

from decimal import ROUND_HALF_UP, Decimal

from tests.models import trim
from tests.models_admin import blank, catalog_key, category_failure, email_ok, parse_categories, split_categories, valid_date, valid_price


def fits(price):
    return valid_price(price) and Decimal(trim(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) < 10**16


def _target(c, column, entities):
    key = c[column] if c[column] is not None else ("added", c["added_seq"])
    return key if key in entities else None


def run_catalog(commands, games, parse=parse_categories):
    """{seq: (reason, title, price, tag set, image, description)}; ``commands`` and ``games`` are rows as dictionaries."""
    entities = {g["id"]: {**g, "tags": split_categories(g["category_name"])} for g in games}
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        add, key = c["action"] == "add_game", None
        tags = parse(c["categories"])
        if not add and (key := _target(c, "game_id", entities)) is None:
            out[c["seq"]] = ("UNKNOWN_GAME",)
            continue
        if c["action"] == "delete_game":
            del entities[key]
            out[c["seq"]] = (None,)
            continue
        checks = [
            (c["title"] is None if add else False, "BAD_TITLE"), (c["title"] is not None and len(trim(c["title"])) < 2, "BAD_TITLE"),
            ((add or c["price"] is not None) and not fits(c["price"]), "BAD_PRICE"),
        ]
        tag_check = (add or c["categories"] is not None, category_failure(tags))
        checks = [*checks, tag_check] if add else [tag_check, *checks]
        checks.append((add and blank(c["image"]), "NO_IMAGE"))
        checks.append((not blank(c["release_date"]) and not valid_date(c["release_date"]), "BAD_DATE"))
        given = any(c[x] is not None for x in ("title", "price", "categories", "description"))
        checks.append((not (given or not blank(c["image"]) or not blank(c["release_date"]) or c["clear_description"]), "NOTHING_TO_CHANGE"))
        reason = next((why for holds, why in checks if holds and why), None)
        if reason is None:
            old = entities.get(key, {})
            new = {
                "title": trim(c["title"]) if c["title"] is not None else old["title"],
                "price": Decimal(trim(c["price"])).quantize(Decimal("0.01"), ROUND_HALF_UP) if c["price"] is not None else old["price"],
                "tags": tags if c["categories"] is not None else old["tags"],
                "images": c["image"] if not blank(c["image"]) else old["images"],
                "description": c["description"] if add else None if c["clear_description"]
                else trim(c["description"]) if c["description"] is not None else old["description"],
            }
            name = catalog_key(new["title"], new["tags"])
            if any(other != key and catalog_key(g["title"], g["tags"]) == name for other, g in entities.items()):
                reason = "DUPLICATE"
            else:
                entities[("added", c["seq"]) if add else key] = new
                out[c["seq"]] = (None, new["title"], new["price"], frozenset(new["tags"]), new["images"], new["description"])
        if reason:
            out[c["seq"]] = (reason,)
    return out


def run_accounts(commands, users):
    """{seq: (reason, username, email, avatar_url)}."""
    entities = {u["id"]: (u["username"], u["email"], u["avatar_url"]) for u in users}
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        name = trim(c["username"]) if c["username"] is not None else None
        email = trim(c["email"]).lower() if c["email"] is not None else None
        add = c["action"] == "register"
        key = ("added", c["seq"]) if add else _target(c, "user_id", entities)
        if add:
            reason = None if name and email else "MISSING_FIELDS"
        elif key is None:
            reason = "UNKNOWN_USER"
        elif name is None and email is None and c["avatar_url"] is None:
            reason = "NOTHING_TO_CHANGE"
        elif name is not None and not 2 <= len(name) <= 50:
            reason = "BAD_USERNAME"
        elif email is not None and not email_ok(c["email"]):
            reason = "BAD_EMAIL"
        else:
            reason = None
        if reason is None and any(
            other != key and ((name is not None and trim(n).lower() == name.lower()) or (email is not None and trim(e).lower() == email))
            for other, (n, e, _) in entities.items()
        ):
            reason = "DUPLICATE"
        if reason is None:
            old = entities.get(key, (None, None, None))
            entities[key] = tuple(new if new is not None else was for new, was in zip((name, email, c["avatar_url"]), old))
            out[c["seq"]] = (None, *entities[key])
        else:
            out[c["seq"]] = (reason, None, None, None)
    return out


def run_coupons(commands, coupons):
    """{seq: (reason, code, type, value, total_quota, used_count, is_active)}."""
    fields = ("code", "type", "value", "total_quota", "used_count", "is_active")
    entities = {c["id"]: tuple(c[f] for f in fields) for c in coupons}
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        add = c["action"] == "create_coupon"
        key = ("added", c["seq"]) if add else c["coupon_id"]
        new = (c["code"], c["coupon_type"], c["value"], c["total_quota"])
        if not add and key not in entities:
            reason = "UNKNOWN_COUPON"
        elif c["action"] == "delete_coupon":
            del entities[key]
            out[c["seq"]] = (None, *[None] * 6)
            continue
        elif not all(new):
            reason = "MISSING_FIELDS"
        elif any(other != key and held[0].lower() == c["code"].lower() for other, held in entities.items()):
            reason = "DUPLICATE"
        else:
            entities[key] = (*new, *(entities[key][4:] if not add else (0, True)))
            out[c["seq"]] = (None, *entities[key])
            continue
        out[c["seq"]] = (reason, *[None] * 6)
    return out
