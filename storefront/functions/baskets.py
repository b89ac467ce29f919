"""Purchase baskets and the ledger notes that describe them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.text import col_of, coupon_code_key, trim_ws

# Ledger note text of the store (Thai): a purchase of n games reads
# "ซื้อ <n> เกม"; with a coupon " (ใช้โค้ด <CODE>)" follows; a top-up without a
# note reads "เติมเงิน".
PURCHASE_NOTE_PREFIX = "ซื้อ "
PURCHASE_NOTE_SUFFIX = " เกม"
COUPON_NOTE_PREFIX = " (ใช้โค้ด "
COUPON_NOTE_SUFFIX = ")"
TOPUP_NOTE = "เติมเงิน"
NOTE_MAX_CHARS = 255


def normalize_basket(game_ids, game_id) -> Column:
    """A clean basket: distinct positive 64-bit game ids in first-seen order.

    The list is used when non-null and non-empty, else the single id (older
    clients), else nothing. Each element is trimmed and kept only when it is a
    plain decimal integer (ASCII digits, optional '+') above 0 that fits in a
    BIGINT.
    """
    ids, single = col_of(game_ids), col_of(game_id)
    source = (
        F.when(ids.isNotNull() & (F.size(ids) > 0), ids)
        .when(single.isNotNull(), F.array(single))
        .otherwise(F.array().cast("array<string>"))
    )
    trimmed = F.transform(source, lambda x: trim_ws(x))
    parsed = F.transform(
        trimmed, lambda x: F.when(x.rlike(r"^\+?[0-9]+$"), x.try_cast("bigint"))
    )
    return F.array_distinct(F.filter(parsed, lambda x: x.isNotNull() & (x > 0)))


def purchase_note(n_games, code) -> Column:
    """Ledger note of a purchase of ``n_games`` games, naming the coupon when one applied."""
    code = col_of(code)
    coupon = F.when(
        code.isNotNull(), F.concat(F.lit(COUPON_NOTE_PREFIX), code, F.lit(COUPON_NOTE_SUFFIX))
    ).otherwise(F.lit(""))
    return F.concat(F.lit(PURCHASE_NOTE_PREFIX), col_of(n_games).cast("string"), F.lit(PURCHASE_NOTE_SUFFIX), coupon)


def purchase_note_for_request(basket, coupon_code) -> Column:
    """The note a purchase request would write, from its basket and raw coupon code."""
    return purchase_note(F.size(col_of(basket)), coupon_code_key(coupon_code))


def topup_note(note) -> Column:
    """Ledger note of a top-up: the given note or the default, cut to 255 characters."""
    return F.substring(F.coalesce(col_of(note), F.lit(TOPUP_NOTE)), 1, NOTE_MAX_CHARS)
