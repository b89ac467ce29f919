"""Exact decimal money arithmetic: coupon discounts and half-up cent rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.text import col_of
from storefront.schemas import MONEY


def money(c) -> Column:
    """Cast to DECIMAL(18,2), the store's money type."""
    return col_of(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def clamp_percent(value) -> Column:
    """A coupon value as a percentage in 0..100; null counts as 0.

    coalesce comes first: least/greatest skip nulls, so a null would turn into 100.
    """
    return F.least(F.greatest(F.coalesce(col_of(value), zero_money()), zero_money()), F.lit(100).cast(MONEY))


def discount_amount(total, value) -> Column:
    """The total's clamped percentage, rounded half up to cents, never above the total."""
    total = col_of(total)
    share = F.round(total * clamp_percent(value) / F.lit(100), 2)
    return money(F.least(share, total))


def amount_paid(total, value) -> Column:
    """What remains of the total after the discount."""
    return money(col_of(total) - discount_amount(total, value))


def round_cents(amount) -> Column:
    """Round a double amount half up to cents as an exact decimal.

    The value goes through its decimal text form, so 0.005 rounds to 0.01 and
    binary artefacts of the double do not leak into the cents. An amount beyond
    the money type's range gives null.
    """
    return col_of(amount).cast("string").try_cast(MONEY)
