"""Field rules shared by the command-validation jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.categories import canonical_categories
from storefront.functions.text import WHITESPACE_CLASS, code_points, col_of, email_key, trim_ws

# A decimal number as typed into a form: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. NaN, Infinity, hex and
# words do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Category rules of the catalog.
MIN_CATEGORIES = 5
MIN_CATEGORY_CHARS = 2
MAX_CATEGORY_STRING_CHARS = 80
MIN_TITLE_CHARS = 2


def first_failure(*rules) -> Column:
    """The reason of the first rule whose condition holds, else null.

    ``rules`` are ``(condition, reason)`` pairs; a null condition counts as false.
    """
    out = None
    for condition, reason in rules:
        out = F.when(F.coalesce(condition, F.lit(False)), F.lit(reason)) if out is None else out.when(
            F.coalesce(condition, F.lit(False)), F.lit(reason)
        )
    return out.otherwise(F.lit(None).cast("string"))


def is_price(price) -> Column:
    """True when the text, trimmed, is a finite decimal number >= 0, however large."""
    t = trim_ws(price)
    as_double = t.try_cast("double")
    return (
        t.rlike(NUMBER_PATTERN)
        & as_double.isNotNull()
        & ~F.isnan(as_double)
        & (as_double != float("inf"))
        & (as_double >= 0)
    )


def valid_price(price) -> Column:
    """True when the text is a price that fits the money type."""
    return is_price(price) & parse_price(price).isNotNull()


def parse_price(price) -> Column:
    """The price text as money, rounded half up to cents."""
    return trim_ws(price).try_cast("decimal(18,2)")


def valid_date(text) -> Column:
    """True when the trimmed text is a real calendar date written YYYY-MM-DD."""
    t = trim_ws(text)
    return t.rlike(DATE_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def parse_date(text) -> Column:
    return F.try_to_date(trim_ws(text), "yyyy-MM-dd")


def bad_title(title) -> Column:
    return col_of(title).isNull() | (code_points(trim_ws(title)) < MIN_TITLE_CHARS)


def category_failure(parsed) -> Column:
    """The first failing category rule of a parsed tag list, or null."""
    parsed = col_of(parsed)
    return first_failure(
        (parsed.isNull() | (F.size(parsed) < MIN_CATEGORIES), "FEW_CATEGORIES"),
        (F.exists(parsed, lambda x: code_points(x) < MIN_CATEGORY_CHARS), "SHORT_CATEGORY"),
        (code_points(canonical_categories(parsed)) > MAX_CATEGORY_STRING_CHARS, "CATEGORIES_TOO_LONG"),
    )


def username_in_range(username) -> Column:
    n = code_points(trim_ws(username))
    return (n >= 2) & (n <= 50)


def email_well_formed(email) -> Column:
    """Trimmed, lower-cased email without whitespace, with one '@', text before it
    and a dot with a character on each side after it."""
    e = email_key(email)
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    return (
        ~e.rlike(WHITESPACE_CLASS)
        & (F.size(F.split(e, "@", -1)) == 2)
        & (F.char_length(local) > 0)
        & domain.rlike(r".\..")
    )
