"""Whitespace trimming, code-point lengths and the comparison keys of the store."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the store strips from both ends of user input: ASCII tab, line
# feed, vertical tab, form feed, carriage return, every Unicode separator
# (spaces such as U+00A0 and U+3000, line and paragraph separators) and the
# byte-order mark U+FEFF. Spark's own trim() only strips the ASCII space.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"
_OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip all leading and trailing whitespace, Unicode spaces included."""
    return F.regexp_replace(col_of(c), _OUTER_WHITESPACE, "")


def code_points(c) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(col_of(c))


def is_blank(c) -> Column:
    """True when the value is null or only whitespace."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def username_key(c) -> Column:
    """Stored form of a username: trimmed of all whitespace."""
    return trim_ws(c)


def email_key(c) -> Column:
    """Stored and compared form of an email: trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def coupon_code_key(c) -> Column:
    """Form of a coupon code typed at purchase: trimmed, upper-cased, null when blank."""
    return F.nullif(F.upper(trim_ws(c)), F.lit(""))


def like_contains(text: str) -> str:
    """A LIKE pattern matching values that contain ``text``.

    '%' and '_' in the text keep their wildcard meaning; a backslash is made
    literal by doubling it, because Spark rejects a dangling escape.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def python_trim(text: str) -> str:
    """The driver-side twin of trim_ws, used for scalar parameters."""
    return _PY_OUTER_WHITESPACE.sub("", text)


# The same character set as WHITESPACE_CLASS, spelled for Python's re module:
# ASCII controls, the Unicode space separators, U+2028, U+2029 and U+FEFF.
_PY_WHITESPACE_CLASS = "[\\t\\n\\x0b\\x0c\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"
_PY_OUTER_WHITESPACE = re.compile(f"^{_PY_WHITESPACE_CLASS}+|{_PY_WHITESPACE_CLASS}+$")
