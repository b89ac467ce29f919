"""Category tag lists.

The catalog keeps a game's tags as one comma-joined string; commands send tags
as a JSON array text, comma text or a plain list. These expressions turn any of
those into clean arrays and back into the canonical stored string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.text import col_of, trim_ws


def _clean_pieces(pieces: Column) -> Column:
    trimmed = F.transform(pieces, lambda x: trim_ws(x))
    return F.filter(trimmed, lambda x: x.isNotNull() & (x != ""))


def split_categories(csv) -> Column:
    """Split a stored category string on commas, trim, drop blanks; keep order and repeats.

    A null string gives an empty array.
    """
    return _clean_pieces(F.split(F.coalesce(col_of(csv), F.lit("")), ",", -1))


def _json_array(text: Column) -> Column:
    """Parse ``text`` as a JSON array of variants, or null when it is not exactly one.

    try_parse_json stops at the end of the first value and ignores what follows,
    so the text is parsed as the value of an object member: any trailing
    garbage then breaks the object and the parse fails. Parsed once more as the
    content of an array, it must be a single element, not further members.
    """
    trimmed = trim_ws(text)
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")))
    arr = F.try_variant_get(wrapped, "$.v", "array<variant>")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]"))), "$", "array<variant>")
    shaped = trimmed.startswith("[") & trimmed.endswith("]") & (F.size(listed) == 1)
    return F.when(shaped, arr)


def parse_categories(raw) -> Column:
    """Parse raw category input into a clean, de-duplicated list.

    When the whole trimmed text is one JSON array, its string elements are taken
    in order and numbers, nulls and objects are dropped; otherwise the text is
    split on commas. Pieces are trimmed of all whitespace, blanks dropped, and
    repeats removed case-sensitively keeping the first. Null input gives null.
    """
    raw = col_of(raw)
    arr = _json_array(raw)
    strings = F.transform(
        arr,
        lambda e: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")),
    )
    pieces = F.when(arr.isNotNull(), strings).otherwise(F.split(raw, ",", -1))
    return F.when(raw.isNotNull(), F.array_distinct(_clean_pieces(pieces)))


def canonical_categories(tags) -> Column:
    """Sort a tag array in the Unicode root collation and join it with ', '.

    Repeats (exact) are removed first, keeping the first. So 'Racing' sorts
    before 'RPG', and 'rpg' before 'RPG'. A null array gives ''.
    """
    tags = F.coalesce(col_of(tags), F.array().cast("array<string>"))
    distinct = F.array_distinct(tags)
    ordered = F.array_sort(F.transform(distinct, lambda x: F.collate(x, "UNICODE")))
    return F.collate(F.array_join(ordered, ", "), "UTF8_BINARY")


def canonical_category_string(csv) -> Column:
    """Canonical form of a stored category string (split, de-duplicate, sort, join)."""
    return canonical_categories(split_categories(csv))
