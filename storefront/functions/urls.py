"""Absolute URLs for stored image and avatar paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.functions.text import col_of, trim_ws

# Placeholder image a leaderboard shows when a game has no image path.
DEFAULT_IMAGE = "default-image-url.jpg"


def asset_url(path, base_url: str) -> Column:
    """Turn a stored path into ``<base_url>/uploads/<file>``.

    Null when the path is null, empty, or already an absolute http(s) URL in
    any case (tested before trimming). Otherwise the path is trimmed, leading
    slashes are removed and 'uploads/' is prefixed unless it is already there
    in any case. '/uploads/a.png', '//a.png' and 'a.png' give the same URL.
    """
    path = col_of(path)
    stripped = F.regexp_replace(trim_ws(path), "^/+", "")
    relative = F.when(F.lower(stripped).startswith("uploads/"), stripped).otherwise(
        F.concat(F.lit("uploads/"), stripped)
    )
    absolute = path.isNull() | (path == "") | path.rlike("(?i)^https?://")
    return F.when(~absolute, F.concat(F.lit(base_url.rstrip("/") + "/"), relative))


def listing_image_url(path, base_url: str) -> Column:
    """Leaderboard image: the placeholder for a null or empty path, else asset_url."""
    path = col_of(path)
    return F.when(path.isNull() | (path == ""), F.lit(DEFAULT_IMAGE)).otherwise(asset_url(path, base_url))
