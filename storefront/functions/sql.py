"""DuckDB spellings of the column functions, used to write reference SQL.

Each helper returns SQL text for an expression over ``x`` that computes the
same value as the Spark column function of the same name, so the reference
queries beside each job read like the jobs themselves.
"""

WS = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def split_categories(x: str) -> str:
    return (
        f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), "
        f"lambda p: {trim_ws('p')}), lambda p: p <> '')"
    )


def asset_url(x: str, base_url: str) -> str:
    stripped = f"regexp_replace({trim_ws(x)}, '^/+', '')"
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' OR regexp_matches({x}, '^(?i)https?://') THEN NULL "
        f"WHEN lower({stripped}) LIKE 'uploads/%' THEN '{base_url}/' || {stripped} "
        f"ELSE '{base_url}/uploads/' || {stripped} END"
    )


def listing_image_url(x: str, base_url: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'default-image-url.jpg' ELSE {asset_url(x, base_url)} END"


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"
