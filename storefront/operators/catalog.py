"""The game catalog: listings, search, duplicate detection and admin maintenance jobs.

Maintenance jobs take the current ``games`` table and a DataFrame of admin
commands and return one outcome row per command (a null reason means
accepted). ``apply_*`` functions turn accepted outcomes into the next version
of the table; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import sql as S
from storefront.functions.categories import (
    canonical_categories,
    canonical_category_string,
    parse_categories,
    split_categories,
)
from storefront.functions.clock import epoch_millis, shop_date, shop_time
from storefront.functions.ranking import positions
from storefront.functions.text import is_blank, like_contains, python_trim, trim_ws
from storefront.functions.urls import asset_url
from storefront.functions.validation import (
    bad_title,
    category_failure,
    first_failure,
    is_price,
    parse_date,
    parse_price,
    valid_date,
    valid_price,
)
from storefront.operators.in_order import judge_in_order, next_version, values_after
from storefront.operators.joins import with_group_stats

# Upload rules: accepted declared types (matched ignoring case) and the size limit.
IMAGE_TYPES = ("image/png", "image/jpg", "image/jpeg", "image/webp")
MAX_IMAGE_BYTES = 2 * 1024 * 1024


def list_games(games: DataFrame, base_url: str) -> DataFrame:
    """The whole catalog with image URLs, numbered newest created first (then id descending)."""
    listed = positions(games, ["id"], [("created_at", False), ("id", False)], carry_all=False)
    return listed.select(
        "id", "title", "price", "category_name", asset_url("images", base_url).alias("image_url"),
        "release_date", "created_at", F.col("position").cast("bigint").alias("position"),
    )


def search_games(games: DataFrame, title: str | None = None, categories: str | None = None) -> DataFrame:
    """Games whose title contains ``title`` (ignoring case) and that carry any of ``categories``.

    ``categories`` is raw input parsed like a command's category field; tags
    compare ignoring case as whole tokens. A blank title or an empty list is
    no filter. Rows are numbered by id descending.
    """
    found = games
    needle = python_trim(title or "")
    if needle:
        found = found.where(F.col("title").ilike(like_contains(needle)))
    if categories is not None:
        wanted = F.transform(parse_categories(F.lit(categories)), lambda x: F.lower(x))
        tags = F.transform(split_categories("category_name"), lambda x: F.lower(x))
        found = found.where(
            F.when(F.coalesce(F.size(wanted), F.lit(0)) == 0, F.lit(True)).otherwise(F.arrays_overlap(tags, wanted))
        )
    found = found.select("id", "title", "price", "category_name", "images")
    return positions(found, ["id"], [("id", False)])


def catalog_key(title, category_name) -> tuple:
    """Natural key of a game: trimmed title and canonical categories, both lower-cased."""
    return F.lower(trim_ws(title)), F.lower(canonical_category_string(category_name))


def catalog_duplicates(games: DataFrame) -> DataFrame:
    """Games whose natural key (ignoring case) is shared with another game."""
    t, c = catalog_key("title", "category_name")
    keyed = games.select(F.col("id").alias("game_id"), t.alias("_t"), c.alias("_c"))
    return (
        with_group_stats(keyed, ["_t", "_c"], F.count(F.lit(1)).alias("group_size"), F.min("game_id").alias("first_id"))
        .where(F.col("group_size") > 1)
        .select("game_id", F.col("group_size").cast("bigint"), "first_id")
    )


def validate_games(commands: DataFrame) -> DataFrame:
    """First failing rule of each add-game submission, or null."""
    adds = commands.where(F.col("action") == "add_game").withColumn("_parsed", parse_categories("categories"))
    return adds.select("seq", _add_failure().alias("reason"))


def _add_failure(with_date: bool = False):
    """The first failing rule of a submission; ``with_date`` adds what matters once it is stored: its date, and a price that fits."""
    price_ok = valid_price("price") if with_date else is_price("price")
    rules = [
        (bad_title("title"), "BAD_TITLE"),
        (F.col("price").isNull() | ~price_ok, "BAD_PRICE"),
    ]
    cats = category_failure("_parsed")
    head = first_failure(*rules)
    tail_rules = [(is_blank("image"), "NO_IMAGE")]
    if with_date:
        tail_rules.append((~is_blank("release_date") & ~valid_date("release_date"), "BAD_DATE"))
    tail = first_failure(*tail_rules)
    return F.coalesce(head, cats, tail)


def game_conflicts(commands: DataFrame, games: DataFrame) -> DataFrame:
    """(command, existing game) pairs where an add or patch would duplicate another game's key.

    A patch takes a missing title or category list from its target game and
    never conflicts with the target itself. Commands without a full key give no row.
    """
    cmds = commands.where(F.col("action").isin("add_game", "patch_game")).select(
        "seq", "action", "game_id", "title", parse_categories("categories").alias("_parsed")
    )
    targets = games.select(
        F.col("id").alias("game_id"), F.col("title").alias("_old_title"), F.col("category_name").alias("_old_cats")
    )
    is_patch = F.col("action") == "patch_game"
    j = cmds.join(targets, "game_id", "left")
    title = F.when(F.col("title").isNotNull(), trim_ws("title")).when(is_patch, trim_ws("_old_title"))
    cats = F.when(F.col("_parsed").isNotNull(), canonical_categories("_parsed")).when(
        is_patch & F.col("_old_title").isNotNull(), canonical_category_string("_old_cats")
    )
    keyed = j.select(
        "seq", F.when(is_patch, F.col("game_id")).alias("_self"),
        F.lower(title).alias("_t"), F.lower(cats).alias("_c"),
    ).where(F.col("_t").isNotNull() & F.col("_c").isNotNull())
    t, c = catalog_key("title", "category_name")
    existing = games.select(F.col("id").alias("conflicting_game_id"), t.alias("_t"), c.alias("_c"))
    return (
        keyed.join(existing, ["_t", "_c"])
        .where(F.col("_self").isNull() | (F.col("_self") != F.col("conflicting_game_id")))
        .select("seq", "conflicting_game_id")
    )


def ingest_game_submissions(commands: DataFrame, games: DataFrame) -> DataFrame:
    """Judge add-game submissions and shape the accepted ones as catalog rows.

    After the field rules, a submission whose natural key (ignoring case)
    equals an existing game's, or an accepted submission's with a lower seq,
    is a DUPLICATE. One key per row, so the lowest valid seq per key wins.
    A blank release date defaults to the shop's calendar date of the request.
    """
    adds = commands.where(F.col("action") == "add_game").withColumn("_parsed", parse_categories("categories"))
    adds = adds.withColumn("_fail", _add_failure(with_date=True))
    adds = adds.withColumn("_title", trim_ws("title")).withColumn("_canon", canonical_categories("_parsed"))
    adds = adds.withColumn("_t", F.lower("_title")).withColumn("_c", F.lower("_canon"))
    t, c = catalog_key("title", "category_name")
    existing = games.select(t.alias("_t"), c.alias("_c")).distinct().withColumn("_exists", F.lit(True))
    j = adds.join(existing, ["_t", "_c"], "left")
    j = with_group_stats(
        j, ["_t", "_c"], F.min(F.when(F.col("_fail").isNull() & F.col("_exists").isNull(), F.col("seq"))).alias("_first")
    )
    reason = F.coalesce(
        F.col("_fail"),
        F.when(F.col("_exists").isNotNull() | ~F.col("seq").eqNullSafe(F.col("_first")), F.lit("DUPLICATE")),
    )
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    release = F.when(is_blank("release_date"), shop_date("ts")).otherwise(parse_date("release_date"))
    return j.select(
        "seq", "reason",
        F.when(ok, F.col("_title")).alias("title"),
        F.when(ok, parse_price("price")).alias("price"),
        F.when(ok, F.col("_canon")).alias("category_name"),
        F.when(ok, F.col("description")).alias("description"),
        F.when(ok, release).alias("release_date"),
        F.when(ok, F.col("image")).alias("images"),
        F.when(ok, F.col("ts")).alias("created_at"),
    )


def append_games(games: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog with accepted submissions appended under new ids above every issued id."""
    base = games.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = outcomes.where(F.col("reason").isNull()).select(
        (F.lit(base) + F.col("seq")).alias("id"), "title", "price", "category_name", "images", "description",
        "release_date", "created_at", F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return games.unionByName(new)


def _patch_failure(has_image):
    """The first rule that a patch's fields break, whatever the game: needs ``_parsed`` categories."""
    has_date = ~is_blank("release_date")
    supplied_any = (
        F.col("title").isNotNull() | F.col("price").isNotNull() | F.col("categories").isNotNull()
        | has_image | F.col("description").isNotNull() | has_date
        | F.coalesce(F.col("clear_description"), F.lit(False))
    )
    return F.coalesce(
        F.when(F.col("categories").isNotNull(), category_failure("_parsed")),
        first_failure(
            (F.col("title").isNotNull() & bad_title("title"), "BAD_TITLE"),
            (F.col("price").isNotNull() & ~valid_price("price"), "BAD_PRICE"),
            (has_date & ~valid_date("release_date"), "BAD_DATE"),
            (~supplied_any, "NOTHING_TO_CHANGE"),
        ),
    )


def patch_games(commands: DataFrame, games: DataFrame) -> DataFrame:
    """Judge partial game updates and give each accepted game's new values.

    Only the lowest seq per game is considered (DUPLICATE_COMMAND otherwise).
    Supplied fields replace (title trimmed, categories canonical, description
    trimmed); ``clear_description`` clears it; a blank date is ignored. A new
    image alone is a change, too. The merged natural key must not equal
    another game's.
    """
    patches = commands.where(F.col("action") == "patch_game").withColumn("_parsed", parse_categories("categories"))
    patches = with_group_stats(patches, ["game_id"], F.min("seq").alias("_first"))
    patches = patches.withColumn("_dup", F.col("game_id").isNotNull() & (F.col("seq") != F.col("_first"))).drop("_first")
    current = games.select(
        F.col("id").alias("game_id"), F.col("title").alias("_old_title"), F.col("price").alias("_old_price"),
        F.col("category_name").alias("_old_cats"), F.col("images").alias("_old_images"),
        F.col("description").alias("_old_desc"), F.col("release_date").alias("_old_date"), F.lit(True).alias("_known"),
    )
    j = patches.join(current, "game_id", "left")
    new_title = F.coalesce(trim_ws("title"), F.col("_old_title"))
    new_cats = F.when(F.col("_parsed").isNotNull(), canonical_categories("_parsed")).otherwise(F.col("_old_cats"))
    j = j.withColumn("_new_title", new_title).withColumn("_new_cats", new_cats)
    j = j.withColumn("_t", F.lower(trim_ws("_new_title"))).withColumn("_c", F.lower(canonical_category_string("_new_cats")))
    t, c = catalog_key("title", "category_name")
    others = games.select(F.col("id").alias("_other"), t.alias("_t"), c.alias("_c"))
    clashes = j.join(others, ["_t", "_c"]).where(F.col("_other") != F.col("game_id")).select("seq").distinct()
    j = j.join(clashes.withColumn("_clash", F.lit(True)), "seq", "left")
    reason = F.coalesce(
        first_failure((F.col("_dup"), "DUPLICATE_COMMAND"), (F.col("_known").isNull(), "UNKNOWN_GAME")),
        _patch_failure(F.col("image").isNotNull()),
        first_failure((F.col("_clash").isNotNull(), "DUPLICATE")),
    )
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    cleared = F.coalesce(F.col("clear_description"), F.lit(False))
    desc = F.when(cleared, F.lit(None).cast("string")).when(F.col("description").isNotNull(), trim_ws("description")).otherwise(
        F.col("_old_desc")
    )
    return j.select(
        "seq", "game_id", "reason",
        F.when(ok, F.col("_new_title")).alias("title"),
        F.when(ok, F.coalesce(parse_price("price"), F.col("_old_price"))).alias("price"),
        F.when(ok, F.col("_new_cats")).alias("category_name"),
        F.when(ok, desc).alias("description"),
        F.when(ok, F.when(~is_blank("release_date"), parse_date("release_date")).otherwise(F.col("_old_date"))).alias("release_date"),
        F.when(ok, F.coalesce(F.col("image"), F.col("_old_images"))).alias("images"),
    )


def apply_game_patches(games: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """The catalog after accepted patches, with ``updated_at`` stamped on changed games."""
    cols = ["title", "price", "category_name", "images", "description", "release_date"]
    changes = outcomes.where(F.col("reason").isNull()).select(
        F.col("game_id").alias("id"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_n_{c}") for c in cols]
    )
    j = games.join(changes, "id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        "id",
        *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        "created_at",
        F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*games.columns)


def delete_games(commands: DataFrame, games: DataFrame) -> DataFrame:
    """Judge hard deletes: UNKNOWN_GAME for null, unknown or already-deleted ids."""
    deletes = commands.where(F.col("action") == "delete_game").select("seq", "game_id")
    known = games.select(F.col("id").alias("game_id"), F.lit(True).alias("_known"))
    j = with_group_stats(deletes.join(known, "game_id", "left"), ["game_id"], F.min("seq").alias("_first"))
    reason = F.when(
        F.col("game_id").isNull() | F.col("_known").isNull() | (F.col("seq") != F.col("_first")), F.lit("UNKNOWN_GAME")
    )
    return j.select("seq", "game_id", reason.alias("reason"))


def drop_deleted(table: DataFrame, outcomes: DataFrame, id_col: str = "game_id") -> DataFrame:
    """The table without the rows whose delete was accepted (no cascade to other tables)."""
    gone = outcomes.where(F.col("reason").isNull()).select(F.col(id_col).alias("id"))
    return table.join(gone, "id", "left_anti")


GAME_FIELDS = ("title", "price", "category_name", "images", "description", "release_date")


def run_catalog_commands(commands: DataFrame, games: DataFrame, id_base: int) -> DataFrame:
    """Run add, patch and delete commands for games one at a time in seq order.

    Each sees the catalog that earlier accepted commands left, so a title and
    category set that was given up is free. ``commands`` may name a game by
    ``added_seq``, the seq of the command that added it. Field rules and
    reasons are those of the jobs for single kinds of command. An added game
    gets the id ``id_base`` + seq; ``id_base`` must be no less than any id in
    use or named by a command.

    Returns one row per command: ``seq``, ``id`` of the game, ``kind``,
    ``reason`` (null if accepted), ``at`` and the game's values after it.
    """
    commands = commands.withColumn("_parsed", parse_categories("categories"))
    adds = F.col("action") == "add_game"
    label = lambda id: F.concat(F.lit("game "), id)
    added_id = F.lit(id_base) + F.when(adds, F.col("seq")).otherwise(F.col("added_seq"))
    id = F.when(adds, added_id).otherwise(F.coalesce("game_id", added_id))
    given = lambda supplied, value: F.when(adds | supplied, F.struct(value.alias("value")))
    title, tags = trim_ws("title"), canonical_categories("_parsed")
    cleared = F.coalesce(F.col("clear_description"), F.lit(False))
    release = F.when(adds & is_blank("release_date"), shop_date("ts")).otherwise(parse_date("release_date"))
    prepared = commands.select(
        "seq", id.alias("id"), F.coalesce(label(id), F.concat(F.lit("none "), "seq")).alias("target"),
        F.when(adds, "add").when(F.col("action") == "patch_game", "change").otherwise("delete").alias("kind"),
        F.when(adds, _add_failure(with_date=True)).when(F.col("action") == "patch_game", _patch_failure(~is_blank("image"))).alias("fault"),
        F.array(F.lower(title), F.when(F.col("_parsed").isNotNull(), F.lower(tags))).alias("parts"),
        shop_time("ts").alias("at"),
        given(F.col("title").isNotNull(), title).alias("title"),
        given(F.col("price").isNotNull(), parse_price("price")).alias("price"),
        given(F.col("categories").isNotNull(), tags).alias("category_name"),
        given(~is_blank("image"), F.col("image")).alias("images"),
        given(F.col("description").isNotNull() | cleared, F.when(adds, F.col("description")).when(~cleared, trim_ws("description")))
        .alias("description"),
        given(~is_blank("release_date"), release).alias("release_date"),
    ).checkpoint()
    stored = games.withColumn("target", label(F.col("id")))
    names = stored.select("target", F.array(*catalog_key("title", "category_name")).alias("parts"))
    judged = judge_in_order(prepared.select("seq", "kind", "target", "parts", "fault"), names, [(0, 1)], "UNKNOWN_GAME", whole_name=True)
    return values_after(prepared.drop("parts", "fault").join(judged, "seq"), stored.select("target", *GAME_FIELDS), GAME_FIELDS)


def catalog_after(games: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog after the accepted commands that ``run_catalog_commands`` judged."""
    return next_version(games, outcomes, GAME_FIELDS, {"created_at": F.col("first_at")})


def image_manifest(uploads: DataFrame) -> DataFrame:
    """Accept uploads by declared type and size and derive the stored path of each accepted file."""
    mime = F.lower("mime")
    reason = first_failure(
        (mime.isNull() | ~mime.isin(*IMAGE_TYPES), "BAD_TYPE"),
        (F.col("size_bytes") > MAX_IMAGE_BYTES, "TOO_LARGE"),
    )
    ext = F.when(mime.isin("image/jpg", "image/jpeg"), "jpg").otherwise(F.substring_index(mime, "/", -1))
    with_reason = uploads.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return with_reason.select(
        "upload_id", "reason",
        F.when(ok, ext).alias("ext"),
        F.when(ok, F.concat(F.lit("/uploads/"), epoch_millis("uploaded_at").cast("string"), F.lit("."), ext)).alias("path"),
    )


def split_category_column(games: DataFrame) -> DataFrame:
    return games.select(F.col("id").alias("game_id"), split_categories("category_name").alias("categories"))


def canonical_category_column(games: DataFrame) -> DataFrame:
    return games.select(F.col("id").alias("game_id"), canonical_category_string("category_name").alias("canonical"))


def parsed_command_categories(commands: DataFrame) -> DataFrame:
    return commands.where(F.col("categories").isNotNull()).select(
        "seq", parse_categories("categories").alias("categories")
    )


def list_games_sql(base_url: str) -> str:
    return f"""
SELECT id, title, price, category_name, {S.asset_url('images', base_url)} AS image_url, release_date, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS BIGINT) AS position
FROM games
"""


SPLIT_CATEGORIES_SQL = f"SELECT id AS game_id, {S.split_categories('category_name')} AS categories FROM games"

IMAGE_MANIFEST_SQL = """
WITH u AS (SELECT upload_id, uploaded_at, lower(mime) AS m, size_bytes FROM image_uploads),
r AS (SELECT *, CASE WHEN m IS NULL OR m NOT IN ('image/png', 'image/jpg', 'image/jpeg', 'image/webp') THEN 'BAD_TYPE'
                     WHEN size_bytes > 2097152 THEN 'TOO_LARGE' END AS reason,
             CASE WHEN m IN ('image/jpg', 'image/jpeg') THEN 'jpg' ELSE split_part(m, '/', 2) END AS e FROM u)
SELECT upload_id, reason, CASE WHEN reason IS NULL THEN e END AS ext,
       CASE WHEN reason IS NULL THEN '/uploads/' || CAST(epoch_ms(uploaded_at) AS VARCHAR) || '.' || e END AS path
FROM r
"""


def asset_urls(games: DataFrame, users: DataFrame, base_url: str) -> DataFrame:
    """Absolute URLs of every game image and user avatar."""
    return games.select(F.lit("game").alias("kind"), "id", asset_url("images", base_url).alias("url")).unionByName(
        users.select(F.lit("user").alias("kind"), "id", asset_url("avatar_url", base_url).alias("url"))
    )


def asset_urls_sql(base_url: str) -> str:
    return (
        f"SELECT 'game' AS kind, id, {S.asset_url('images', base_url)} AS url FROM games UNION ALL "
        f"SELECT 'user', id, {S.asset_url('avatar_url', base_url)} FROM users"
    )


def search_games_sql(title, categories_json_list) -> str:
    """Reference SQL of search_games for a title and an already parsed category list."""
    needle = python_trim(title or "").replace("\\", "\\\\").replace("'", "''")
    title_filter = f"lower(title) LIKE lower('%{needle}%') ESCAPE '\\'" if needle else "TRUE"
    wanted = ", ".join("'" + c.lower().replace("'", "''") + "'" for c in categories_json_list)
    cats = (
        f"list_has_any(list_transform({S.split_categories('category_name')}, lambda x: lower(x)), [{wanted}])"
        if categories_json_list else "TRUE"
    )
    return f"""
SELECT id, title, price, category_name, images,
       CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position
FROM games WHERE {title_filter} AND {cats}
"""
