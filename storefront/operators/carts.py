"""Shopping carts: cart lines and totals, add/remove/checkout commands and replays.

Cart commands arrive as shopper_commands rows (redelivered copies share a
seq). Adds are judged against the snapshot; a replay in seq order is reduced
to relational form: for each (user, game) the last reset (a remove of that
game or a checkout by that user) wipes the row, and only accepted adds after
it count, so no per-row loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import sql as S
from storefront.functions.money import money, zero_money
from storefront.functions.ranking import positions
from storefront.functions.urls import asset_url
from storefront.functions.validation import first_failure
from storefront.operators.joins import salted_join, with_group_stats
from storefront.sources.tables import distinct_commands

MAX_QTY = 99


def effective_qty(qty) -> F.Column:
    """Quantity a cart line counts with: null or 0 reads as 1."""
    return F.coalesce(F.nullif(qty, F.lit(0)), F.lit(1))


def _catalog(games: DataFrame) -> DataFrame:
    return games.select(
        F.col("id").alias("game_id"), "title", money(F.coalesce("price", zero_money())).alias("price"), "images",
        "category_name", "description", "release_date",
    )


def cart_lines(cart_items: DataFrame, games: DataFrame, base_url: str) -> DataFrame:
    """Cart rows of catalog games with catalog fields, effective quantity, image URL and position."""
    rows = salted_join(
        cart_items.select(F.col("id").alias("cart_id"), "user_id", "game_id", "qty"), _catalog(games), "game_id",
        salt_from=["cart_id"],
    )
    lines = rows.select(
        "cart_id", "user_id", "game_id", effective_qty(F.col("qty")).cast("int").alias("qty"), "title", "price",
        asset_url("images", base_url).alias("image_url"), "category_name", "description", "release_date",
    )
    return positions(
        lines, ["cart_id"], [("cart_id", False)], "position", group=["user_id"], carry_all=False
    ).select(*lines.columns, "position")


def cart_subtotals(cart_items: DataFrame, games: DataFrame, users: DataFrame) -> DataFrame:
    """Sum of price times effective quantity per user (0 for an empty cart)."""
    rows = salted_join(
        cart_items.select("id", "user_id", "game_id", "qty"), _catalog(games).select("game_id", "price"), "game_id",
        salt_from=["id"],
    )
    per_user = rows.groupBy("user_id").agg(
        F.sum(F.col("price") * effective_qty(F.col("qty"))).alias("subtotal"), F.count(F.lit(1)).alias("line_count")
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id", money(F.coalesce("subtotal", zero_money())).alias("subtotal"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def cart_documents(cart_items: DataFrame, games: DataFrame) -> DataFrame:
    """One cart document per user: lines newest cart id first, and the subtotal."""
    rows = salted_join(
        cart_items.select(F.col("id").alias("cart_id"), "user_id", "game_id", "qty"),
        _catalog(games).select("game_id", "title", "price"), "game_id", salt_from=["cart_id"],
    ).withColumn("qty", effective_qty(F.col("qty")).cast("int"))
    per_user = rows.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("cart_id", F.struct("game_id", "title", "price", "qty").alias("l"))), asc=False)
        .alias("_sorted"),
        F.sum(F.col("price") * F.col("qty")).alias("subtotal"),
    )
    return per_user.select(
        "user_id", money("subtotal").alias("subtotal"), F.transform("_sorted", lambda s: s["l"]).alias("lines")
    )


def cart_adds(commands: DataFrame) -> DataFrame:
    return distinct_commands(commands.where(F.col("action") == "cart_add")).select("seq", "user_id", "game_id")


def cart_add_eligibility(commands: DataFrame, users: DataFrame, games: DataFrame, order_items: DataFrame) -> DataFrame:
    """First failing check of each cart-add command against the snapshot, or null."""
    adds = cart_adds(commands)
    people = users.select(F.col("id").alias("user_id"), "role", F.lit(True).alias("_user"))
    j = adds.join(people, "user_id", "left")
    j = salted_join(j, games.select(F.col("id").alias("game_id"), F.lit(True).alias("_game")), "game_id", "left",
                    salt_from=["seq"])
    owned = order_items.select("user_id", "game_id", F.lit(True).alias("_owned")).dropDuplicates(["user_id", "game_id"])
    j = j.join(owned, ["user_id", "game_id"], "left")
    reason = first_failure(
        (F.col("_user").isNull(), "UNKNOWN_USER"),
        (F.col("role") == "admin", "ROLE_NOT_ALLOWED"),
        (F.col("game_id").isNull() | (F.col("game_id") <= 0), "BAD_ID"),
        (F.col("_game").isNull(), "UNKNOWN_GAME"),
        (F.col("_owned").isNotNull(), "ALREADY_OWNED"),
    )
    return j.select("seq", "user_id", "game_id", reason.alias("reason"))


def stale_cart_rows(cart_items: DataFrame, games: DataFrame, order_items: DataFrame) -> DataFrame:
    """Cart rows that can never be bought: the game is gone, or the user already owns it."""
    rows = cart_items.select(F.col("id").alias("cart_id"), "user_id", "game_id")
    rows = salted_join(rows, games.select(F.col("id").alias("game_id"), F.lit(True).alias("_game")), "game_id", "left",
                       salt_from=["cart_id"])
    owned = order_items.select("user_id", "game_id", F.lit(True).alias("_owned")).dropDuplicates(["user_id", "game_id"])
    rows = rows.join(owned, ["user_id", "game_id"], "left")
    cause = F.when(F.col("_game").isNull(), "UNKNOWN_GAME").when(F.col("_owned").isNotNull(), "ALREADY_OWNED")
    return rows.select("cart_id", "user_id", "game_id", cause.alias("cause")).where(F.col("cause").isNotNull())


def _raised(stored_qty, n_adds, has_row) -> F.Column:
    """Quantity after ``n_adds`` accepted adds: new rows start at 1; a null or >99 stored qty is kept."""
    q = stored_qty
    return (
        F.when(~has_row, F.least(F.lit(MAX_QTY), n_adds))
        .when(q.isNull() | (q > MAX_QTY), q)
        .when(n_adds > 0, F.least(F.lit(MAX_QTY), q + n_adds))
        .otherwise(q)
    ).cast("int")


def add_to_cart(commands: DataFrame, cart_items: DataFrame, users: DataFrame, games: DataFrame,
                order_items: DataFrame) -> DataFrame:
    """Cart rows after all accepted adds (snapshot eligibility), with their ids.

    Existing rows keep their id; a new row takes ``highest cart id + first
    accepted seq`` for its pair.
    """
    judged = cart_add_eligibility(commands, users, games, order_items)
    accepted = judged.where(F.col("reason").isNull()).groupBy("user_id", "game_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first")
    )
    stored = cart_items.select("id", "user_id", "game_id", "qty", F.lit(True).alias("_row"))
    j = stored.join(accepted, ["user_id", "game_id"], "full_outer")
    base = cart_items.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    has_row = F.col("_row").isNotNull()
    return j.select(
        F.coalesce(F.col("id"), F.lit(base) + F.col("_first")).alias("id"), "user_id", "game_id",
        _raised(F.col("qty"), F.coalesce("_n", F.lit(0)), has_row).alias("qty"),
    )


def remove_from_cart(commands: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Judge cart removals: BAD_ID, or NOT_IN_CART when absent or already removed by a lower seq."""
    removes = distinct_commands(commands.where(F.col("action") == "cart_remove")).select("seq", "user_id", "game_id")
    stored = cart_items.select("user_id", "game_id", F.lit(True).alias("_row"))
    j = removes.join(stored, ["user_id", "game_id"], "left")
    bad = F.col("game_id").isNull() | (F.col("game_id") <= 0)
    j = with_group_stats(j, ["user_id", "game_id"], F.min(F.when(~bad & F.col("_row").isNotNull(), F.col("seq"))).alias("_first"))
    reason = F.when(bad, "BAD_ID").when(F.col("_row").isNull() | ~F.col("seq").eqNullSafe(F.col("_first")), "NOT_IN_CART")
    return j.select("seq", "user_id", "game_id", reason.alias("reason"))


def drop_removed(cart_items: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.where(F.col("reason").isNull()).select("user_id", "game_id")
    return cart_items.join(gone, ["user_id", "game_id"], "left_anti")


def clear_carts(commands: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Judge checkouts: the first checkout of a user with rows removes them all; others are CART_EMPTY."""
    checkouts = distinct_commands(commands.where(F.col("action") == "checkout")).select("seq", "user_id")
    sizes = cart_items.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = with_group_stats(
        checkouts.join(sizes, "user_id", "left"), ["user_id"], F.min(F.when(F.col("_rows").isNotNull(), F.col("seq"))).alias("_first")
    )
    ok = F.col("_rows").isNotNull() & F.col("seq").eqNullSafe(F.col("_first"))
    return j.select(
        "seq", "user_id", F.when(~ok, F.lit("CART_EMPTY")).alias("reason"),
        F.when(ok, F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("removed"),
    )


def drop_cleared(cart_items: DataFrame, outcomes: DataFrame) -> DataFrame:
    cleared = outcomes.where(F.col("reason").isNull()).select("user_id")
    return cart_items.join(cleared, "user_id", "left_anti")


def replay_cart_commands(commands: DataFrame, cart_items: DataFrame, users: DataFrame, games: DataFrame,
                         order_items: DataFrame, id_base: int | None = None, eligible: DataFrame | None = None) -> DataFrame:
    """Final carts after every add, remove and checkout in seq order, starting from ``cart_items``.

    Per (user, game): the last reset is the latest remove of that game or
    checkout by that user; after a reset the row restarts from nothing, so
    its quantity is the number of accepted adds after the reset (capped).
    Without a reset the stored row takes all accepted adds. New rows get
    ``id_base + first counted seq`` (default: the highest stored id).
    ``eligible`` is the result of ``cart_add_eligibility``, if it is at hand.
    """
    adds = eligible if eligible is not None else cart_add_eligibility(commands, users, games, order_items)
    adds = adds.where(F.col("reason").isNull())
    cmds = distinct_commands(commands)
    removes = cmds.where((F.col("action") == "cart_remove") & F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
    last_remove = removes.groupBy("user_id", "game_id").agg(F.max("seq").alias("_rm"))
    last_checkout = (
        cmds.where((F.col("action") == "checkout") & F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.max("seq").alias("_co"))
    )
    stored = cart_items.select("id", "user_id", "game_id", "qty", F.lit(True).alias("_row"))
    pairs = (
        stored.select("user_id", "game_id")
        .unionByName(adds.select("user_id", "game_id"))
        .distinct()
    )
    j = pairs.join(last_remove, ["user_id", "game_id"], "left").join(last_checkout, "user_id", "left")
    j = j.withColumn("_reset", F.greatest("_rm", "_co"))
    counted = adds.join(j.select("user_id", "game_id", "_reset"), ["user_id", "game_id"]).where(
        F.col("_reset").isNull() | (F.col("seq") > F.col("_reset"))
    ).groupBy("user_id", "game_id").agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first"))
    j = j.join(counted, ["user_id", "game_id"], "left").join(stored, ["user_id", "game_id"], "left")
    n = F.coalesce("_n", F.lit(0))
    reset = F.col("_reset").isNotNull()
    qty = F.when(reset, F.when(n > 0, F.least(F.lit(MAX_QTY), n))).otherwise(
        F.when(F.col("_row").isNotNull() | (n > 0), _raised(F.col("qty"), n, F.col("_row").isNotNull()))
    ).cast("int")
    present = (reset & (n > 0)) | (~reset & (F.col("_row").isNotNull() | (n > 0)))
    base = id_base if id_base is not None else cart_items.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    keep_id = ~reset & F.col("_row").isNotNull()
    return j.where(present).select(
        F.when(keep_id, F.col("id")).otherwise(F.lit(base) + F.col("_first")).alias("id"), "user_id", "game_id",
        qty.alias("qty"),
    )


def judge_cart_commands(commands: DataFrame, cart_items: DataFrame, users: DataFrame, games: DataFrame,
                        order_items: DataFrame, eligible: DataFrame | None = None) -> DataFrame:
    """Outcome of every cart command when all run in seq order: ``seq`` and ``reason``.

    An add has the reasons of ``cart_add_eligibility``. A removal is
    NOT_IN_CART, and a checkout CART_EMPTY, if earlier commands left nothing to
    remove. Whether a game is in a cart follows from the latest add, removal
    and checkout before a command, so no cart is replayed row by row.
    ``eligible`` is the result of ``cart_add_eligibility``, if it is at hand.
    """
    adds = eligible if eligible is not None else cart_add_eligibility(commands, users, games, order_items)
    adds = adds.select("seq", F.col("reason").alias("_refused"))
    stored = cart_items.select("user_id", "game_id").distinct().withColumn("_stored", F.lit(True))
    sizes = cart_items.select("user_id", "game_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    cmds = distinct_commands(commands.where(F.col("action").isin("cart_add", "cart_remove", "checkout")))
    rows = (
        cmds.select("seq", "action", "user_id", "game_id").join(adds, "seq", "left")
        .join(stored, ["user_id", "game_id"], "left").join(sizes, "user_id", "left")
    )
    is_add = (F.col("action") == "cart_add") & F.col("_refused").isNull()
    is_remove, is_checkout = F.col("action") == "cart_remove", F.col("action") == "checkout"
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last = lambda which, *keys: F.coalesce(F.max(F.when(which, F.col("seq"))).over(earlier(*keys)), F.lit(-1))
    rows = rows.withColumn("_emptied", last(is_checkout, "user_id"))
    rows = rows.withColumn("_reset", F.greatest("_emptied", last(is_remove, "user_id", "game_id")))
    there = (last(is_add, "user_id", "game_id") > F.col("_reset")) | ((F.col("_reset") < 0) & F.col("_stored").isNotNull())
    rows = rows.withColumn("_there", there)
    grown = F.when(is_add & ~F.col("_there"), 1).when(is_remove & F.col("_there"), -1).otherwise(0)
    since = Window.partitionBy("user_id", "_emptied").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    at_first = F.when(F.col("_emptied") < 0, F.coalesce("_rows", F.lit(0))).otherwise(0)
    rows = rows.withColumn("_size", at_first + F.coalesce(F.sum(grown).over(since), F.lit(0)))
    reason = F.coalesce(
        F.col("_refused"),
        F.when(is_remove & (F.col("game_id").isNull() | (F.col("game_id") <= 0)), "BAD_ID").when(is_remove & ~F.col("_there"), "NOT_IN_CART")
        .when(is_checkout & (F.col("_size") <= 0), "CART_EMPTY"),
    )
    return rows.select("seq", "action", reason.alias("reason"))


def cart_conversion(commands: DataFrame, requests: DataFrame, games: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per game: customers who put it in their cart, then requested it, then bought it.

    A customer's adds of a game count once, from the earliest on, whether or
    not the cart took them. ``requests`` has ``seq``, ``ts``, ``user_id`` and a
    clean ``basket``; ``outcomes`` the ``reason`` of each request. Only
    requests at or after the first add count.
    """
    adds = commands.where((F.col("action") == "cart_add") & F.col("user_id").isNotNull()).groupBy("user_id", "game_id").agg(
        F.min("ts").alias("_added")
    )
    adds = adds.join(games.select(F.col("id").alias("game_id")).distinct(), "game_id", "left_semi")
    lines = requests.select("seq", "ts", "user_id", F.explode("basket").alias("game_id")).join(
        outcomes.select("seq", F.col("reason").isNull().alias("_accepted")), "seq"
    )
    wanted = adds.join(lines, ["user_id", "game_id"]).where(F.col("ts") >= F.col("_added")).groupBy("user_id", "game_id").agg(
        F.bool_or("_accepted").alias("_bought")
    )
    return adds.join(wanted, ["user_id", "game_id"], "left").groupBy("game_id").agg(
        F.count(F.lit(1)).alias("adders"), F.count("_bought").alias("requested"), F.count_if(F.col("_bought")).alias("bought")
    )


def cart_lines_sql(base_url: str) -> str:
    return f"""
SELECT c.id AS cart_id, c.user_id, c.game_id, CAST(coalesce(nullif(c.qty, 0), 1) AS INTEGER) AS qty, g.title,
       CAST(coalesce(g.price, 0) AS DECIMAL(18,2)) AS price, {S.asset_url('g.images', base_url)} AS image_url,
       g.category_name, g.description, g.release_date,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.id DESC) AS INTEGER) AS position
FROM cart_items c JOIN games g ON g.id = c.game_id
"""


CART_SUBTOTALS_SQL = """
WITH s AS (SELECT c.user_id, sum(coalesce(g.price, 0) * coalesce(nullif(c.qty, 0), 1)) AS subtotal, count(*) AS n
           FROM cart_items c JOIN games g ON g.id = c.game_id GROUP BY c.user_id)
SELECT u.id AS user_id, CAST(coalesce(s.subtotal, 0) AS DECIMAL(18,2)) AS subtotal, CAST(coalesce(s.n, 0) AS BIGINT) AS line_count
FROM users u LEFT JOIN s ON s.user_id = u.id
"""

CART_ADD_ELIGIBILITY_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, game_id FROM shopper_commands WHERE action = 'cart_add')
SELECT a.seq, a.user_id, a.game_id,
       CASE WHEN u.id IS NULL THEN 'UNKNOWN_USER' WHEN u.role = 'admin' THEN 'ROLE_NOT_ALLOWED'
            WHEN a.game_id IS NULL OR a.game_id <= 0 THEN 'BAD_ID' WHEN g.id IS NULL THEN 'UNKNOWN_GAME'
            WHEN EXISTS (SELECT 1 FROM order_items i WHERE i.user_id = a.user_id AND i.game_id = a.game_id)
            THEN 'ALREADY_OWNED' END AS reason
FROM a LEFT JOIN users u ON u.id = a.user_id LEFT JOIN games g ON g.id = a.game_id
"""

STALE_CART_ROWS_SQL = """
SELECT c.id AS cart_id, c.user_id, c.game_id,
       CASE WHEN g.id IS NULL THEN 'UNKNOWN_GAME' ELSE 'ALREADY_OWNED' END AS cause
FROM cart_items c LEFT JOIN games g ON g.id = c.game_id
WHERE g.id IS NULL OR EXISTS (SELECT 1 FROM order_items i WHERE i.user_id = c.user_id AND i.game_id = c.game_id)
"""

REMOVE_FROM_CART_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, game_id FROM shopper_commands WHERE action = 'cart_remove'),
j AS (SELECT r.*, c.id IS NOT NULL AS has_row, (r.game_id IS NULL OR r.game_id <= 0) AS bad
      FROM r LEFT JOIN cart_items c ON c.user_id = r.user_id AND c.game_id = r.game_id)
SELECT seq, user_id, game_id,
       CASE WHEN bad THEN 'BAD_ID'
            WHEN NOT has_row OR seq <> min(CASE WHEN NOT bad AND has_row THEN seq END)
                                      OVER (PARTITION BY user_id, game_id) THEN 'NOT_IN_CART' END AS reason
FROM j
"""

CLEAR_CARTS_SQL = """
WITH k AS (SELECT DISTINCT seq, user_id FROM shopper_commands WHERE action = 'checkout'),
s AS (SELECT user_id, count(*) AS n FROM cart_items GROUP BY user_id),
j AS (SELECT k.seq, k.user_id, s.n, min(CASE WHEN s.n IS NOT NULL THEN k.seq END) OVER (PARTITION BY k.user_id) AS first
      FROM k LEFT JOIN s ON s.user_id = k.user_id)
SELECT seq, user_id, CASE WHEN n IS NULL OR seq <> first THEN 'CART_EMPTY' END AS reason,
       CAST(CASE WHEN n IS NOT NULL AND seq = first THEN n ELSE 0 END AS BIGINT) AS removed
FROM j
"""
