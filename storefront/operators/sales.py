"""Sales figures and best-seller rankings.

The heavy step everywhere is order_items joined to its order for the sale
time. Items are aggregated per game *before* anything is joined to the catalog,
so partial (map-side) aggregation absorbs the hit game and only one row per game
crosses the network afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import sql as S
from storefront.functions.categories import split_categories
from storefront.functions.money import money, zero_money
from storefront.functions.periods import period_bounds, period_end, period_label, period_start
from storefront.functions.ranking import positions
from storefront.functions.urls import asset_url, listing_image_url
from storefront.operators.joins import salted_join, tasks_for
from storefront.sources.tables import Shop, distinct_orders


def _ntz(value) -> F.Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def order_times(shop: Shop, bounds=None, tasks: int | None = None) -> DataFrame:
    """(order_id, sold_at, buyer_id) for each distinct order, optionally inside [start, end).

    With ``tasks``, the orders are dealt by id over so many partitions.

    The period filter is applied before deduplication (copies are identical),
    so it reaches the Parquet scan as a pushed filter.
    """
    orders = shop.shop_orders.select("id", "user_id", "created_at")
    if bounds is not None:
        start, end = bounds
        orders = orders.where((F.col("created_at") >= _ntz(start)) & (F.col("created_at") < _ntz(end)))
    if tasks is not None:
        orders = orders.repartition(tasks, "id")
    return distinct_orders(orders).select(
        F.col("id").alias("order_id"), F.col("created_at").alias("sold_at"), F.col("user_id").alias("buyer_id")
    )


def game_sales(games: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lifetime purchases and gross list-price revenue of every catalog game (0 when unsold)."""
    per_game = order_items.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("revenue")
    )
    return games.select(F.col("id").alias("game_id")).join(per_game, "game_id", "left").select(
        "game_id",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        money(F.coalesce("revenue", zero_money())).alias("revenue"),
    )


def period_sales(shop: Shop, period: str = "all", date: str | None = None) -> DataFrame:
    """Purchases, revenue and first and last sale time per game, for all time or one period.

    'all' keeps every catalog game (zeros and nulls when unsold) and counts
    items whose order is missing, with a null time. A day, month or year keeps
    only items whose order falls in [start, end), and only games of the
    catalog that sold in it.
    """
    bounds = period_bounds(period, date)
    times = order_times(shop, bounds).select("order_id", "sold_at")
    items = shop.order_items.select("order_id", "game_id", "unit_price")
    sold = items.join(times, "order_id", "left" if bounds is None else "inner")
    per_game = sold.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("unit_price").alias("revenue"),
        F.min("sold_at").alias("first_sale_at"),
        F.max("sold_at").alias("last_sale_at"),
    )
    catalog = shop.games.select(F.col("id").alias("game_id"))
    if bounds is None:
        joined = catalog.join(per_game, "game_id", "left")
    else:
        joined = per_game.join(catalog, "game_id", "left_semi")
    return joined.select(
        "game_id",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        money(F.coalesce("revenue", zero_money())).alias("revenue"),
        "first_sale_at",
        "last_sale_at",
    )


def top_sellers(shop: Shop, base_url: str, period: str = "all", date: str | None = None) -> DataFrame:
    """The best-seller leaderboard of a period.

    period_sales ranked by purchases descending then game id (ranks never tie),
    with the catalog fields, the tag array, the listing image URL, the period
    bounds and ``population`` (rows in the board: the catalog size for 'all',
    the games sold otherwise). Every row is returned.
    """
    bounds = period_bounds(period, date)
    sales = period_sales(shop, period, date)
    ranked = positions(sales, ["game_id"], [("purchases", False), ("game_id", True)], "rank", total="population")
    games = shop.games.select(F.col("id").alias("game_id"), "title", "category_name", "images")
    start, end = bounds if bounds is not None else (None, None)
    return ranked.join(games, "game_id").select(
        "rank",
        "game_id",
        "title",
        "category_name",
        split_categories("category_name").alias("categories"),
        listing_image_url("images", base_url).alias("image_url"),
        "purchases",
        "revenue",
        "first_sale_at",
        "last_sale_at",
        _ntz(start).alias("period_start"),
        _ntz(end).alias("period_end"),
        "population",
    )


def top_sellers_every_month(shop: Shop) -> DataFrame:
    """Every month's leaderboard in one pass: rank and population per month.

    Items join their (deduplicated) order for the month; one aggregation keyed
    by (month, game) feeds a ranking grouped by month. Months are few, so the
    per-month offsets of the distributed ranking stay tiny.
    """
    times = order_times(shop).select("order_id", F.trunc("sold_at", "month").alias("month"))
    items = shop.order_items.select("order_id", "game_id", "unit_price")
    catalog = shop.games.select(F.col("id").alias("game_id"))
    per_game = (
        items.join(times, "order_id")
        .groupBy("month", "game_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("revenue"))
        .join(catalog, "game_id", "left_semi")
    )
    ranked = positions(
        per_game, ["month", "game_id"], [("purchases", False), ("game_id", True)], "rank",
        group=["month"], total="population",
    )
    return ranked.select(
        "month", "game_id", F.col("purchases").cast("bigint").alias("purchases"),
        money("revenue").alias("revenue"), "rank", "population",
    )


def sales_rank(games: DataFrame, order_items: DataFrame) -> DataFrame:
    """game_sales ranked by purchases, then revenue (both descending), then game id."""
    sales = game_sales(games, order_items)
    return positions(
        sales, ["game_id"], [("purchases", False), ("revenue", False), ("game_id", True)], "rank"
    ).select("game_id", "purchases", "revenue", "rank")


def game_detail(games: DataFrame, order_items: DataFrame, base_url: str, top: int = 5) -> DataFrame:
    """Catalog detail per game with a best-seller badge for the top ``top`` sold games.

    The badge is the sales_rank position when it is at most ``top`` and the
    game has sold. The top rows are taken with a distributed top-k (each task
    keeps ``top`` rows), so the badge table has at most ``top`` rows and is
    broadcast safely.
    """
    sales = game_sales(games, order_items)
    leaders = (
        sales.where(F.col("purchases") > 0)
        .orderBy(F.desc("purchases"), F.desc("revenue"), F.asc("game_id"))
        .limit(top)
    )
    badges = leaders.select(
        "game_id",
        F.row_number().over(Window.orderBy(F.desc("purchases"), F.desc("revenue"), F.asc("game_id"))).alias("badge"),
    )
    return games.join(F.broadcast(badges), games.id == badges.game_id, "left").select(
        games.id.alias("game_id"),
        "title",
        "price",
        F.coalesce("category_name", F.lit("")).alias("category_name"),
        split_categories("category_name").alias("categories"),
        F.coalesce("description", F.lit("")).alias("description"),
        asset_url("images", base_url).alias("image_url"),
        "release_date",
        "created_at",
        F.col("badge").cast("int").alias("badge"),
    )


def owned_games(shop: Shop, count_orders: bool = False) -> DataFrame:
    """(user_id, game_id, last_purchased_at[, orders]): ownership taken from the order's buyer."""
    tasks = tasks_for(shop.order_items, shop.shop_orders)
    times = order_times(shop, tasks=tasks)
    items = shop.order_items.select("order_id", "game_id").repartition(tasks, "order_id")
    aggs = [F.max("sold_at").alias("last_purchased_at")]
    if count_orders:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    bought = items.join(times, "order_id").withColumnRenamed("buyer_id", "user_id").repartition(tasks, "user_id", "game_id")
    return bought.groupBy("user_id", "game_id").agg(*aggs)


def last_purchases(shop: Shop) -> DataFrame:
    """Latest order time and number of distinct orders per (buyer, game)."""
    return owned_games(shop, count_orders=True).select(
        "user_id", "game_id", "last_purchased_at", F.col("orders").cast("bigint").alias("orders")
    )


def user_library(shop: Shop) -> DataFrame:
    """Every owned catalog game per user, newest purchase first.

    The narrow owned pairs of catalog games are ranked per user first, so the
    ranking checkpoint holds ids and times only. Store-wide revenue and
    catalog fields are assembled per game (one row per game) and joined after,
    with a salted join so the hit game's owners are spread over many tasks.
    """
    sales = game_sales(shop.games, shop.order_items).select("game_id", "revenue")
    catalog = shop.games.select(
        F.col("id").alias("game_id"), "title", money(F.coalesce("price", zero_money())).alias("price"), "category_name"
    ).join(sales, "game_id")
    owned = (
        owned_games(shop)
        .select("user_id", "game_id", F.col("last_purchased_at").alias("purchased_at"))
        .join(shop.games.select(F.col("id").alias("game_id")), "game_id", "left_semi")
    )
    ranked = positions(
        owned, ["user_id", "game_id"], [("purchased_at", False), ("game_id", False)], "position",
        group=["user_id"], total="game_count",
    )
    numbered = salted_join(ranked, catalog, "game_id", salt_from=["user_id", "game_id"])
    return numbered.select(
        "user_id", "game_id", "title", "price", "category_name", "purchased_at", "revenue", "game_count", "position"
    )


def library_documents(shop: Shop) -> DataFrame:
    """One document per user owning catalog games: the games newest purchase first, and their count."""
    owned = owned_games(shop).select("user_id", "game_id", F.col("last_purchased_at").alias("purchased_at"))
    titles = shop.games.select(F.col("id").alias("game_id"), "title")
    rows = salted_join(owned, titles, "game_id", salt_from=["user_id", "game_id"])
    per_user = rows.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("purchased_at", "game_id", F.struct("game_id", "title", "purchased_at").alias("g"))
            ),
            asc=False,
        ).alias("_sorted")
    )
    games = F.transform("_sorted", lambda s: s["g"])
    return per_user.select("user_id", F.size(games).cast("bigint").alias("game_count"), games.alias("games"))


def price_drift(games: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per sold catalog game: items, items sold off today's list price, min and max sale price.

    The list price is joined per game after a first aggregation would lose the
    per-item comparison, so items carry the price through a salted join; the
    aggregate then combines map-side.
    """
    prices = games.select(F.col("id").alias("game_id"), F.col("price").alias("list_price"))
    items = order_items.select("id", "game_id", "unit_price")
    rows = salted_join(items, prices, "game_id", salt_from=["id"])
    off = F.when(F.col("list_price").isNull() | (F.col("unit_price") != F.col("list_price")), 1).otherwise(0)
    return rows.groupBy("game_id").agg(
        F.first("list_price").alias("list_price"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum(off).cast("bigint").alias("off_price"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )


def category_sales(games: DataFrame, order_items: DataFrame) -> DataFrame:
    """Purchases, revenue and catalog size per category tag (exact, case-sensitive tags).

    Sales are summed per game first; the tags are exploded from the catalog
    (one row per game and tag), so the per-item table is never multiplied.
    """
    per_game = order_items.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("revenue")
    )
    tags = games.select(
        F.col("id").alias("game_id"), F.explode(F.array_distinct(split_categories("category_name"))).alias("category")
    )
    return tags.join(per_game, "game_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        money(F.coalesce(F.sum("revenue"), zero_money())).alias("revenue"),
    )


# Reference SQL (DuckDB) for the sales jobs, over the tables registered as views
# under their own names. Parameterised queries are built by the functions below.

GAME_SALES_SQL = """
SELECT g.id AS game_id, CAST(count(i.id) AS BIGINT) AS purchases,
       CAST(coalesce(sum(i.unit_price), 0) AS DECIMAL(18,2)) AS revenue
FROM games g LEFT JOIN order_items i ON i.game_id = g.id
GROUP BY g.id
"""

SALES_RANK_SQL = f"""
WITH s AS ({GAME_SALES_SQL})
SELECT game_id, purchases, revenue,
       CAST(row_number() OVER (ORDER BY purchases DESC, revenue DESC, game_id) AS INTEGER) AS rank
FROM s
"""

LAST_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT id, user_id, created_at FROM shop_orders)
SELECT o.user_id, i.game_id, max(o.created_at) AS last_purchased_at,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders
FROM order_items i JOIN o ON o.id = i.order_id
GROUP BY o.user_id, i.game_id
"""

PRICE_DRIFT_SQL = """
SELECT g.id AS game_id, any_value(g.price) AS list_price, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(CASE WHEN g.price IS NULL OR i.unit_price <> g.price THEN 1 ELSE 0 END) AS BIGINT) AS off_price,
       min(i.unit_price) AS min_price, max(i.unit_price) AS max_price
FROM order_items i JOIN games g ON g.id = i.game_id
GROUP BY g.id
"""

CATEGORY_SALES_SQL = f"""
WITH t AS (SELECT DISTINCT id AS game_id, unnest({S.split_categories('category_name')}) AS category FROM games),
s AS (SELECT game_id, count(*) AS purchases, sum(unit_price) AS revenue FROM order_items GROUP BY game_id)
SELECT category, CAST(count(*) AS BIGINT) AS games, CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM t LEFT JOIN s USING (game_id)
GROUP BY category
"""

USER_LIBRARY_SQL = """
WITH o AS (SELECT DISTINCT id, user_id, created_at FROM shop_orders),
owned AS (SELECT o.user_id, i.game_id, max(o.created_at) AS purchased_at
          FROM order_items i JOIN o ON o.id = i.order_id GROUP BY o.user_id, i.game_id),
rev AS (SELECT game_id, sum(unit_price) AS revenue FROM order_items GROUP BY game_id)
SELECT w.user_id, w.game_id, g.title, CAST(coalesce(g.price, 0) AS DECIMAL(18,2)) AS price, g.category_name,
       w.purchased_at, CAST(r.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) OVER (PARTITION BY w.user_id) AS BIGINT) AS game_count,
       CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY w.purchased_at DESC, w.game_id DESC) AS INTEGER) AS position
FROM owned w JOIN games g ON g.id = w.game_id JOIN rev r ON r.game_id = w.game_id
"""

TOP_SELLERS_EVERY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT id, created_at FROM shop_orders),
s AS (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.game_id,
             count(*) AS purchases, sum(i.unit_price) AS revenue
      FROM order_items i JOIN o ON o.id = i.order_id
      WHERE i.game_id IN (SELECT id FROM games)
      GROUP BY 1, 2)
SELECT month, game_id, CAST(purchases AS BIGINT) AS purchases, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(row_number() OVER (PARTITION BY month ORDER BY purchases DESC, game_id) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY month) AS BIGINT) AS population
FROM s
"""


def period_sales_sql(period: str = "all", date: str | None = None) -> str:
    """Reference SQL of period_sales for one period."""
    bounds = period_bounds(period, date)
    if bounds is None:
        return """
WITH o AS (SELECT DISTINCT id, created_at FROM shop_orders),
s AS (SELECT i.game_id, count(*) AS purchases, sum(i.unit_price) AS revenue,
             min(o.created_at) AS first_sale_at, max(o.created_at) AS last_sale_at
      FROM order_items i LEFT JOIN o ON o.id = i.order_id GROUP BY i.game_id)
SELECT g.id AS game_id, CAST(coalesce(s.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue, s.first_sale_at, s.last_sale_at
FROM games g LEFT JOIN s ON s.game_id = g.id
"""
    start, end = (b.isoformat(sep=" ") for b in bounds)
    return f"""
WITH o AS (SELECT DISTINCT id, created_at FROM shop_orders
           WHERE created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}')
SELECT i.game_id, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(i.unit_price) AS DECIMAL(18,2)) AS revenue,
       min(o.created_at) AS first_sale_at, max(o.created_at) AS last_sale_at
FROM order_items i JOIN o ON o.id = i.order_id
WHERE i.game_id IN (SELECT id FROM games)
GROUP BY i.game_id
"""


def top_sellers_sql(base_url: str, period: str = "all", date: str | None = None) -> str:
    """Reference SQL of the leaderboard of one period."""
    bounds = period_bounds(period, date)
    start, end = ("NULL", "NULL") if bounds is None else (f"TIMESTAMP '{b.isoformat(sep=' ')}'" for b in bounds)
    return f"""
WITH s AS ({period_sales_sql(period, date)})
SELECT CAST(row_number() OVER (ORDER BY s.purchases DESC, s.game_id) AS INTEGER) AS rank,
       s.game_id, g.title, g.category_name, {S.split_categories('g.category_name')} AS categories,
       {S.listing_image_url('g.images', base_url)} AS image_url,
       s.purchases, s.revenue, s.first_sale_at, s.last_sale_at,
       CAST({start} AS TIMESTAMP) AS period_start, CAST({end} AS TIMESTAMP) AS period_end,
       CAST(count(*) OVER () AS BIGINT) AS population
FROM s JOIN games g ON g.id = s.game_id
"""


def game_detail_sql(base_url: str, top: int = 5) -> str:
    """Reference SQL of game_detail."""
    return f"""
WITH r AS ({SALES_RANK_SQL})
SELECT g.id AS game_id, g.title, g.price, coalesce(g.category_name, '') AS category_name,
       {S.split_categories('g.category_name')} AS categories, coalesce(g.description, '') AS description,
       {S.asset_url('g.images', base_url)} AS image_url, g.release_date, g.created_at,
       CAST(CASE WHEN r.rank <= {top} AND r.purchases > 0 THEN r.rank END AS INTEGER) AS badge
FROM games g JOIN r ON r.game_id = g.id
"""


def order_periods(orders: DataFrame) -> DataFrame:
    """Every day, month and year present in the orders, with its label and [start, end) bounds."""
    times = orders.select("created_at").where(F.col("created_at").isNotNull())
    parts = []
    for unit in ("day", "month", "year"):
        parts.append(
            times.select(period_start(unit, "created_at").alias("start")).distinct().select(
                F.lit(unit).alias("period"), period_label(unit, "start").alias("label"), "start",
                period_end(unit, "start").alias("end"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ORDER_PERIODS_SQL = """
WITH t AS (SELECT DISTINCT created_at FROM shop_orders WHERE created_at IS NOT NULL)
SELECT DISTINCT 'day' AS period, strftime(date_trunc('day', created_at), '%Y-%m-%d') AS label,
       CAST(date_trunc('day', created_at) AS TIMESTAMP) AS start,
       CAST(date_trunc('day', created_at) + INTERVAL 1 DAY AS TIMESTAMP) AS "end" FROM t
UNION
SELECT DISTINCT 'month', strftime(date_trunc('month', created_at), '%Y-%m'), CAST(date_trunc('month', created_at) AS TIMESTAMP),
       CAST(date_trunc('month', created_at) + INTERVAL 1 MONTH AS TIMESTAMP) FROM t
UNION
SELECT DISTINCT 'year', strftime(date_trunc('year', created_at), '%Y'), CAST(date_trunc('year', created_at) AS TIMESTAMP),
       CAST(date_trunc('year', created_at) + INTERVAL 1 YEAR AS TIMESTAMP) FROM t
"""
