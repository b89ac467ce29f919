"""Order reports and integrity checks over the order export.

Every report first collapses export overlaps (repeated order rows) to one row
per order id, aggregates, and only then joins; calendars and cohort grids are
bounded by the time span of the shop, not by the number of rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront import schemas
from storefront.functions.money import money, zero_money
from storefront.operators.joins import tasks_for
from storefront.sources.tables import distinct_ledger, distinct_orders


def _money_sums():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("total_before").alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum("total_paid").alias("paid"),
    ]


def daily_sales_series(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, items, buyers and money per calendar day, gap-free from the first to the last order day."""
    o = distinct_orders(orders).withColumn("day", F.to_date("created_at"))
    per_day = o.groupBy("day").agg(*_money_sums())
    items = (
        order_items.select("order_id")
        .join(o.select(F.col("id").alias("order_id"), "day"), "order_id")
        .groupBy("day").agg(F.count(F.lit(1)).alias("items"))
    )
    calendar = o.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    j = calendar.join(per_day, "day", "left").join(items, "day", "left")
    return j.select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        money(F.coalesce("gross", zero_money())).alias("gross"),
        money(F.coalesce("discount", zero_money())).alias("discount"),
        money(F.coalesce("paid", zero_money())).alias("paid"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, buyers, money totals and coupon orders per calendar month with orders."""
    o = distinct_orders(orders).withColumn("month", F.trunc("created_at", "month"))
    per = o.groupBy("month").agg(
        *_money_sums(), F.count("discount_code_id").alias("coupon_orders")
    )
    return per.select(
        "month", F.col("orders").cast("bigint"), F.col("buyers").cast("bigint"), money("gross").alias("gross"),
        money("discount").alias("discount"), money("paid").alias("paid"), F.col("coupon_orders").cast("bigint"),
    )


def customer_spend(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lifetime orders, owned games (item rows) and amount paid per buying customer."""
    per = distinct_orders(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_paid").alias("paid"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
    )
    games = order_items.groupBy("user_id").agg(F.count(F.lit(1)).alias("games"))
    return per.join(games, "user_id", "left").select(
        "user_id", F.col("orders").cast("bigint"), F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
        money("paid").alias("paid"), "first_order_at", "last_order_at",
    )


def first_purchase_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers active in each month after their first-order month, per cohort (zeros kept)."""
    o = distinct_orders(orders.select("id", "user_id", "created_at")).select(
        "user_id", F.trunc("created_at", "month").alias("month")
    )
    active = o.distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    last = active.agg(F.max("month")).first()[0]
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last), "cohort").cast("int"))).alias("months_after"),
    )
    activity = (
        active.join(cohorts, "user_id")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
        .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("buyers"))
    )
    return grid.join(activity, ["cohort", "months_after"], "left").select(
        "cohort", F.col("months_after").cast("int"), F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.col("cohort_size").cast("bigint"),
    )


def order_total_check(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose paid amount or item total does not add up, one row per (order, issue)."""
    tasks = tasks_for(orders, order_items)
    prices = order_items.select(F.col("order_id").alias("id"), "unit_price").repartition(tasks, "id")
    totals = prices.groupBy("id").agg(F.sum("unit_price").alias("_items"))
    o = distinct_orders(orders.repartition(tasks, "id")).join(totals, "id", "left").select(
        F.col("id").alias("order_id"), "total_before", "discount_amount", "total_paid",
        money(F.coalesce("_items", zero_money())).alias("items_total"),
    )
    issues = F.array_compact(F.array(
        F.when(F.col("total_paid") != F.col("total_before") - F.col("discount_amount"), "PAID_MISMATCH"),
        F.when(F.col("total_before") != F.col("items_total"), "ITEMS_MISMATCH"),
    ))
    return o.select("order_id", F.explode(issues).alias("issue"), "total_before", "discount_amount", "total_paid", "items_total")


# References checked by orphan_rows: (child table, child column, parent table).
REFERENCES = (
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "game_id", "games"),
    ("order_items", "user_id", "users"),
    ("shop_orders", "user_id", "users"),
    ("wallet_ledger", "user_id", "users"),
    ("cart_items", "user_id", "users"),
    ("cart_items", "game_id", "games"),
    ("shop_orders", "discount_code_id", "discount_codes"),
)


def orphan_rows(shop) -> DataFrame:
    """Per reference: distinct child rows whose value is missing from the parent, and distinct such values."""
    parts = []
    for child, column, parent in REFERENCES:
        rows = shop.table(child)
        if child in ("shop_orders",):
            rows = distinct_orders(rows)
        elif child == "wallet_ledger":
            rows = distinct_ledger(rows)
        values = rows.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
        ids = shop.table(parent).select(F.col("id").alias("_v")).distinct()
        missing = values.join(ids, "_v", "left_anti")
        parts.append(
            missing.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_v").alias("orphan_values")).select(
                F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.id").alias("parent"),
                F.col("orphan_rows").cast("bigint"), F.col("orphan_values").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_order_exports(*exports: DataFrame) -> DataFrame:
    """Merge order exports (repeated and late rows included) into one row per id, with its month.

    Copies of an id are identical, so the merge is a deduplication; merging
    the same input again, or twice, gives the same rows.
    """
    merged = exports[0]
    for e in exports[1:]:
        merged = merged.unionByName(e)
    return distinct_orders(merged).withColumn("month", F.trunc("created_at", "month"))


#: Columns that may be null; every other column of these tables must have a value.
OPTIONAL_COLUMNS = {
    "users": ("wallet_balance", "avatar_url", "updated_at"),
    "games": ("price", "category_name", "images", "description", "release_date", "updated_at"),
    "shop_orders": ("discount_code_id",),
    "order_items": (),
    "wallet_ledger": ("note",),
    "discount_codes": ("per_user_limit",),
    "cart_items": ("qty",),
}


def lacks_value(name: str, columns: list[str]) -> F.Column:
    """Whether a row of the table ``name`` has a null in a required column."""
    required = [F.col(c).isNull() for c in columns if c not in OPTIONAL_COLUMNS[name]]
    return reduce(or_, required)


def snapshot_report(spark, tables: dict) -> DataFrame:
    """Per table: rows read, distinct rows, bad rows (null in a required column) and ids shared by several distinct rows.

    Each metric is a one-row global aggregate; the rows are unioned and folded
    per table, so the report needs no join.
    """
    none = F.lit(None).cast("bigint")
    parts = []
    for name, df in tables.items():
        distinct = df.distinct()
        key = F.lit(name).alias("table_name")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            key, "rows", none.alias("distinct_rows"), none.alias("bad_rows"), none.alias("duplicate_ids")))
        parts.append(distinct.agg(
            F.count(F.lit(1)).alias("distinct_rows"), F.count_if(lacks_value(name, df.columns)).alias("bad_rows")
        ).select(key, none.alias("rows"), "distinct_rows", "bad_rows", none.alias("duplicate_ids")))
        shared = distinct.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(shared.agg(F.count(F.lit(1)).alias("duplicate_ids")).select(
            key, none.alias("rows"), none.alias("distinct_rows"), none.alias("bad_rows"), "duplicate_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "distinct_rows", "bad_rows", "duplicate_ids")]
    )


#: The column of each table that version_changes adds up.
TOTALS = {
    "users": "wallet_balance", "games": "price", "shop_orders": "total_paid", "order_items": "unit_price",
    "wallet_ledger": "amount", "discount_codes": "used_count", "cart_items": "qty",
}


def version_changes(before, after) -> DataFrame:
    """Per table: ids that the shop ``after`` added, changed and removed since ``before``, and a control total.

    Repeated rows count once, and ``updated_at`` alone is no change. The total
    is that of ``after``, with null as 0. Rows meet by id as 64-bit digests of
    their values, in one aggregation that sorts nothing.
    """
    parts = []
    for name, column in TOTALS.items():
        values = [c for c in before.table(name).columns if c not in ("id", "updated_at")]
        # The digest of a null is that of no value, so it also takes in which values are null.
        digest = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
        value = F.coalesce(F.col(column).cast("decimal(18,2)"), zero_money())
        old = before.table(name).select("id", digest.alias("old"), F.lit(None).cast("bigint").alias("new"), F.lit(None).cast("decimal(18,2)").alias("value"))
        new = after.table(name).select("id", F.lit(None).cast("bigint").alias("old"), digest.alias("new"), value.alias("value"))
        rows = old.unionByName(new).repartition("id").groupBy("id").agg(*[F.max(c).alias(c) for c in ("old", "new", "value")])
        has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
        parts.append(rows.agg(
            F.count_if(~has_old).alias("added"),
            F.count_if(has_old & has_new & (F.col("old") != F.col("new"))).alias("changed"),
            F.count_if(~has_new).alias("removed"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("total"),
        ).select(F.lit(name).alias("table_name"), "added", "changed", "removed", "total"))
    return reduce(DataFrame.unionByName, parts)


LOAD_SHOP_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE "
    + " OR ".join(f"{c} IS NULL" for c in schemas.ALL_TABLES[t].fieldNames() if c not in OPTIONAL_COLUMNS[t])
    + f") AS BIGINT) AS bad_rows, "
    f"CAST((SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {t}) WHERE id IS NOT NULL "
    f"GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_ids"
    for t in ("users", "games", "shop_orders", "order_items", "wallet_ledger", "discount_codes", "cart_items")
)


DAILY_SALES_SERIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS orders, count(DISTINCT user_id) AS buyers,
             sum(total_before) AS gross, sum(discount_amount) AS discount, sum(total_paid) AS paid FROM o GROUP BY 1),
i AS (SELECT CAST(o.created_at AS DATE) AS day, count(*) AS items FROM order_items it JOIN o ON o.id = it.order_id GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT c.day, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders, CAST(coalesce(i.items, 0) AS BIGINT) AS items,
       CAST(coalesce(d.buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(d.gross, 0) AS DECIMAL(18,2)) AS gross,
       CAST(coalesce(d.discount, 0) AS DECIMAL(18,2)) AS discount, CAST(coalesce(d.paid, 0) AS DECIMAL(18,2)) AS paid
FROM c LEFT JOIN d ON d.day = c.day LEFT JOIN i ON i.day = c.day
"""

MONTHLY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, CAST(sum(total_before) AS DECIMAL(18,2)) AS gross,
       CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discount, CAST(sum(total_paid) AS DECIMAL(18,2)) AS paid,
       CAST(count(discount_code_id) AS BIGINT) AS coupon_orders
FROM o GROUP BY 1
"""

CUSTOMER_SPEND_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
g AS (SELECT user_id, count(*) AS games FROM order_items GROUP BY 1)
SELECT o.user_id, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(any_value(g.games), 0) AS BIGINT) AS games,
       CAST(sum(o.total_paid) AS DECIMAL(18,2)) AS paid, min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM o LEFT JOIN g ON g.user_id = o.user_id GROUP BY o.user_id
"""

FIRST_PURCHASE_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
           FROM (SELECT DISTINCT * FROM shop_orders)),
c AS (SELECT user_id, min(month) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
l AS (SELECT max(month) AS last FROM o),
g AS (SELECT s.cohort, s.cohort_size,
             unnest(range(0, CAST(datediff('month', s.cohort, l.last) AS BIGINT) + 1)) AS months_after FROM s, l),
a AS (SELECT c.cohort, datediff('month', c.cohort, o.month) AS months_after, count(*) AS buyers
      FROM o JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort, CAST(g.months_after AS INTEGER) AS months_after, CAST(coalesce(a.buyers, 0) AS BIGINT) AS buyers,
       CAST(g.cohort_size AS BIGINT) AS cohort_size
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.months_after = g.months_after
"""

ORDER_TOTAL_CHECK_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
t AS (SELECT order_id, sum(unit_price) AS s FROM order_items GROUP BY 1),
j AS (SELECT o.id AS order_id, o.total_before, o.discount_amount, o.total_paid,
             CAST(coalesce(t.s, 0) AS DECIMAL(18,2)) AS items_total FROM o LEFT JOIN t ON t.order_id = o.id)
SELECT order_id, 'PAID_MISMATCH' AS issue, total_before, discount_amount, total_paid, items_total FROM j
WHERE total_paid <> total_before - discount_amount
UNION ALL
SELECT order_id, 'ITEMS_MISMATCH', total_before, discount_amount, total_paid, items_total FROM j
WHERE total_before <> items_total
"""


def _orphan_sql(child, column, parent):
    rows = f"(SELECT DISTINCT * FROM {child})"
    return (
        f"SELECT '{child}.{column}' AS child, '{parent}.id' AS parent, CAST(count(*) AS BIGINT) AS orphan_rows, "
        f"CAST(count(DISTINCT {column}) AS BIGINT) AS orphan_values FROM {rows} c "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"
    )


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in REFERENCES)

MERGE_ORDER_EXPORT_SQL = """
SELECT DISTINCT id, user_id, total_before, discount_code_id, discount_amount, total_paid, created_at,
       CAST(date_trunc('month', created_at) AS DATE) AS month
FROM shop_orders
"""
