"""Wallet ledgers: histories, statements, balance checks and top-ups.

Ledger rows are per user, and one customer may hold a large share of them, so
per-user orderings (positions, running sums, previous balances) split each
user over range partitions rather than sorting a user's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.baskets import topup_note
from storefront.functions.clock import shop_time
from storefront.functions.money import money, round_cents, zero_money
from storefront.functions.ranking import positions
from storefront.functions.running import previous_value, running_sum
from storefront.functions.validation import first_failure
from storefront.sources.tables import distinct_commands, distinct_ledger

_OLDEST = [("created_at", True), ("id", True)]


def _newest_per_user(entries: DataFrame, key: str) -> DataFrame:
    """Position per user by created_at then entry id, newest first, without gathering a user into one task."""
    return positions(
        entries, [key], [("created_at", False), (key, False)], "position", group=["user_id"],
        carry_all=False,
    )


def wallet_history(ledger: DataFrame) -> DataFrame:
    """Every distinct ledger entry with its 1-based position per user, newest first."""
    entries = distinct_ledger(ledger)
    return _newest_per_user(entries, "id").select(
        "id", "user_id", "type", "amount", "balance_after", "note", "created_at", "position"
    )


def wallet_statement(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each user's profile with their entries newest first; users without entries appear once."""
    entries = distinct_ledger(ledger).select(
        "user_id", F.col("id").alias("entry_id"), "type", "amount", "balance_after", "note", "created_at"
    )
    people = users.select(F.col("id").alias("user_id"), "username", "email", "wallet_balance")
    known = entries.join(people.select("user_id"), "user_id", "left_semi")
    numbered = _newest_per_user(known, "entry_id")
    rows = people.join(numbered, "user_id", "left")
    return rows.select(
        "user_id", "username", "email", "wallet_balance", "entry_id", "type", "amount", "balance_after", "note",
        "created_at", "position",
    )


def statement_documents(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """One nested statement per user: profile, entry count and entries newest first."""
    entries = distinct_ledger(ledger)
    per_user = entries.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("created_at").alias("_t"), F.col("id").alias("_i"),
                    F.struct("id", "type", "amount", "balance_after", "note", "created_at").alias("e"),
                )
            ),
            asc=False,
        ).alias("_sorted")
    )
    people = users.select(F.col("id").alias("user_id"), "username", "email", F.col("wallet_balance").alias("balance"))
    docs = people.join(per_user, "user_id", "left")
    listed = F.coalesce(F.transform("_sorted", lambda s: s["e"]), F.array().cast(
        "array<struct<id:bigint,type:string,amount:decimal(18,2),balance_after:decimal(18,2),note:string,created_at:timestamp_ntz>>"
    ))
    return docs.select(
        "user_id", "username", "email", "balance", F.size(listed).cast("bigint").alias("entry_count"),
        listed.alias("entries"),
    )


def running_balance(ledger: DataFrame) -> DataFrame:
    """Each entry's balance recomputed from the user's signed amounts, oldest first, from 0."""
    entries = distinct_ledger(ledger).select("id", "user_id", "created_at", "amount")
    summed = running_sum(entries, "amount", "_sum", ["user_id"], _OLDEST)
    return summed.select("id", "user_id", money("_sum").alias("running_balance"))


def ledger_chain_check(ledger: DataFrame) -> DataFrame:
    """Entries whose stored balance is not the previous stored balance plus the amount."""
    entries = distinct_ledger(ledger).select("id", "user_id", "created_at", "amount", "balance_after")
    chained = previous_value(entries, "balance_after", "_prev", ["user_id"], _OLDEST)
    checked = chained.select(
        "id", "user_id", money(F.coalesce("_prev", zero_money()) + F.col("amount")).alias("expected"),
        F.col("balance_after").alias("stored"),
    )
    return checked.where(F.col("expected") != F.col("stored"))


def wallet_balance_check(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Users whose stored balance (null as 0) differs from their last ledger balance (0 if none).

    The last entry per user is a max_by aggregate, which combines map-side.
    """
    last = distinct_ledger(ledger).groupBy("user_id").agg(
        F.max_by("balance_after", F.struct("created_at", "id")).alias("_last")
    )
    j = users.select(F.col("id").alias("user_id"), "wallet_balance").join(last, "user_id", "left")
    checked = j.select(
        "user_id", money(F.coalesce("wallet_balance", zero_money())).alias("stored"),
        money(F.coalesce("_last", zero_money())).alias("ledger_balance"),
    )
    return checked.where(F.col("stored") != F.col("ledger_balance"))


def wallet_liability_by_month(ledger: DataFrame) -> DataFrame:
    """Unspent wallet money at the end of each calendar month, with the month's top-ups and purchases.

    A user's last balance of a month changes the totals by its difference to
    the one before, so months without entries need no rows per user. The
    windows hold one row for each month.
    """
    entries = distinct_ledger(ledger).withColumn("month", F.trunc("created_at", "month"))
    last = entries.groupBy("user_id", "month").agg(F.max_by("balance_after", F.struct("created_at", "id")).alias("_now"))
    before = F.coalesce(F.lag("_now").over(Window.partitionBy("user_id").orderBy("month")), zero_money())
    none = zero_money()
    steps = last.withColumn("_before", before).groupBy("month").agg(
        F.sum((F.col("_now") > 0).cast("long") - (F.col("_before") > 0).cast("long")).alias("holders"),
        F.sum(F.greatest("_now", none) - F.greatest("_before", none)).alias("owed"),
        F.sum(F.least("_now", none) - F.least("_before", none)).alias("overdrawn"),
    )
    moved = entries.groupBy("month").agg(
        F.sum(F.when(F.col("type") == "TOPUP", F.col("amount"))).alias("topups"),
        F.sum(F.when(F.col("type") == "PURCHASE", F.col("amount"))).alias("purchases"),
    )
    span = moved.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    wide = lambda value: F.coalesce(value, F.lit(0)).cast("decimal(28,2)")
    return months.join(steps, "month", "left").join(moved, "month", "left").select(
        "month", F.sum("holders").over(so_far).alias("holders"),
        *[wide(F.sum(name).over(so_far)).alias(name) for name in ("owed", "overdrawn")],
        *[wide(F.col(name)).alias(name) for name in ("topups", "purchases")],
    )


def apply_wallet_topups(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Judge top-ups in seq order and give each accepted one's amount, balance after and note.

    The amount must be a finite number above 0 before rounding to cents and fit the money type; the
    user must exist. The balance after is the opening balance (null as 0)
    plus the user's accepted rounded amounts so far.
    """
    topups = distinct_commands(commands.where(F.col("action") == "topup")).select(
        "seq", "ts", "user_id", "amount", "note"
    )
    known = users.select(F.col("id").alias("user_id"), F.col("wallet_balance").alias("_opening"), F.lit(True).alias("_known"))
    j = topups.join(known, "user_id", "left")
    a = F.col("amount")
    bad_amount = a.isNull() | F.isnan(a) | (a == float("inf")) | (a == float("-inf")) | (a <= 0)
    bad_amount = bad_amount | round_cents("amount").isNull()
    reason = first_failure((bad_amount, "INVALID_AMOUNT"), (F.col("_known").isNull(), "UNKNOWN_USER"))
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    rounded = F.when(ok, round_cents("amount"))
    j = j.select(
        "seq", "ts", "user_id", "reason", "note", "_opening", F.coalesce(rounded, zero_money()).alias("_add"),
        rounded.alias("_amt"),
    )
    j = running_sum(j, "_add", "_running", ["user_id"], [("seq", True)])
    running = F.col("_running")
    return j.select(
        "seq", "user_id", "reason", F.col("_amt").alias("amount"),
        F.when(ok, money(F.coalesce("_opening", zero_money()) + running)).alias("balance_after"),
        F.when(ok, topup_note("note")).alias("note"),
        "ts",
    )


def topup_ledger_entries(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """TOPUP ledger rows for accepted top-ups, with new ids above every issued ledger id.

    They carry the shop's +07:00 clock, as purchase entries do, so that both
    kinds sort in the order in which they happened.
    """
    base = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return outcomes.where(F.col("reason").isNull()).select(
        (F.lit(base) + F.col("seq")).alias("id"), "user_id", F.lit("TOPUP").alias("type"), "amount",
        "balance_after", "note", shop_time("ts").alias("created_at"),
    )


def raise_balances(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Users with balances raised by the accepted top-ups (a null balance counts as 0)."""
    added = outcomes.where(F.col("reason").isNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.sum("amount").alias("_add")
    )
    j = users.join(added, "id", "left")
    raised = F.when(
        F.col("_add").isNotNull(), money(F.coalesce("wallet_balance", zero_money()) + F.col("_add"))
    ).otherwise(F.col("wallet_balance"))
    return j.select(*[raised.alias(c) if c == "wallet_balance" else F.col(c) for c in users.columns])


WALLET_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger)
SELECT id, user_id, type, amount, balance_after, note, created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position
FROM l
"""

WALLET_STATEMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger)
SELECT u.id AS user_id, u.username, u.email, u.wallet_balance, l.id AS entry_id, l.type, l.amount, l.balance_after,
       l.note, l.created_at,
       CAST(CASE WHEN l.id IS NOT NULL THEN row_number() OVER (PARTITION BY u.id ORDER BY l.created_at DESC, l.id DESC) END
            AS INTEGER) AS position
FROM users u LEFT JOIN l ON l.user_id = u.id
"""

RUNNING_BALANCE_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger)
SELECT id, user_id, CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY created_at, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_balance
FROM l
"""

LEDGER_CHAIN_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger),
c AS (SELECT id, user_id, CAST(coalesce(lag(balance_after) OVER (PARTITION BY user_id ORDER BY created_at, id), 0)
                               + amount AS DECIMAL(18,2)) AS expected, balance_after AS stored FROM l)
SELECT * FROM c WHERE expected <> stored
"""

WALLET_BALANCE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger),
last AS (SELECT user_id, arg_max(balance_after, (created_at, id)) AS b FROM l GROUP BY user_id),
c AS (SELECT u.id AS user_id, CAST(coalesce(u.wallet_balance, 0) AS DECIMAL(18,2)) AS stored,
             CAST(coalesce(last.b, 0) AS DECIMAL(18,2)) AS ledger_balance
      FROM users u LEFT JOIN last ON last.user_id = u.id)
SELECT * FROM c WHERE stored <> ledger_balance
"""

WALLET_LIABILITY_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
b AS (SELECT m.month, l.user_id, arg_max(l.balance_after, (l.created_at, l.id)) AS b
      FROM m JOIN l ON l.created_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
h AS (SELECT month, count(*) FILTER (b > 0) AS holders, sum(greatest(b, 0)) AS owed, sum(least(b, 0)) AS overdrawn
      FROM b GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, sum(amount) FILTER (type = 'TOPUP') AS topups,
             sum(amount) FILTER (type = 'PURCHASE') AS purchases FROM l GROUP BY 1)
SELECT h.month, CAST(holders AS BIGINT) AS holders, CAST(owed AS DECIMAL(28,2)) AS owed,
       CAST(overdrawn AS DECIMAL(28,2)) AS overdrawn, CAST(coalesce(topups, 0) AS DECIMAL(28,2)) AS topups,
       CAST(coalesce(purchases, 0) AS DECIMAL(28,2)) AS purchases
FROM h LEFT JOIN t ON t.month = h.month
"""
