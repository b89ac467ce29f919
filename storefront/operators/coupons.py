"""Coupons: listings, checks, usage, quota cutoffs and admin maintenance.

The coupon table is small next to orders, but nothing bounds it, so its joins
carry no broadcast hint: the planner broadcasts it only while its size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution checks the size
measured at run time again) and uses a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import sql as S
from storefront.functions.clock import shop_time
from storefront.functions.money import amount_paid, clamp_percent, discount_amount, money
from storefront.functions.ranking import positions
from storefront.functions.text import is_blank, trim_ws
from storefront.functions.validation import first_failure
from storefront.operators.in_order import judge_in_order, next_version, values_after
from storefront.operators.joins import with_group_stats
from storefront.sources.tables import distinct_commands, distinct_orders


def active_coupons(coupons: DataFrame) -> DataFrame:
    """All columns of every active coupon, whatever its remaining quota."""
    return coupons.where(F.col("is_active"))


def _empty(c: str) -> F.Column:
    """Null or the empty string; a string of spaces counts as present."""
    return F.col(c).isNull() | (F.col(c) == "")


def _zero(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == 0)


def _missing_coupon_fields():
    return _empty("code") | _empty("coupon_type") | _zero("value") | _zero("total_quota")


def validate_coupons(commands: DataFrame) -> DataFrame:
    """MISSING_FIELDS for create/update commands lacking code, type, value or quota; else null."""
    cmds = commands.where(F.col("action").isin("create_coupon", "update_coupon"))
    return cmds.select("seq", F.when(_missing_coupon_fields(), F.lit("MISSING_FIELDS")).alias("reason"))


def coupon_conflicts(commands: DataFrame, coupons: DataFrame) -> DataFrame:
    """(command, existing coupon) pairs whose codes are equal ignoring case; an update's own coupon excluded."""
    cmds = commands.where(F.col("action").isin("create_coupon", "update_coupon") & F.col("code").isNotNull()).select(
        "seq", "action", F.col("coupon_id").alias("_target"), F.lower("code").alias("_code")
    )
    codes = coupons.select(F.col("id").alias("coupon_id"), F.lower("code").alias("_code"))
    j = cmds.join(codes, "_code")
    own = (F.col("action") == "update_coupon") & F.col("_target").eqNullSafe(F.col("coupon_id"))
    return j.where(~own).select("seq", "coupon_id")


def one_per_code(coupons: DataFrame, code: F.Column) -> DataFrame:
    """The columns of ``coupons`` and ``_code``, with the lowest id where several coupons share a ``code``."""
    rows = coupons.groupBy(code.alias("_code")).agg(F.min_by(F.struct(*coupons.columns), "id").alias("_row"))
    return rows.select("_code", "_row.*")


def coupon_eligibility(commands: DataFrame, coupons: DataFrame, orders: DataFrame) -> DataFrame:
    """Preview of a coupon check: first failure of presence, active code, quota and earlier use."""
    checks = distinct_commands(commands.where(F.col("action") == "coupon_check")).select(
        "seq", "user_id", "coupon_code"
    )
    active = one_per_code(coupons.where(F.col("is_active")), F.lower("code")).select(
        F.col("id").alias("coupon_id"), "_code", "used_count", "total_quota"
    )
    j = checks.withColumn("_code", F.lower("coupon_code")).join(active, "_code", "left")
    used = (
        orders.where(F.col("discount_code_id").isNotNull())
        .select("user_id", F.col("discount_code_id").alias("coupon_id"))
        .distinct()
        .withColumn("_used", F.lit(True))
    )
    j = j.join(used, ["user_id", "coupon_id"], "left")
    reason = first_failure(
        (F.col("user_id").isNull() | F.col("coupon_code").isNull() | (F.col("coupon_code") == ""), "MISSING_FIELDS"),
        (F.col("coupon_id").isNull(), "COUPON_NOT_FOUND"),
        (F.col("used_count") >= F.col("total_quota"), "COUPON_EXHAUSTED"),
        (F.col("_used").isNotNull(), "ALREADY_USED"),
    )
    return j.select("seq", "user_id", "coupon_id", reason.alias("reason"))


def user_limit(per_user_limit) -> F.Column:
    """A coupon's per-user limit; null or 0 means 1."""
    return F.coalesce(F.nullif(per_user_limit, F.lit(0)), F.lit(1))


def coupon_usage(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Distinct orders per (user, coupon) and whether the coupon's per-user limit is reached."""
    uses = (
        distinct_orders(orders.select("id", "user_id", "discount_code_id"))
        .where(F.col("discount_code_id").isNotNull())
        .groupBy("user_id", F.col("discount_code_id").alias("coupon_id"))
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    limits = coupons.select(F.col("id").alias("coupon_id"), user_limit(F.col("per_user_limit")).alias("user_limit"))
    j = uses.join(limits, "coupon_id", "left")
    return j.select(
        "user_id", "coupon_id", F.col("uses").cast("bigint"), F.col("user_limit").cast("int"),
        F.when(F.col("user_limit").isNotNull(), F.col("uses") >= F.col("user_limit")).alias("limit_reached"),
    )


def redemption_requests(requests: DataFrame, coupons: DataFrame) -> DataFrame:
    """(seq, coupon_id) of purchase requests naming an existing coupon (trimmed, ignoring case)."""
    codes = coupons.select(F.col("id").alias("coupon_id"), F.lower(trim_ws("code")).alias("_code"))
    named = requests.where(~is_blank("coupon_code")).select("seq", F.lower(trim_ws("coupon_code")).alias("_code"))
    return named.join(codes, "_code").select("seq", "coupon_id")


def quota_cutoffs(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Grant each coupon's remaining quota in seq order; the seq taking the last use is the cutoff.

    ``redemptions`` has (seq, coupon_id). Arrival order within a coupon is a
    distributed ranking grouped by coupon, so one popular coupon is split over
    many tasks rather than gathered into one.
    """
    numbered = positions(redemptions, ["seq", "coupon_id"], [("seq", True)], "_nth", group=["coupon_id"])
    remaining = coupons.select(
        F.col("id").alias("coupon_id"), F.greatest(F.col("total_quota") - F.col("used_count"), F.lit(0)).alias("remaining")
    )
    per_coupon = numbered.join(remaining, "coupon_id").groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.min(F.when(F.col("_nth") == F.col("remaining"), F.col("seq"))).alias("cutoff_seq"),
    )
    return remaining.join(per_coupon, "coupon_id", "left").select(
        "coupon_id", F.col("remaining").cast("int"),
        F.coalesce("requested", F.lit(0)).cast("bigint").alias("requested"),
        F.least(F.col("remaining").cast("bigint"), F.coalesce("requested", F.lit(0))).cast("bigint").alias("granted"),
        F.col("cutoff_seq").cast("bigint").alias("cutoff_seq"),
    )


def coupon_cutoffs(requests: DataFrame, coupons: DataFrame) -> DataFrame:
    """Quota cutoffs of every coupon for the redemptions named in purchase requests."""
    return quota_cutoffs(redemption_requests(requests, coupons), coupons)


def create_coupons(commands: DataFrame, coupons: DataFrame) -> DataFrame:
    """Judge coupon creations: presence of fields, then unique code ignoring case (also within the batch)."""
    creates = commands.where(F.col("action") == "create_coupon").withColumn("_code", F.lower("code"))
    existing = coupons.select(F.lower("code").alias("_code")).distinct().withColumn("_exists", F.lit(True))
    j = creates.join(existing, "_code", "left")
    missing = _missing_coupon_fields()
    j = with_group_stats(j, ["_code"], F.min(F.when(~missing & F.col("_exists").isNull(), F.col("seq"))).alias("_first"))
    reason = F.when(missing, "MISSING_FIELDS").when(
        F.col("_exists").isNotNull() | ~F.col("seq").eqNullSafe(F.col("_first")), "DUPLICATE"
    )
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select(
        "seq", "reason",
        F.when(ok, F.col("code")).alias("code"), F.when(ok, F.col("coupon_type")).alias("type"),
        F.when(ok, F.col("value")).alias("value"), F.when(ok, F.col("total_quota")).alias("total_quota"),
        F.when(ok, F.lit(0)).alias("used_count"), F.when(ok, F.lit(True)).alias("is_active"),
        F.when(ok, F.col("ts")).alias("created_at"),
    )


def append_coupons(coupons: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The coupon table with accepted creations appended under new ids above every issued id."""
    base = coupons.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = outcomes.where(F.col("reason").isNull()).select(
        (F.lit(base) + F.col("seq")).alias("id"), "code", "type", "value", "total_quota", "used_count",
        F.lit(None).cast("int").alias("per_user_limit"), "is_active", "created_at",
        F.col("created_at").alias("updated_at"),
    )
    return coupons.unionByName(new)


def update_coupons(commands: DataFrame, coupons: DataFrame) -> DataFrame:
    """Judge coupon updates; accepted rows replace code, type, value and quota and keep uses and flag."""
    updates = commands.where(F.col("action") == "update_coupon")
    updates = with_group_stats(updates, ["coupon_id"], F.min("seq").alias("_first"))
    updates = updates.withColumn("_dup", F.col("coupon_id").isNotNull() & (F.col("seq") != F.col("_first"))).drop("_first")
    current = coupons.select(
        F.col("id").alias("coupon_id"), F.col("used_count").alias("_uses"), F.col("is_active").alias("_active"),
        F.lit(True).alias("_known"),
    )
    j = updates.join(current, "coupon_id", "left")
    codes = coupons.select(F.col("id").alias("_other"), F.lower("code").alias("_code"))
    clashes = (
        j.select("seq", "coupon_id", F.lower("code").alias("_code"))
        .join(codes, "_code")
        .where(~F.col("_other").eqNullSafe(F.col("coupon_id")))
        .select("seq").distinct().withColumn("_clash", F.lit(True))
    )
    j = j.join(clashes, "seq", "left")
    reason = first_failure(
        (F.col("_dup"), "DUPLICATE_COMMAND"),
        (F.col("_known").isNull(), "UNKNOWN_COUPON"),
        (_missing_coupon_fields(), "MISSING_FIELDS"),
        (F.col("_clash").isNotNull(), "DUPLICATE"),
    )
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select(
        "seq", "coupon_id", "reason",
        F.when(ok, F.col("code")).alias("code"), F.when(ok, F.col("coupon_type")).alias("type"),
        F.when(ok, F.col("value")).alias("value"), F.when(ok, F.col("total_quota")).alias("total_quota"),
        F.when(ok, F.col("_uses")).alias("used_count"), F.when(ok, F.col("_active")).alias("is_active"),
    )


def apply_coupon_updates(coupons: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """The coupon table after accepted updates, with ``updated_at`` stamped."""
    changes = outcomes.where(F.col("reason").isNull()).select(
        F.col("coupon_id").alias("id"), F.lit(True).alias("_hit"),
        *[F.col(c).alias(f"_n_{c}") for c in ("code", "type", "value", "total_quota")],
    )
    j = coupons.join(changes, "id", "left")
    hit = F.col("_hit").isNotNull()
    out = [
        F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in ("code", "type", "value", "total_quota")
        else F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c)
        for c in coupons.columns
    ]
    return j.select(*out)


def delete_coupons(commands: DataFrame, coupons: DataFrame) -> DataFrame:
    """Judge hard deletes: UNKNOWN_COUPON for null, unknown or already-deleted ids."""
    deletes = commands.where(F.col("action") == "delete_coupon").select("seq", "coupon_id")
    known = coupons.select(F.col("id").alias("coupon_id"), F.lit(True).alias("_known"))
    j = with_group_stats(deletes.join(known, "coupon_id", "left"), ["coupon_id"], F.min("seq").alias("_first"))
    reason = F.when(
        F.col("coupon_id").isNull() | F.col("_known").isNull() | (F.col("seq") != F.col("_first")), F.lit("UNKNOWN_COUPON")
    )
    return j.select("seq", "coupon_id", reason.alias("reason"))


COUPON_FIELDS = ("code", "type", "value", "total_quota", "used_count", "is_active")


def run_coupon_commands(commands: DataFrame, coupons: DataFrame, id_base: int) -> DataFrame:
    """Run create, update and delete commands for coupons one at a time in seq order.

    Each sees the coupons that earlier accepted commands left, so a code that
    was given up is free. Field rules and reasons are those of the jobs for
    single kinds of command. A created coupon gets the id ``id_base`` + seq;
    ``id_base`` must be no less than any id in use or named by a command.

    Returns one row per command: ``seq``, ``id`` of the coupon, ``kind``,
    ``reason`` (null if accepted), ``at`` and the coupon's values after it.
    """
    adds, deletes = F.col("action") == "create_coupon", F.col("action") == "delete_coupon"
    label = lambda id: F.concat(F.lit("coupon "), id)
    id = F.when(adds, F.lit(id_base) + F.col("seq")).otherwise(F.col("coupon_id"))
    given = lambda when, value, name: F.when(when, F.struct(value.alias("value"))).alias(name)
    prepared = commands.select(
        "seq", id.alias("id"), F.coalesce(label(id), F.concat(F.lit("none "), "seq")).alias("target"),
        F.when(adds, "add").when(deletes, "delete").otherwise("change").alias("kind"),
        F.when(~deletes & _missing_coupon_fields(), "MISSING_FIELDS").alias("fault"),
        F.array(F.lower("code")).alias("parts"), shop_time("ts").alias("at"),
        given(~deletes, F.col("code"), "code"), given(~deletes, F.col("coupon_type"), "type"),
        given(~deletes, F.col("value"), "value"), given(~deletes, F.col("total_quota"), "total_quota"),
        given(adds, F.lit(0), "used_count"), given(adds, F.lit(True), "is_active"),
    ).checkpoint()
    stored = coupons.withColumn("target", label(F.col("id")))
    names = stored.select("target", F.array(F.lower("code")).alias("parts"))
    judged = judge_in_order(prepared.select("seq", "kind", "target", "parts", "fault"), names, [(0,)], "UNKNOWN_COUPON", whole_name=True)
    return values_after(prepared.drop("parts", "fault").join(judged, "seq"), stored.select("target", *COUPON_FIELDS), COUPON_FIELDS)


def coupons_after(coupons: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The coupon table after the accepted commands that ``run_coupon_commands`` judged."""
    return next_version(coupons, outcomes, COUPON_FIELDS, {"created_at": F.col("first_at"), "updated_at": F.col("first_at")})


def redeem_coupons(coupons: DataFrame, orders: DataFrame, since) -> DataFrame:
    """Count the coupon uses of orders created at or after ``since`` and drop coupons they fill.

    A coupon leaves the table only when it was below its quota before and
    these uses bring it to the quota or past it; a coupon full before stays.
    """
    start = F.lit(str(since)).cast("timestamp_ntz")
    uses = (
        distinct_orders(orders.select("id", "discount_code_id", "created_at").where(F.col("created_at") >= start))
        .where(F.col("discount_code_id").isNotNull())
        .groupBy(F.col("discount_code_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = coupons.join(uses, "id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    new_count = (F.col("used_count") + F.col("_n")).cast("int")
    filled = (F.col("used_count") < F.col("total_quota")) & (new_count >= F.col("total_quota"))
    return j.where(~filled).select("id", "code", "total_quota", new_count.alias("used_count"), "is_active")


def coupon_performance(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Orders, buyers, discount given and amount paid per coupon id used (deleted coupons too)."""
    per = (
        distinct_orders(orders.where(F.col("discount_code_id").isNotNull()))
        .groupBy(F.col("discount_code_id").alias("coupon_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
            F.sum("discount_amount").alias("discount"), F.sum("total_paid").alias("paid"),
        )
    )
    codes = coupons.select(F.col("id").alias("coupon_id"), "code")
    return per.join(codes, "coupon_id", "left").select(
        "coupon_id", "code", F.col("orders").cast("bigint"), F.col("buyers").cast("bigint"),
        money("discount").alias("discount"), money("paid").alias("paid"),
    )


def order_discounts(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Each coupon order's discount and amount paid, recomputed from its total and the coupon's percentage."""
    values = coupons.select(F.col("id").alias("discount_code_id"), "value")
    o = distinct_orders(orders.select("id", "total_before", "discount_code_id")).join(
        values, "discount_code_id"
    )
    return o.select(
        F.col("id").alias("order_id"), money(clamp_percent("value")).alias("percent"),
        discount_amount("total_before", "value").alias("discount"), amount_paid("total_before", "value").alias("paid"),
    )


ACTIVE_COUPONS_SQL = "SELECT * FROM discount_codes WHERE is_active"

VALIDATE_COUPONS_SQL = """
SELECT seq, CASE WHEN code IS NULL OR code = '' OR coupon_type IS NULL OR coupon_type = ''
                   OR value IS NULL OR value = 0 OR total_quota IS NULL OR total_quota = 0
                 THEN 'MISSING_FIELDS' END AS reason
FROM admin_commands WHERE action IN ('create_coupon', 'update_coupon')
"""

COUPON_CONFLICTS_SQL = """
SELECT c.seq, d.id AS coupon_id
FROM admin_commands c JOIN discount_codes d ON lower(d.code) = lower(c.code)
WHERE c.action IN ('create_coupon', 'update_coupon') AND c.code IS NOT NULL
  AND NOT (c.action = 'update_coupon' AND c.coupon_id IS NOT DISTINCT FROM d.id)
"""

COUPON_ELIGIBILITY_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, coupon_code FROM shopper_commands WHERE action = 'coupon_check'),
a AS (SELECT DISTINCT ON (lower(code)) id, lower(code) AS k, used_count, total_quota
      FROM discount_codes WHERE is_active ORDER BY lower(code), id),
u AS (SELECT DISTINCT user_id, discount_code_id FROM shop_orders WHERE discount_code_id IS NOT NULL),
j AS (SELECT c.seq, c.user_id, c.coupon_code, a.id AS coupon_id, a.used_count, a.total_quota,
             u.user_id IS NOT NULL AS used
      FROM c LEFT JOIN a ON a.k = lower(c.coupon_code)
      LEFT JOIN u ON u.user_id = c.user_id AND u.discount_code_id = a.id)
SELECT seq, user_id, coupon_id,
       CASE WHEN user_id IS NULL OR coupon_code IS NULL OR coupon_code = '' THEN 'MISSING_FIELDS'
            WHEN coupon_id IS NULL THEN 'COUPON_NOT_FOUND'
            WHEN used_count >= total_quota THEN 'COUPON_EXHAUSTED'
            WHEN used THEN 'ALREADY_USED' END AS reason
FROM j
"""

COUPON_USAGE_SQL = """
WITH o AS (SELECT DISTINCT id, user_id, discount_code_id FROM shop_orders WHERE discount_code_id IS NOT NULL),
u AS (SELECT user_id, discount_code_id AS coupon_id, count(*) AS uses FROM o GROUP BY 1, 2)
SELECT u.user_id, u.coupon_id, CAST(u.uses AS BIGINT) AS uses,
       CAST(CASE WHEN d.id IS NOT NULL THEN coalesce(nullif(d.per_user_limit, 0), 1) END AS INTEGER) AS user_limit,
       CASE WHEN d.id IS NOT NULL THEN u.uses >= coalesce(nullif(d.per_user_limit, 0), 1) END AS limit_reached
FROM u LEFT JOIN discount_codes d ON d.id = u.coupon_id
"""

COUPON_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE discount_code_id IS NOT NULL)
SELECT o.discount_code_id AS coupon_id, any_value(d.code) AS code, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT o.user_id) AS BIGINT) AS buyers, CAST(sum(o.discount_amount) AS DECIMAL(18,2)) AS discount,
       CAST(sum(o.total_paid) AS DECIMAL(18,2)) AS paid
FROM o LEFT JOIN discount_codes d ON d.id = o.discount_code_id
GROUP BY o.discount_code_id
"""

APPLY_DISCOUNT_SQL = """
WITH o AS (SELECT DISTINCT id, total_before, discount_code_id FROM shop_orders),
j AS (SELECT o.id, o.total_before, least(greatest(coalesce(d.value, 0), 0), 100) AS p
      FROM o JOIN discount_codes d ON d.id = o.discount_code_id),
k AS (SELECT id, total_before, p, least(round(total_before * p * 0.01, 2), total_before) AS disc FROM j)
SELECT id AS order_id, CAST(p AS DECIMAL(18,2)) AS percent, CAST(disc AS DECIMAL(18,2)) AS discount,
       CAST(total_before - disc AS DECIMAL(18,2)) AS paid
FROM k
"""

COUPON_CUTOFFS_SQL = f"""
WITH d AS (SELECT id, lower({S.trim_ws('code')}) AS k,
                  greatest(total_quota - used_count, 0) AS remaining FROM discount_codes),
r AS (SELECT p.seq, d.id AS coupon_id, d.remaining,
             row_number() OVER (PARTITION BY d.id ORDER BY p.seq) AS nth
      FROM purchase_requests p JOIN d ON d.k = lower({S.trim_ws('p.coupon_code')})
      WHERE p.coupon_code IS NOT NULL AND {S.trim_ws('p.coupon_code')} <> ''),
g AS (SELECT coupon_id, count(*) AS requested, min(CASE WHEN nth = remaining THEN seq END) AS cutoff FROM r GROUP BY 1)
SELECT d.id AS coupon_id, CAST(d.remaining AS INTEGER) AS remaining, CAST(coalesce(g.requested, 0) AS BIGINT) AS requested,
       CAST(least(d.remaining, coalesce(g.requested, 0)) AS BIGINT) AS granted, CAST(g.cutoff AS BIGINT) AS cutoff_seq
FROM d LEFT JOIN g ON g.coupon_id = d.id
"""


def redeem_coupons_sql(since) -> str:
    """Reference SQL of redeem_coupons for redemptions at or after ``since``."""
    return f"""
WITH o AS (SELECT DISTINCT id, discount_code_id FROM shop_orders
           WHERE created_at >= TIMESTAMP '{since}' AND discount_code_id IS NOT NULL),
u AS (SELECT discount_code_id AS id, count(*) AS n FROM o GROUP BY 1),
j AS (SELECT d.*, coalesce(u.n, 0) AS n FROM discount_codes d LEFT JOIN u USING (id))
SELECT id, code, total_quota, CAST(used_count + n AS INTEGER) AS used_count, is_active FROM j
WHERE NOT (used_count < total_quota AND used_count + n >= total_quota)
"""
