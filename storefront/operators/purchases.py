"""Purchase requests: baskets, pricing against a snapshot, and serial settlement.

``price_purchase_requests`` judges every request on its own. Settlement gives
the outcome of running all requests one at a time in seq order. Balances,
ownership and per-user coupon use only couple a user's own requests; a
coupon's shared quota couples users only through its *cutoff*, the seq of the
request taking its last use (later requests no longer find the coupon). So
settlement folds each user's requests in seq order given the cutoffs, derives
new cutoffs from the accepted requests, and repeats until the cutoffs stop
changing. Each round extends the prefix of seqs that agree with the serial
run, and a stable set of cutoffs reproduces it exactly. Only customers with a
request that a moved cutoff can affect are folded again.

Several coupons can have one code. The one with the lowest id counts, and when
its last use is taken, the next one takes over from the following request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions import sql as S
from storefront.functions.baskets import normalize_basket, purchase_note
from storefront.functions.clock import shop_date, shop_time
from storefront.functions.money import amount_paid, discount_amount, money, zero_money
from storefront.functions.text import coupon_code_key, trim_ws
from storefront.functions.validation import first_failure
from storefront.functions.ranking import positions
from storefront.operators.coupons import one_per_code, quota_cutoffs, user_limit
from storefront.session import ensure_checkpoint_dir
from storefront.operators.joins import salted_join
from storefront.sources.tables import Shop, distinct_orders

STATIC_REASONS = ("NO_ITEMS", "UNKNOWN_USER", "ROLE_NOT_ALLOWED", "UNKNOWN_GAME")


def baskets(requests: DataFrame) -> DataFrame:
    """(seq, ts, user_id, basket, code): the clean basket and purchase-time coupon code of each request."""
    return requests.select(
        "seq", "ts", "user_id", normalize_basket("game_ids", "game_id").alias("basket"),
        coupon_code_key("coupon_code").alias("code"),
    )


def normalize_baskets(requests: DataFrame) -> DataFrame:
    b = baskets(requests)
    return b.select("seq", "basket", (F.size("basket") == 0).alias("empty"))


def _basket_lines(b: DataFrame) -> DataFrame:
    return b.select("seq", "user_id", F.explode("basket").alias("game_id"))


def unknown_games(requests: DataFrame, games: DataFrame) -> DataFrame:
    """(seq, game_id) for basket ids missing from the catalog."""
    lines = _basket_lines(baskets(requests)).select("seq", "game_id")
    missing = salted_join(lines, games.select(F.col("id").alias("game_id")), "game_id", "left_anti", salt_from=["seq"])
    return missing.select("seq", "game_id")


def already_owned(requests: DataFrame, order_items: DataFrame) -> DataFrame:
    """(seq, game_id) for basket games the requesting user already owns."""
    return _owned_lines(_basket_lines(baskets(requests)), order_items)


def _owned_lines(lines: DataFrame, order_items: DataFrame) -> DataFrame:
    """(seq, game_id) of the basket ``lines`` whose game the user owns.

    There are many more items than lines, so the lines go into hash tables and
    the items pass by them once, neither sorted nor made distinct.
    """
    owned = order_items.select("user_id", "game_id").join(lines.hint("shuffle_hash"), ["user_id", "game_id"])
    return owned.select("seq", "game_id").distinct()


def _line_facts(b: DataFrame, games: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per request: known and unknown ids, owned ids and the total of current prices."""
    lines = _basket_lines(b)
    catalog = games.select(F.col("id").alias("game_id"), F.lit(True).alias("_known"),
                           money(F.coalesce("price", zero_money())).alias("_price"))
    listed = salted_join(lines, catalog, "game_id", "left", salt_from=["seq"]).select("seq", "_known", "_price", F.lit(False).alias("_owned"))
    owned = _owned_lines(lines, order_items).select("seq", F.lit(None).cast("boolean").alias("_known"), zero_money().alias("_price"),
                                                    F.lit(True).alias("_owned"))
    return listed.unionByName(owned).groupBy("seq").agg(
        F.count_if(F.col("_known")).alias("known"),
        F.count_if(F.col("_known").isNull() & ~F.col("_owned")).alias("unknown"),
        F.count_if("_owned").alias("owned"),
        F.sum(F.coalesce("_price", zero_money())).alias("total"),
    )


def basket_totals(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Per request: total of current prices over known basket games, and known and unknown id counts."""
    b = baskets(requests)
    lines = _basket_lines(b)
    catalog = games.select(F.col("id").alias("game_id"), F.lit(True).alias("_known"),
                           money(F.coalesce("price", zero_money())).alias("_price"))
    lines = salted_join(lines, catalog, "game_id", "left", salt_from=["seq"])
    per = lines.groupBy("seq").agg(
        F.sum(F.coalesce("_price", zero_money())).alias("total"),
        F.sum(F.when(F.col("_known").isNotNull(), 1).otherwise(0)).alias("known"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("unknown"),
    )
    return b.select("seq").join(per, "seq", "left").select(
        "seq", money(F.coalesce("total", zero_money())).alias("total"),
        F.coalesce("known", F.lit(0)).cast("int").alias("known"),
        F.coalesce("unknown", F.lit(0)).cast("int").alias("unknown"),
    )


def ledger_notes(requests: DataFrame) -> DataFrame:
    """The purchase ledger note each non-empty request would write."""
    b = baskets(requests).where(F.size("basket") > 0)
    return b.select("seq", purchase_note(F.size("basket"), F.col("code")).alias("note"))


def request_times(requests: DataFrame) -> DataFrame:
    return requests.select("seq", shop_time("ts").alias("local_ts"), shop_date("ts").alias("local_date"))


def _coupon_choices(coupons: DataFrame) -> DataFrame:
    """Every coupon as one of the choices for its code, from the lowest id on."""
    in_turn = Window.partitionBy("_code").orderBy("id")
    return coupons.withColumn("_code", F.upper(trim_ws("code"))).select(
        "*", F.row_number().over(in_turn).alias("choice"), F.lag("id").over(in_turn).alias("previous_id"),
        F.lead("id").over(in_turn).isNull().alias("last_choice"),
    )


def purchase_facts(requests: DataFrame, shop: Shop, every_coupon: bool = False) -> DataFrame:
    """Everything a purchase check needs about a request, joined once against the snapshot.

    Columns: seq, ts, user_id, basket, code, role, known_user, opening balance,
    unknown and owned id counts, total_before, matched coupon (id, quota,
    uses, per-user limit), the user's earlier uses of it, discount and total paid.

    The coupon is the one with the lowest id of its code. With ``every_coupon``
    a request has one row for each coupon of the code, with its ``choice``
    (from 1), the ``previous_id`` and whether it is the ``last_choice``.
    """
    b = baskets(requests)
    facts = _line_facts(b, shop.games, shop.order_items)
    people = shop.users.select(
        F.col("id").alias("user_id"), "role", F.lit(True).alias("known_user"),
        money(F.coalesce("wallet_balance", zero_money())).alias("opening"),
    )
    turns = ["choice", "previous_id", "last_choice"] if every_coupon else []
    coupons = _coupon_choices(shop.discount_codes) if every_coupon else one_per_code(shop.discount_codes, F.upper(trim_ws("code")))
    coupons = coupons.select(
        F.col("id").alias("coupon_id"), F.col("_code").alias("code"), "value", "total_quota", "used_count",
        user_limit(F.col("per_user_limit")).alias("user_limit"), *turns,
    )
    prior = (
        distinct_orders(shop.shop_orders.select("id", "user_id", "discount_code_id").where(F.col("discount_code_id").isNotNull()))
        .groupBy("user_id", F.col("discount_code_id").alias("coupon_id"))
        .agg(F.count(F.lit(1)).alias("prior_uses"))
    )
    j = (
        b.join(facts, "seq", "left")
        .join(people, "user_id", "left")
        .join(coupons, "code", "left")
        .join(prior, ["user_id", "coupon_id"], "left")
    )
    total = money(F.coalesce("total", zero_money()))
    return j.select(
        "seq", "ts", "user_id", "basket", "code", "role", "known_user", "opening",
        F.coalesce("unknown", F.lit(0)).alias("unknown"), F.coalesce("owned", F.lit(0)).alias("owned"),
        total.alias("total_before"), "coupon_id", "value", "total_quota", "used_count", "user_limit",
        F.coalesce("prior_uses", F.lit(0)).alias("prior_uses"),
        F.when(F.col("coupon_id").isNotNull(), discount_amount(total, F.col("value"))).otherwise(zero_money()).alias(
            "discount_amount"
        ),
        F.when(F.col("coupon_id").isNotNull(), amount_paid(total, F.col("value"))).otherwise(total).alias("total_paid"),
        *turns,
    )


def _static_reason() -> F.Column:
    return first_failure(
        (F.size("basket") == 0, "NO_ITEMS"),
        (F.col("known_user").isNull(), "UNKNOWN_USER"),
        (~F.col("role").eqNullSafe(F.lit("user")), "ROLE_NOT_ALLOWED"),
        (F.col("unknown") > 0, "UNKNOWN_GAME"),
    )


def price_purchase_requests(requests: DataFrame, shop: Shop) -> DataFrame:
    """Judge each purchase request alone against the snapshot; amounts when accepted or short of funds."""
    f = purchase_facts(requests, shop)
    reason = F.coalesce(
        _static_reason(),
        first_failure(
            (F.col("owned") > 0, "ALREADY_OWNED"),
            (F.col("code").isNotNull() & F.col("coupon_id").isNull(), "COUPON_NOT_FOUND"),
            (F.col("used_count") >= F.col("total_quota"), "COUPON_EXHAUSTED"),
            (F.col("prior_uses") >= F.col("user_limit"), "COUPON_LIMIT"),
            (F.col("opening") < F.col("total_paid"), "INSUFFICIENT_FUNDS"),
        ),
    )
    f = f.withColumn("reason", reason)
    priced = F.col("reason").isNull() | (F.col("reason") == "INSUFFICIENT_FUNDS")
    return f.select(
        "seq", "reason", F.col("basket").alias("game_ids"), "coupon_id",
        F.when(priced, F.col("total_before")).alias("total_before"),
        F.when(priced, F.col("discount_amount")).alias("discount_amount"),
        F.when(priced, F.col("total_paid")).alias("total_paid"),
        "ts",
    )


def purchase_funnel(requests: DataFrame, shop: Shop) -> DataFrame:
    """Per shop day and outcome: requests and the amount paid by accepted ones."""
    judged = price_purchase_requests(requests, shop)
    return (
        judged.select(
            shop_date("ts").alias("day"), F.coalesce("reason", F.lit("ACCEPTED")).alias("outcome"),
            F.when(F.col("reason").isNull(), F.col("total_paid")).otherwise(zero_money()).alias("_paid"),
        )
        .groupBy("day", "outcome")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"), money(F.sum("_paid")).alias("amount"))
    )


# ---------------------------------------------------------------- settlement

_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("coupon_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("balance_after_cents", T.LongType()),
    ]
)


def _fold_partition_function():
    """The per-user fold, built in a closure so it is shipped to executors by value
    (executors need pandas, not this package)."""

    def _fold_partition(batches):
        """Run each user's candidate requests in seq order (the per-user half of settlement).

        Rows arrive partitioned by user and sorted by (user, seq); the state --
        balance, games bought so far, coupon uses so far -- resets when the user
        changes and carries across Arrow batches of the same partition. Money is
        in integer cents, so the fold is exact.
        """
        import pandas as pd

        current = object()
        balance = 0
        bought: set = set()
        uses: dict = {}
        for pdf in batches:
            user = pdf["user_id"].to_numpy()
            seq = pdf["seq"].to_numpy()
            basket = pdf["basket"].to_numpy()
            owned = pdf["owned"].to_numpy()
            code_given = pdf["code_given"].to_numpy()
            coupon = pdf["coupon_id"].to_numpy()
            cutoff = pdf["cutoff"].to_numpy()
            full = pdf["full_at_start"].to_numpy()
            prior = pdf["prior_uses"].to_numpy()
            limit = pdf["user_limit"].to_numpy()
            opening = pdf["opening_cents"].to_numpy()
            paid = pdf["paid_cents"].to_numpy()
            reasons = []
            balances = []
            for i in range(len(pdf)):
                if user[i] != current:
                    current = user[i]
                    balance = int(opening[i])
                    bought = set()
                    uses = {}
                c = int(coupon[i])
                games = [int(g) for g in basket[i]]
                if owned[i] > 0 or any(g in bought for g in games):
                    reason = "ALREADY_OWNED"
                elif code_given[i] and (c < 0 or seq[i] > cutoff[i]):
                    reason = "COUPON_NOT_FOUND"
                elif c >= 0 and full[i]:
                    reason = "COUPON_EXHAUSTED"
                elif c >= 0 and prior[i] + uses.get(c, 0) >= limit[i]:
                    reason = "COUPON_LIMIT"
                elif balance < paid[i]:
                    reason = "INSUFFICIENT_FUNDS"
                else:
                    reason = None
                    balance -= int(paid[i])
                    bought.update(games)
                    if c >= 0:
                        uses[c] = uses.get(c, 0) + 1
                reasons.append(reason)
                balances.append(balance if reason is None else None)
            yield pd.DataFrame({
                "seq": seq, "user_id": user, "coupon_id": coupon, "reason": reasons,
                "balance_after_cents": pd.array(balances, dtype="Int64"),
            })

    return _fold_partition


_NO_CUTOFF = 2**62
_NO_COUPON = -1
_CUTOFF_SCHEMA = "coupon_id bigint, cutoff bigint"


def settle_purchase_requests(requests: DataFrame, shop: Shop) -> DataFrame:
    """Outcomes of running every purchase request serially in seq order.

    Returns seq, reason, total_paid, balance_after plus the request's facts
    needed to write the new tables (user_id, basket, coupon_id, code, ts,
    total_before, discount_amount). The first cutoff that still
    differs moves forward in every round, so the rounds come to an end.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    facts = purchase_facts(requests, shop, every_coupon=True).withColumn("static_reason", _static_reason()).checkpoint()
    candidates = facts.where(F.col("static_reason").isNull()).select(
        "seq", "user_id", "basket", "owned",
        F.col("code").isNotNull().alias("code_given"),
        F.coalesce("coupon_id", F.lit(_NO_COUPON)).alias("coupon_id"), "previous_id",
        F.coalesce("last_choice", F.lit(True)).alias("last_choice"),
        F.coalesce(F.col("used_count") >= F.col("total_quota"), F.lit(False)).alias("full_at_start"),
        F.coalesce("user_limit", F.lit(1)).alias("user_limit"),
        "prior_uses",
        (F.col("opening") * 100).cast("bigint").alias("opening_cents"),
        (F.col("total_paid") * 100).cast("bigint").alias("paid_cents"),
    )
    chains = _coupon_choices(shop.discount_codes).select(F.col("id").alias("coupon_id"), "_code", "choice")
    cutoffs = spark.createDataFrame([], _CUTOFF_SCHEMA)
    folded = _fold(candidates, cutoffs).checkpoint()
    while True:
        redeemed = folded.where(F.col("reason").isNull() & (F.col("coupon_id") != _NO_COUPON)).select("seq", "coupon_id")
        found = _in_turn(quota_cutoffs(redeemed, shop.discount_codes), chains).checkpoint()
        moved = _moved_cutoffs(found, cutoffs).checkpoint()
        if moved.isEmpty():
            return _settled(facts, folded)
        cutoffs = found
        affected = candidates.join(moved, "coupon_id").where(F.col("seq") > F.col("_from")).select("user_id").distinct().checkpoint()
        again = _fold(candidates.join(affected, "user_id", "left_semi"), cutoffs)
        folded = folded.join(affected, "user_id", "left_anti").select(*again.columns).unionByName(again).checkpoint()


def _fold(candidates: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Run each customer's requests in seq order, given the request that takes each coupon's last use."""
    before = cutoffs.select(F.col("coupon_id").alias("previous_id"), F.col("cutoff").alias("_before"))
    rows = candidates.join(cutoffs, "coupon_id", "left").join(before, "previous_id", "left")
    rows = rows.withColumn("cutoff", F.coalesce("cutoff", F.lit(_NO_CUTOFF)))
    its_turn = F.col("previous_id").isNull() | (F.col("seq") > F.col("_before"))
    rows = rows.where(its_turn & (F.col("last_choice") | (F.col("seq") <= F.col("cutoff"))))
    return rows.repartition("user_id").sortWithinPartitions("user_id", "seq").mapInPandas(_fold_partition_function(), _FOLD_SCHEMA)


def _in_turn(cutoffs: DataFrame, chains: DataFrame) -> DataFrame:
    """The cutoffs of coupons whose turn comes: those before them of the same code are used up earlier."""
    turns = Window.partitionBy("_code").orderBy("choice")
    rows = chains.join(cutoffs.select("coupon_id", F.col("cutoff_seq").alias("cutoff")), "coupon_id")
    rows = rows.withColumn("_later", (F.col("choice") == 1) | F.coalesce(F.col("cutoff") > F.lag("cutoff").over(turns), F.lit(False)))
    rows = rows.withColumn("_open", F.min("_later").over(turns))
    return rows.where(F.col("_open") & F.col("cutoff").isNotNull()).select("coupon_id", "cutoff")


def _moved_cutoffs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Coupons whose cutoff differs, with the seq ``_from`` after which requests are affected."""
    a = new.select("coupon_id", F.col("cutoff").alias("_new"))
    b = old.select("coupon_id", F.col("cutoff").alias("_old"))
    changed = a.join(b, "coupon_id", "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old")))
    return changed.select("coupon_id", F.least("_new", "_old").alias("_from"))


def _settled(facts: DataFrame, folded: DataFrame) -> DataFrame:
    chosen = folded.select("seq", F.col("coupon_id").alias("_coupon"), "reason", "balance_after_cents")
    j = facts.withColumn("_coupon", F.coalesce("coupon_id", F.lit(_NO_COUPON))).join(chosen, ["seq", "_coupon"], "left")
    decided = F.col("balance_after_cents").isNotNull() | F.col("reason").isNotNull()
    j = j.where(decided | (F.col("static_reason").isNotNull() & (F.coalesce("choice", F.lit(1)) == 1)))
    reason = F.coalesce("static_reason", F.col("reason"))
    ok = reason.isNull()
    return j.select(
        "seq", reason.alias("reason"),
        F.when(ok, F.col("total_paid")).alias("total_paid"),
        F.when(ok, money(F.col("balance_after_cents").cast("decimal(20,0)") / 100)).alias("balance_after"),
        "user_id", "basket", "coupon_id", "code", "ts", "total_before", "discount_amount",
    )


def settlement_tables(shop: Shop, outcomes: DataFrame) -> dict[str, DataFrame]:
    """The next version of every shop table after the accepted purchases in ``outcomes``."""
    changed, added = settlement_changes(shop, outcomes)
    return {"games": shop.games, **changed, **{name: shop.table(name).unionByName(rows) for name, rows in added.items()}}


def settlement_changes(shop: Shop, outcomes: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """What the accepted purchases in ``outcomes`` change: whole new tables, and rows to add to others.

    New orders get ids above every issued order id (highest id + seq), stamped
    with the shop's +07:00 clock; one item per basket game at its current
    price, numbered on from the highest item id; one PURCHASE ledger entry each; balances lowered; coupon uses
    counted and a coupon filled by these uses removed; buyers' carts emptied.
    """
    ok = outcomes.where(F.col("reason").isNull())
    order_base = shop.shop_orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ledger_base = shop.wallet_ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new_orders = ok.select(
        (F.lit(order_base) + F.col("seq")).alias("id"), "user_id", "total_before",
        F.col("coupon_id").alias("discount_code_id"), "discount_amount", "total_paid",
        shop_time("ts").alias("created_at"),
    )
    prices = shop.games.select(F.col("id").alias("game_id"), money(F.coalesce("price", zero_money())).alias("unit_price"))
    lines = ok.select("seq", "user_id", F.explode("basket").alias("game_id"))
    item_base = shop.order_items.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    priced = salted_join(lines, prices, "game_id", salt_from=["seq"]).select("seq", "user_id", "game_id", "unit_price")
    new_items = positions(priced, ["seq", "game_id"], [("seq", True), ("game_id", True)], "_nth").select(
        (F.lit(item_base) + F.col("_nth")).alias("id"), (F.lit(order_base) + F.col("seq")).alias("order_id"), "user_id",
        "game_id", "unit_price",
    )
    new_ledger = ok.select(
        (F.lit(ledger_base) + F.col("seq")).alias("id"), "user_id", F.lit("PURCHASE").alias("type"),
        money(-F.col("total_paid")).alias("amount"), F.col("balance_after"),
        purchase_note(F.size("basket"), F.when(F.col("coupon_id").isNotNull(), F.col("code"))).alias("note"),
        shop_time("ts").alias("created_at"),
    )
    last_balance = ok.groupBy(F.col("user_id").alias("id")).agg(F.max_by("balance_after", "seq").alias("_b"))
    users = shop.users.join(last_balance, "id", "left")
    users = users.select(
        *[F.coalesce("_b", "wallet_balance").alias(c) if c == "wallet_balance" else F.col(c) for c in shop.users.columns]
    )
    uses = ok.where(F.col("coupon_id").isNotNull()).groupBy(F.col("coupon_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    coupons = shop.discount_codes.join(uses, "id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    new_count = (F.col("used_count") + F.col("_n")).cast("int")
    filled = (F.col("used_count") < F.col("total_quota")) & (new_count >= F.col("total_quota"))
    coupons = coupons.where(~filled).select(
        *[new_count.alias(c) if c == "used_count" else F.col(c) for c in shop.discount_codes.columns]
    )
    buyers = ok.select("user_id").distinct()
    carts = shop.cart_items.join(buyers, "user_id", "left_anti")
    changed = {"users": users, "discount_codes": coupons, "cart_items": carts}
    return changed, {"shop_orders": new_orders, "order_items": new_items, "wallet_ledger": new_ledger}


NORMALIZE_BASKETS_SQL = f"""
WITH s AS (SELECT seq, CASE WHEN game_ids IS NOT NULL AND len(game_ids) > 0 THEN game_ids
                            WHEN game_id IS NOT NULL THEN [game_id] ELSE [] END AS src FROM purchase_requests),
e AS (SELECT seq, unnest(src) AS x, generate_subscripts(src, 1) AS i FROM s),
t AS (SELECT seq, i, {S.trim_ws('x')} AS x FROM e),
v AS (SELECT seq, i, TRY_CAST(x AS BIGINT) AS g FROM t WHERE regexp_matches(x, '^\\+?[0-9]+$')),
f AS (SELECT seq, g, min(i) AS i FROM v WHERE g > 0 GROUP BY seq, g),
b AS (SELECT seq, list(g ORDER BY i) AS basket FROM f GROUP BY seq)
SELECT s.seq, coalesce(b.basket, CAST([] AS BIGINT[])) AS basket, b.basket IS NULL AS empty
FROM s LEFT JOIN b ON b.seq = s.seq
"""

UNKNOWN_GAMES_SQL = f"""
WITH n AS ({NORMALIZE_BASKETS_SQL})
SELECT seq, game_id FROM (SELECT seq, unnest(basket) AS game_id FROM n)
WHERE game_id NOT IN (SELECT id FROM games)
"""

ALREADY_OWNED_SQL = f"""
WITH n AS ({NORMALIZE_BASKETS_SQL}),
l AS (SELECT n.seq, p.user_id, unnest(n.basket) AS game_id FROM n JOIN purchase_requests p ON p.seq = n.seq)
SELECT seq, game_id FROM l
WHERE user_id IS NOT NULL AND EXISTS (SELECT 1 FROM order_items i WHERE i.user_id = l.user_id AND i.game_id = l.game_id)
"""

BASKET_TOTALS_SQL = f"""
WITH n AS ({NORMALIZE_BASKETS_SQL}),
l AS (SELECT seq, unnest(basket) AS game_id FROM n),
t AS (SELECT l.seq, sum(coalesce(g.price, 0)) AS total, count(g.id) AS known, count(*) - count(g.id) AS unknown
      FROM l LEFT JOIN games g ON g.id = l.game_id GROUP BY l.seq)
SELECT n.seq, CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total, CAST(coalesce(t.known, 0) AS INTEGER) AS known,
       CAST(coalesce(t.unknown, 0) AS INTEGER) AS unknown
FROM n LEFT JOIN t ON t.seq = n.seq
"""

SHOP_TIME_SQL = """
SELECT seq, ts + INTERVAL 7 HOUR AS local_ts, CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_date FROM purchase_requests
"""

LEDGER_NOTE_SQL = f"""
WITH n AS ({NORMALIZE_BASKETS_SQL})
SELECT n.seq, 'ซื้อ ' || CAST(len(n.basket) AS VARCHAR) || ' เกม' ||
       CASE WHEN nullif(upper({S.trim_ws('p.coupon_code')}), '') IS NOT NULL
            THEN ' (ใช้โค้ด ' || upper({S.trim_ws('p.coupon_code')}) || ')' ELSE '' END AS note
FROM n JOIN purchase_requests p ON p.seq = n.seq
WHERE len(n.basket) > 0
"""
