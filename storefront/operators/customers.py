"""Customer accounts: directories, look-ups, searches, sign-up and profile changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import sql as S
from storefront.functions.clock import shop_time
from storefront.functions.money import money, zero_money
from storefront.functions.ranking import positions
from storefront.functions.text import (
    coupon_code_key,
    email_key,
    like_contains,
    python_trim,
    trim_ws,
    username_key,
)
from storefront.functions.urls import asset_url
from storefront.functions.validation import email_well_formed, first_failure, username_in_range
from storefront.operators.in_order import judge_in_order, next_version, values_after
from storefront.operators.iterate import iterate_until_stable
from storefront.operators.joins import with_group_stats
from storefront.session import ensure_checkpoint_dir


def user_directory(users: DataFrame, base_url: str) -> DataFrame:
    """Every user's id, name, email, role, balance (null kept) and absolute avatar URL."""
    return users.select(
        "id", "username", "email", "role", "wallet_balance",
        asset_url("avatar_url", base_url).alias("avatar_url_abs"),
    )


def user_profiles(users: DataFrame, ids: DataFrame, base_url: str) -> DataFrame:
    """Profiles of the requested ids (column ``user_id``) that exist; null balance reads 0."""
    wanted = ids.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return users.join(wanted, "id", "left_semi").select(
        "id", "username", "email", "role",
        money(F.coalesce("wallet_balance", zero_money())).alias("wallet_balance"),
        asset_url("avatar_url", base_url).alias("avatar_url_abs"),
    )


def wallet_balances(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Current balance (null as 0) of each requested user id that exists."""
    wanted = ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.select(F.col("id").alias("user_id"), "wallet_balance").join(wanted, "user_id", "left_semi").select(
        "user_id", money(F.coalesce("wallet_balance", zero_money())).alias("wallet_balance")
    )


def users_by_email(users: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """Resolve sign-in emails (lower-cased, not trimmed) to users whose lower-cased email equals them."""
    wanted = sign_ins.where(F.col("email").isNotNull()).select("seq", F.lower("email").alias("_key"))
    known = users.select(F.col("id").alias("user_id"), "username", "role", F.lower("email").alias("_key"))
    return wanted.join(known, "_key").select("seq", "user_id", "username", "role")


def search_users(users: DataFrame, text: str) -> DataFrame:
    """Users whose username contains ``text`` ignoring case, numbered by username then id.

    '%' and '_' act as wildcards; a backslash is literal. Blank text is an error.
    """
    needle = python_trim(text or "")
    if not needle:
        raise ValueError("search text is blank")
    found = users.where(F.col("username").ilike(like_contains(needle))).select(
        "id", "username", "email", "role", F.lower("username").alias("_name_key")
    )
    return positions(found, ["id"], [("_name_key", True), ("id", True)]).select(
        "id", "username", "email", "role", "position"
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Users whose email, trimmed and lower-cased, is shared with another user."""
    keyed = users.select(F.col("id").alias("user_id"), email_key("email").alias("email_key"))
    return (
        with_group_stats(
            keyed, ["email_key"], F.count(F.lit(1)).alias("group_size"), F.min("user_id").alias("first_id")
        )
        .where(F.col("group_size") > 1)
        .select("user_id", "email_key", F.col("group_size").cast("bigint"), "first_id")
    )


def normalize_keys(users: DataFrame, coupons: DataFrame) -> DataFrame:
    """Comparison keys: trimmed username and trimmed lower email per user; trimmed upper code per coupon."""
    people = users.select(
        F.lit("user").alias("kind"), "id", username_key("username").alias("name_key"),
        email_key("email").alias("email_key"),
    )
    codes = coupons.select(
        F.lit("coupon").alias("kind"), "id", coupon_code_key("code").alias("name_key"),
        F.lit(None).cast("string").alias("email_key"),
    )
    return people.unionByName(codes)


def user_conflicts(commands: DataFrame, users: DataFrame) -> DataFrame:
    """(command, other user, field) where the command's username or email already belongs to another user.

    One equi-join per key (an OR condition would force a nested-loop join).
    """
    owners = users.select(
        F.col("id").alias("other_user_id"),
        F.lower(trim_ws("username")).alias("_name"),
        email_key("email").alias("_email"),
    )
    cmds = commands.select(
        "seq", "action", "user_id",
        F.lower(trim_ws("username")).alias("_name"),
        email_key("email").alias("_email"),
    )
    not_self = (F.col("action") != "update") | F.col("user_id").isNull() | (F.col("user_id") != F.col("other_user_id"))
    by_name = cmds.where(F.col("_name").isNotNull()).join(owners.select("other_user_id", "_name"), "_name")
    by_email = cmds.where(F.col("_email").isNotNull()).join(owners.select("other_user_id", "_email"), "_email")
    return (
        by_name.where(not_self).select("seq", "other_user_id", F.lit("username").alias("field"))
        .unionByName(by_email.where(not_self).select("seq", "other_user_id", F.lit("email").alias("field")))
        .distinct()
    )


def validate_user_changes(commands: DataFrame) -> DataFrame:
    """First failing rule of each profile-update command, or null."""
    updates = commands.where(F.col("action") == "update")
    return updates.select("seq", _change_failure().alias("reason"))


def _supplied(c: str):
    return F.col(c).isNotNull()


def _change_failure():
    supplied = _supplied
    return first_failure(
        (~supplied("username") & ~supplied("email") & ~supplied("avatar_url"), "NOTHING_TO_CHANGE"),
        (supplied("username") & ~username_in_range("username"), "BAD_USERNAME"),
        (supplied("email") & ~email_well_formed("email"), "BAD_EMAIL"),
    )


def register_users(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Judge sign-ups in seq order: normalize, reject missing fields and duplicates.

    A sign-up is a DUPLICATE when its username (ignoring case) or email equals
    an existing user's or that of an accepted sign-up with a lower seq. With
    two keys, acceptance is settled in rounds: a candidate that comes first on
    both of its keys among the undecided is accepted, and undecided candidates
    sharing a key with it are rejected; this repeats until none is undecided.
    """
    signups = commands.where(F.col("action") == "register").select(
        "seq", username_key("username").alias("username"), email_key("email").alias("email"),
    )
    signups = signups.withColumn("_name", F.lower("username"))
    missing = F.coalesce(F.col("username"), F.lit("")).eqNullSafe("") | F.coalesce(F.col("email"), F.lit("")).eqNullSafe("")
    taken_names = users.select(F.lower(trim_ws("username")).alias("_name")).distinct()
    taken_emails = users.select(email_key("email").alias("email")).distinct()
    valid = signups.where(~missing)
    fresh = valid.join(taken_names, "_name", "left_anti").join(taken_emails, "email", "left_anti")
    accepted = _accept_first_on_both_keys(fresh.select("seq", "_name", "email"))
    judged = signups.join(accepted.withColumn("_ok", F.lit(True)), ["seq", "_name", "email"], "left")
    reason = F.when(missing, "MISSING_FIELDS").when(F.col("_ok").isNull(), "DUPLICATE")
    ok = F.col("_ok").isNotNull()
    return judged.select(
        "seq",
        reason.alias("reason"),
        F.when(ok, F.col("username")).alias("username"),
        F.when(ok, F.col("email")).alias("email"),
        F.when(ok, F.lit("user")).alias("role"),
        F.when(ok, zero_money()).alias("wallet_balance"),
    )


def _accept_first_on_both_keys(candidates: DataFrame) -> DataFrame:
    """Serial acceptance of candidates (seq, _name, email) where both keys must stay unique."""
    spark = candidates.sparkSession
    state = candidates.withColumn("_state", F.lit("open"))

    def step(df: DataFrame) -> DataFrame:
        open_seq = F.when(F.col("_state") == "open", F.col("seq"))
        marked = with_group_stats(df, ["_name"], F.min(open_seq).alias("_first_name"))
        marked = with_group_stats(marked, ["email"], F.min(open_seq).alias("_first_email"))
        marked = marked.withColumn(
            "_state",
            F.when(
                (F.col("_state") == "open") & (F.col("seq") == F.col("_first_name")) & (F.col("seq") == F.col("_first_email")),
                "new",
            ).otherwise(F.col("_state")),
        ).drop("_first_name", "_first_email")
        is_new = (F.col("_state") == "new").cast("int")
        marked = with_group_stats(marked, ["_name"], F.max(is_new).alias("_name_won"))
        marked = with_group_stats(marked, ["email"], F.max(is_new).alias("_email_won"))
        won = (F.col("_name_won") == 1) | (F.col("_email_won") == 1)
        return marked.withColumn(
            "_state",
            F.when(F.col("_state") == "new", "accepted")
            .when((F.col("_state") == "open") & won, "rejected")
            .otherwise(F.col("_state")),
        ).drop("_name_won", "_email_won")

    settled = iterate_until_stable(spark, state, step, lambda df: df.where(F.col("_state") == "open").isEmpty())
    return settled.where(F.col("_state") == "accepted").select("seq", "_name", "email")


def patch_users(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Judge profile updates; accepted rows give the new username, email and avatar.

    Only the lowest seq per user is considered (others: DUPLICATE_COMMAND).
    New names and emails must not belong to another user of the snapshot, not
    even to one who gives them up in this batch, nor be taken by an accepted
    command with a lower seq.
    """
    ensure_checkpoint_dir(users.sparkSession)
    updates = commands.where(F.col("action") == "update").select("seq", "user_id", "username", "email", "avatar_url")
    updates = with_group_stats(updates, ["user_id"], F.min("seq").alias("_first"))
    updates = updates.withColumn("_dup", F.col("user_id").isNotNull() & (F.col("seq") != F.col("_first"))).drop("_first")
    current = users.select(
        F.col("id").alias("user_id"), F.col("username").alias("_old_name"), F.col("email").alias("_old_email"),
        F.col("avatar_url").alias("_old_avatar"), F.lit(True).alias("_known"),
    )
    joined = updates.join(current, "user_id", "left")
    new_name = username_key("username")
    new_email = email_key("email")
    joined = joined.withColumn("_name_key", F.lower(new_name)).withColumn("_email_key", new_email)
    owners_name = users.select(F.col("id").alias("_owner"), F.lower(trim_ws("username")).alias("_name_key"))
    owners_email = users.select(F.col("id").alias("_owner"), email_key("email").alias("_email_key"))
    clash_name = joined.join(owners_name, "_name_key").where(F.col("_owner") != F.col("user_id")).select("seq").distinct()
    clash_email = joined.join(owners_email, "_email_key").where(F.col("_owner") != F.col("user_id")).select("seq").distinct()
    clashes = clash_name.unionByName(clash_email).distinct().withColumn("_clash", F.lit(True))
    judged = joined.join(clashes, "seq", "left")
    supplied = _supplied
    reason = first_failure(
        (F.col("_dup"), "DUPLICATE_COMMAND"),
        (F.col("_known").isNull(), "UNKNOWN_USER"),
        (~supplied("username") & ~supplied("email") & ~supplied("avatar_url"), "NOTHING_TO_CHANGE"),
        (supplied("username") & ~username_in_range("username"), "BAD_USERNAME"),
        (supplied("email") & ~email_well_formed("email"), "BAD_EMAIL"),
        (F.col("_clash").isNotNull(), "DUPLICATE"),
    )
    judged = judged.withColumn("_fault", reason).checkpoint()
    # A name or email that a command leaves as it is competes with no other.
    own = F.concat(F.lit("kept by "), "seq")
    rivals = judged.where(F.col("_fault").isNull()).select(
        "seq", F.coalesce("_name_key", own).alias("_name"), F.coalesce("_email_key", own).alias("email")
    )
    accepted = _accept_first_on_both_keys(rivals).select("seq", F.lit(True).alias("_first_taken"))
    judged = judged.join(accepted, "seq", "left")
    judged = judged.withColumn("reason", F.coalesce("_fault", F.when(F.col("_first_taken").isNull(), "DUPLICATE")))
    ok = F.col("reason").isNull()
    return judged.select(
        "seq", "user_id", "reason",
        F.when(ok, F.coalesce(new_name, F.col("_old_name"))).alias("username"),
        F.when(ok, F.coalesce(new_email, F.col("_old_email"))).alias("email"),
        F.when(ok, F.coalesce(F.col("avatar_url"), F.col("_old_avatar"))).alias("avatar_url"),
    )


def apply_user_patches(users: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """The users table after accepted patches, with ``updated_at`` stamped on changed rows."""
    changes = outcomes.where(F.col("reason").isNull()).select(
        F.col("user_id").alias("id"), F.col("username").alias("_u"), F.col("email").alias("_e"),
        F.col("avatar_url").alias("_a"),
    )
    j = users.join(changes, "id", "left")
    hit = F.col("_u").isNotNull()
    return j.select(
        "id",
        F.when(hit, F.col("_u")).otherwise(F.col("username")).alias("username"),
        F.when(hit, F.col("_e")).otherwise(F.col("email")).alias("email"),
        "role", "wallet_balance",
        F.when(hit, F.col("_a")).otherwise(F.col("avatar_url")).alias("avatar_url"),
        F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def append_registrations(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The users table with accepted sign-ups appended under new ids above every issued id.

    New ids are ``highest id + seq``: unique, ordered by arrival, and computed
    without a global numbering pass.
    """
    base = users.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = outcomes.where(F.col("reason").isNull()).select(
        (F.lit(base) + F.col("seq")).alias("id"), "username", "email", "role", "wallet_balance",
        F.lit(None).cast("string").alias("avatar_url"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return users.unionByName(new)


ACCOUNT_FIELDS = ("username", "email", "avatar_url")


def run_account_commands(commands: DataFrame, users: DataFrame, id_base: int) -> DataFrame:
    """Run sign-ups and profile updates one at a time in seq order.

    Each sees the accounts that earlier accepted commands left, so a username
    or email is free once no other account holds it. ``commands`` may name an
    account by ``added_seq``, the seq of its sign-up. Field rules and reasons
    are those of ``register_users`` and ``patch_users``. A new account gets the
    id ``id_base`` + seq; ``id_base`` must be no less than any id in use or
    named by a command.

    Returns one row per command: ``seq``, ``id`` of the account, ``kind``,
    ``reason`` (null if accepted), ``at`` and the account's values after it.
    """
    adds = F.col("action") == "register"
    label = lambda id: F.concat(F.lit("user "), id)
    added_id = F.lit(id_base) + F.when(adds, F.col("seq")).otherwise(F.col("added_seq"))
    id = F.when(adds, added_id).otherwise(F.coalesce("user_id", added_id))
    name, email = username_key("username"), email_key("email")
    missing = (F.coalesce(name, F.lit("")) == "") | (F.coalesce(email, F.lit("")) == "")
    given = lambda column, value: F.when(adds | F.col(column).isNotNull(), F.struct(value.alias("value"))).alias(column)
    prepared = commands.select(
        "seq", id.alias("id"), F.coalesce(label(id), F.concat(F.lit("none "), "seq")).alias("target"),
        F.when(adds, "add").otherwise("change").alias("kind"),
        F.when(adds, F.when(missing, "MISSING_FIELDS")).otherwise(_change_failure()).alias("fault"),
        F.array(F.lower(name), email).alias("parts"), shop_time("ts").alias("at"),
        given("username", name), given("email", email), given("avatar_url", F.col("avatar_url")),
    ).checkpoint()
    stored = users.withColumn("target", label(F.col("id")))
    names = stored.select("target", F.array(F.lower(trim_ws("username")), email_key("email")).alias("parts"))
    judged = judge_in_order(prepared.select("seq", "kind", "target", "parts", "fault"), names, [(0,), (1,)], "UNKNOWN_USER", whole_name=False)
    return values_after(prepared.drop("parts", "fault").join(judged.hint("merge"), "seq"), stored.select("target", *ACCOUNT_FIELDS), ACCOUNT_FIELDS)


def accounts_after(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The users table after the accepted commands that ``run_account_commands`` judged."""
    return next_version(users, outcomes, ACCOUNT_FIELDS, {"role": F.lit("user"), "wallet_balance": zero_money()})


USER_DIRECTORY_SQL_TEMPLATE = "SELECT id, username, email, role, wallet_balance, {url} AS avatar_url_abs FROM users"


def user_directory_sql(base_url: str) -> str:
    return USER_DIRECTORY_SQL_TEMPLATE.format(url=S.asset_url("avatar_url", base_url))


def user_profiles_sql(base_url: str) -> str:
    return f"""
SELECT id, username, email, role, CAST(coalesce(wallet_balance, 0) AS DECIMAL(18,2)) AS wallet_balance,
       {S.asset_url('avatar_url', base_url)} AS avatar_url_abs
FROM users WHERE id IN (SELECT user_id FROM shopper_commands WHERE user_id IS NOT NULL)
"""


WALLET_BALANCES_SQL = """
SELECT id AS user_id, CAST(coalesce(wallet_balance, 0) AS DECIMAL(18,2)) AS wallet_balance
FROM users WHERE id IN (SELECT user_id FROM purchase_requests WHERE user_id IS NOT NULL)
"""

USERS_BY_EMAIL_SQL = """
SELECT c.seq, u.id AS user_id, u.username, u.role
FROM account_commands c JOIN users u ON lower(u.email) = lower(c.email)
WHERE c.email IS NOT NULL
"""

DUPLICATE_ACCOUNTS_SQL = f"""
WITH k AS (SELECT id AS user_id, lower({S.trim_ws('email')}) AS email_key FROM users)
SELECT user_id, email_key, CAST(count(*) OVER (PARTITION BY email_key) AS BIGINT) AS group_size,
       min(user_id) OVER (PARTITION BY email_key) AS first_id
FROM k QUALIFY count(*) OVER (PARTITION BY email_key) > 1
"""

USER_CONFLICTS_SQL = f"""
WITH c AS (SELECT seq, action, user_id, lower({S.trim_ws('username')}) AS n, lower({S.trim_ws('email')}) AS e
           FROM account_commands),
o AS (SELECT id, lower({S.trim_ws('username')}) AS n, lower({S.trim_ws('email')}) AS e FROM users)
SELECT DISTINCT c.seq, o.id AS other_user_id, 'username' AS field FROM c JOIN o ON c.n = o.n
WHERE NOT (c.action = 'update' AND c.user_id IS NOT NULL AND c.user_id = o.id)
UNION
SELECT DISTINCT c.seq, o.id, 'email' FROM c JOIN o ON c.e = o.e
WHERE NOT (c.action = 'update' AND c.user_id IS NOT NULL AND c.user_id = o.id)
"""


def search_users_sql(text: str) -> str:
    needle = python_trim(text).replace("\\", "\\\\").replace("'", "''")
    return f"""
SELECT id, username, email, role,
       CAST(row_number() OVER (ORDER BY lower(username), id) AS INTEGER) AS position
FROM users WHERE lower(username) LIKE lower('%{needle}%') ESCAPE '\\'
"""


NORMALIZE_KEYS_SQL = f"""
SELECT 'user' AS kind, id, {S.trim_ws('username')} AS name_key, lower({S.trim_ws('email')}) AS email_key FROM users
UNION ALL
SELECT 'coupon', id, nullif(upper({S.trim_ws('code')}), ''), CAST(NULL AS VARCHAR) FROM discount_codes
"""
