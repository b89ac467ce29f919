"""Ordered runs of catalog, account and coupon commands against running them one at a time."""

import os
import random

import pytest

from storefront import schemas
from storefront.functions.categories import split_categories
from storefront.operators import customers as U
from storefront.operators import in_order
from storefront.operators.in_order import highest_id, linked_groups
from storefront.operators.iterate import iterate_until_stable
from storefront.plans import maintenance as P
from storefront.sources.tables import load_shop
from tests import models_in_order as M
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


def _rows(df):
    return [row.asDict() for row in df.collect()]


def test_catalog(spark, source):
    commands = P.logged(spark, source, ("admin_commands", "catalog_followups"), P.GAME_ACTIONS)
    want = M.run_catalog(_rows(commands), _rows(load_shop(spark, source).games))
    found = P.apply_catalog_commands(spark, source).withColumn("tags", split_categories("category_name"))
    got = {r.seq: (None, r.title, r.price, frozenset(r.tags), r.images, r.description) if r.reason is None and r.title is not None
           else (r.reason,) for r in found.collect()}
    assert got == want
    assert {reason for reason, *_ in want.values()} >= {None, "DUPLICATE", "UNKNOWN_GAME"}


def test_accounts(spark, source):
    commands = P.logged(spark, source, ("account_commands", "account_followups"), P.ACCOUNT_ACTIONS)
    want = M.run_accounts(_rows(commands), _rows(load_shop(spark, source).users))
    got = {r.seq: (r.reason, r.username, r.email, r.avatar_url) for r in P.apply_account_commands(spark, source).collect()}
    assert got == want


def test_coupons(spark, source):
    commands = P.logged(spark, source, ("admin_commands",), P.COUPON_ACTIONS)
    want = M.run_coupons(_rows(commands), _rows(load_shop(spark, source).discount_codes))
    got = {r.seq: tuple(r)[2:] for r in P.apply_coupon_commands(spark, source).collect()}
    assert got == want


def test_names_passed_on_through_long_chains(spark):
    """Made-up accounts that take over each other's names and emails again and again."""
    rnd = random.Random(4)
    users = [(i, f"name{i}", f"mail{i}@x.org", "user", None, None, None) for i in range(1, 31)]
    rows = []
    for seq in range(1, 1200):
        target = rnd.choice([(rnd.randint(1, 33), None), (None, rnd.randint(1, 1200))])
        name = rnd.choice([None, f" NAME{rnd.randint(1, 60)}", f"name{rnd.randint(1, 60)}"])
        email = rnd.choice([None, f"Mail{rnd.randint(1, 60)}@x.org ", "bad mail"])
        action = "register" if rnd.random() < 0.2 else "update"
        rows.append((seq, None, action, *((None, None) if action == "register" else target), name, email, None))
    users = spark.createDataFrame(users, schemas.USERS)
    commands = spark.createDataFrame(rows, schemas.ACCOUNT_FOLLOWUPS)
    outcomes = U.run_account_commands(commands, users, highest_id((users, "id"), (commands, "user_id"))).checkpoint()
    want = M.run_accounts(_rows(commands), _rows(users))
    assert {r.seq: (r.reason, r.username, r.email, r.avatar_url) for r in outcomes.collect()} == want
    after = _rows(U.accounts_after(users, outcomes))
    names, emails = [u["username"].strip().lower() for u in after], [u["email"] for u in after]
    assert len(set(names)) == len(names) == len(set(emails)) == 30 + sum(
        reason is None and rows[seq - 1][2] == "register" for seq, (reason, *_) in want.items()
    )


def test_groups(spark):
    chain = [(i, i) for i in range(500)] + [(i, i + 1) for i in range(499)] + [(1000, 2000), (1001, 2000), (1002, 2002)]
    groups = {r.entity: r.group for r in linked_groups(spark.createDataFrame(chain, "entity long, name long")).collect()}
    assert groups == {i: 0 for i in range(500)} | {1000: 1000, 1001: 1000, 1002: 1002}


def test_rounds_send_nothing_through_the_driver(spark, monkeypatch):
    """Groups are found in many rounds, whose broadcasts would pile up in the driver."""
    from storefront.operators import in_order

    plans = []

    def one_round(spark, start, step, done):
        plans.append(step(start)._jdf.queryExecution().executedPlan().toString())
        return start

    monkeypatch.setattr(in_order, "iterate_until_stable", one_round)
    linked_groups(spark.range(100).selectExpr("id AS entity", "id % 7 AS name"))
    assert "SortMergeJoin" in plans[0] and "BroadcastExchange" not in plans[0]


def test_chains_within_a_task_are_grouped_before_the_first_round(spark, monkeypatch):
    rounds = []

    def counted(spark, state, step, done):
        return iterate_until_stable(spark, state, lambda df: rounds.append(1) or step(df), done)

    monkeypatch.setattr(in_order, "iterate_until_stable", counted)
    chain = spark.range(1, 301).selectExpr("id AS entity", "explode(array(id, id + 1)) AS name")
    assert {row.group for row in linked_groups(chain).collect()} == {1}
    assert len(rounds) == 1
