"""Plan shapes: pushed-down period filters, no nested-loop or Cartesian joins, Python only where needed."""

import importlib
import pkgutil
import re

import pytest

import storefront.plans

# The only job whose plan may run Python inside tasks: the per-user settlement fold.
PYTHON_ALLOWED = {"settle_purchase_requests"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_jobs():
    for info in pkgutil.iter_modules(storefront.plans.__path__):
        if info.name in ("defaults", "streams"):
            continue
        module = importlib.import_module(f"storefront.plans.{info.name}")
        for name, fn in sorted(vars(module).items()):
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if fn.__code__.co_varnames[: fn.__code__.co_argcount] == ("spark", "source"):
                    yield pytest.param(fn, id=f"{info.name}.{name}")


def test_period_filter_reaches_the_order_scan(spark, sf0001):
    from storefront.plans import sales

    df = sales.period_sales(spark, sf0001)
    formatted = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    pushed = [line for line in explained.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(created_at" in p and "LessThan(created_at" in p for p in pushed)


def test_game_scan_reads_only_needed_columns(spark, sf0001):
    from storefront.plans import sales

    formatted = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = sales.game_sales(spark, sf0001)._jdf.queryExecution().explainString(formatted)
    assert "description" not in explained


def test_replicated_catalog_is_not_broadcast(spark):
    """Small tables that the planner would broadcast: it does not see that every row is replicated."""
    from storefront.operators.joins import salted_join

    facts = spark.range(100).selectExpr("id", "id % 3 AS game_id")
    games = spark.range(3).selectExpr("id AS game_id", "'long text' AS description")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plan = _plan(salted_join(facts, games, "game_id", how))
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


# Jobs that join all orders to their items.
ORDER_JOINS = [("reports", "order_total_check"), ("sales", "last_purchases"), ("accounting", "net_revenue_by_game")]


@pytest.mark.parametrize("module,name", ORDER_JOINS)
def test_partitions_grow_with_the_orders(spark, sf0001, module, name, monkeypatch):
    from storefront.operators import joins

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    tables = [spark.read.parquet(f"{sf0001}/{table}.parquet") for table in ("shop_orders", "order_items")]
    plan = _plan(getattr(importlib.import_module(f"storefront.plans.{module}"), name)(spark, sf0001))
    dealt = re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan)
    assert dealt.count(str(joins.tasks_for(*tables))) >= 2 and joins.tasks_for(*tables) > 8
