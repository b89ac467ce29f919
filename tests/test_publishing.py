"""Jobs that publish new table versions, on the tiny shop, and checks of files on load."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import purchases as P
from storefront.operators.reports import version_changes
from storefront.plans.purchases import settle_in_batches
from storefront.plans.reports import publish_clean_snapshot
from storefront.sources import versions
from storefront.sources.tables import read_checked_table
from tests.oracle import rows_of_spark
from tests.shop_builders import D, T, frame, purchase_requests, tiny_shop


def test_batches_and_reruns_settle_to_the_same_tables(spark, tmp_path):
    shop = tiny_shop(spark)
    requests = purchase_requests(spark, [(1, 1, ["3"], "half"), (2, 4, ["3"], "HALF"), (3, 2, ["4"], "TEN"), (4, 4, ["1", "4"], None)])
    found = []
    for batches in (1, 3):
        root = str(tmp_path / f"in-{batches}")
        settled = settle_in_batches(spark, requests, shop, root, batches)
        found.append(rows_of_spark(version_changes(shop, settled)))
        again = settle_in_batches(spark, requests, shop, root, batches)
        assert len(versions.committed_folders(spark, root)) == batches
        assert rows_of_spark(version_changes(settled, again.replace())) == rows_of_spark(version_changes(settled, settled))
    assert found[0] == found[1]
    changes = {row["table_name"]: row for row in version_changes(shop, settled).collect()}
    assert [changes["order_items"][c] for c in ("added", "changed", "removed")] == [4, 0, 0]
    assert [changes["discount_codes"][c] for c in ("added", "changed", "removed")] == [0, 1, 1]
    assert changes["cart_items"]["removed"] == 2 and changes["games"]["total"] == Decimal("54.99")
    assert sorted(row["id"] for row in settled.order_items.collect()) == list(range(1, 9))


def test_later_batches_write_only_what_they_change(spark, tmp_path):
    shop, root = tiny_shop(spark), str(tmp_path / "batches")
    requests = purchase_requests(spark, [(1, 1, ["3"], None), (2, 4, ["3"], None), (3, 2, ["4"], None), (4, 4, ["1", "4"], None)])
    settled = settle_in_batches(spark, requests, shop, root, 2)
    last = Path(versions.committed_attempt(spark, root, 1))
    accepted_last = spark.read.parquet(f"{last}/outcomes.parquet").where("reason IS NULL").count()
    assert accepted_last > 0 and not (last / "games.parquet").exists()
    for table in ("shop_orders", "wallet_ledger"):
        assert spark.read.parquet(f"{last}/{table}.parquet").count() == accepted_last
        assert len(versions.table_folders(spark, root, 1, table)) == 2
    assert settled.games.count() == shop.games.count()
    assert settled.shop_orders.select("id").distinct().count() == settled.shop_orders.dropDuplicates().count() > shop.shop_orders.distinct().count()


def test_versions_are_compared_without_sorting_and_nulls_count_as_values(spark):
    shop = tiny_shop(spark)
    named = shop.users.withColumn("username", F.lit("same")).withColumn("email", F.lit(None).cast("string"))
    swapped = named.withColumn("email", F.lit("same")).withColumn("username", F.lit(None).cast("string"))
    changes = version_changes(shop.replace(users=named), shop.replace(users=swapped.unionByName(swapped)))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
    found = {row["table_name"]: row for row in changes.collect()}
    users = found["users"]
    assert (users["added"], users["changed"], users["removed"]) == (0, shop.users.count(), 0)
    assert users["total"] == shop.users.agg(F.sum("wallet_balance")).first()[0]
    assert all(row["changed"] == 0 for name, row in found.items() if name != "users")


def test_owned_games_are_found_without_sorting_the_items(spark):
    shop = tiny_shop(spark)
    item = shop.order_items.first()
    requests = purchase_requests(spark, [(1, item["user_id"], [str(item["game_id"])], None), (2, None, [str(item["game_id"])], None)])
    found = P.already_owned(requests, shop.order_items.unionByName(shop.order_items))
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in found.collect()] == [(1, item["game_id"])]


def test_the_coupon_with_the_lowest_id_counts(spark):
    shop = tiny_shop(spark)
    stamp = T("2023-01-01")
    twin = frame(spark, schemas.DISCOUNT_CODES, [dict(
        id=9, code=" ten", type="percent", value=D(90), total_quota=5, used_count=0, is_active=True, created_at=stamp, updated_at=stamp)])
    shop = shop.replace(discount_codes=twin.unionByName(shop.discount_codes))
    found = P.price_purchase_requests(purchase_requests(spark, [(1, 1, ["3"], "TEN")]), shop).collect()
    assert [row["coupon_id"] for row in found] == [2]


def test_files_without_the_declared_columns_are_errors_and_bad_rows_are_set_aside(spark, tmp_path):
    shop, source = tiny_shop(spark), str(tmp_path / "shop")
    for name in schemas.STATE_TABLES:
        shop.table(name).write.parquet(f"{source}/{name}.parquet")
    folder = publish_clean_snapshot(spark, source, str(tmp_path / "clean"), 0)
    # The tiny shop's users have all required values; its order without a coupon is a good row, too.
    assert spark.read.parquet(f"{folder}/users.parquet").count() == 4
    assert spark.read.parquet(f"{folder}/shop_orders_rejected.parquet").count() == 0
    for number, table in enumerate((shop.users.drop("email"), shop.users.withColumn("id", shop.users.id.cast("int")))):
        table.write.parquet(f"{tmp_path}/{number}/users.parquet")
        with pytest.raises(ValueError, match="declared"):
            read_checked_table(spark, f"{tmp_path}/{number}", "users")


def accepted(outcomes):
    return outcomes.where("reason IS NULL").count()
