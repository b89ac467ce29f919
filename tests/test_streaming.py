"""Streaming jobs over inputs split into several files: many micro-batches, a stop and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from storefront.operators import carts as C
from storefront.operators import purchases as P
from storefront.operators import wallet as W
from storefront.sources import versions
from storefront.sources.tables import load_log, load_shop
from storefront.streaming import carts, settlement, topups
from storefront.streaming.common import new_state_root, read_stream, run_until_caught_up
from tests.oracle import rows_of_spark


def _split(df, folder, pieces, key="seq"):
    """Write ``df`` as ``pieces`` files by ranges of ``key`` (one micro-batch per file)."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part{i}")
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto, live):
    """Make the first ``upto`` files visible in the folder the stream reads."""
    os.makedirs(live, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(live, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_settlement_stream_survives_a_restart(spark, sf0001, scratch):
    shop = load_shop(spark, sf0001)
    requests = load_log(spark, sf0001, "purchase_requests")
    paths = _split(requests, os.path.join(scratch, "split"), 4)
    live = os.path.join(scratch, "live")
    root = new_state_root(spark, "test-settlement")
    _stage(paths, 2, live)
    stream = read_stream(spark, live, "purchase_requests", max_files_per_trigger=1)
    run_until_caught_up(settlement.start_settlement_stream(spark, stream, shop, root))
    _stage(paths, 4, live)
    stream = read_stream(spark, live, "purchase_requests", max_files_per_trigger=1)
    run_until_caught_up(settlement.start_settlement_stream(spark, stream, shop, root))
    assert len(versions.committed_folders(spark, f"{root}/tables")) == 4
    got = rows_of_spark(settlement.settlement_outcomes(spark, root))
    want = rows_of_spark(P.settle_purchase_requests(requests, shop).select("seq", "reason", "total_paid", "balance_after"))
    assert got == want


def test_topup_stream_counts_redelivered_messages_once(spark, sf0001, scratch):
    shop = load_shop(spark, sf0001)
    commands = load_log(spark, sf0001, "shopper_commands")
    # Redelivered copies are made up for the test: every third command is sent twice in the same
    # slice, and every fifth once more in a later file.
    doubled = commands.unionByName(commands.where(F.col("seq") % 3 == 0))
    paths = _split(doubled, os.path.join(scratch, "split"), 3)
    redelivered = os.path.join(scratch, "again")
    commands.where(F.col("seq") % 5 == 0).coalesce(1).write.parquet(redelivered)
    paths.append(redelivered)
    live = os.path.join(scratch, "live")
    _stage(paths, 4, live)
    root = new_state_root(spark, "test-topups")
    stream = read_stream(spark, live, "shopper_commands", max_files_per_trigger=1)
    run_until_caught_up(topups.start_topup_stream(spark, stream, shop.users, shop.wallet_ledger, root))
    got = rows_of_spark(topups.topup_results(spark, shop.users, root))
    want = rows_of_spark(W.apply_wallet_topups(shop.users, commands).select(
        "seq", "user_id", "reason", "amount", "balance_after", "note"))
    assert got == want
    ledger = topups.appended_ledger(spark, root)
    assert ledger.count() == ledger.select("id").distinct().count() == len([r for r in want if r[2] is None])


def test_cart_stream_equals_replay(spark, sf0001, scratch):
    shop = load_shop(spark, sf0001)
    commands = load_log(spark, sf0001, "shopper_commands")
    paths = _split(commands, os.path.join(scratch, "split"), 3)
    live = os.path.join(scratch, "live")
    _stage(paths, 3, live)
    root = new_state_root(spark, "test-carts")
    stream = read_stream(spark, live, "shopper_commands", max_files_per_trigger=1)
    run_until_caught_up(carts.start_cart_stream(spark, stream, shop, root))
    got = rows_of_spark(carts.current_carts(spark, shop, root).select("user_id", "game_id", "qty"))
    want = rows_of_spark(C.replay_cart_commands(commands, shop.cart_items, shop.users, shop.games, shop.order_items)
                         .select("user_id", "game_id", "qty"))
    assert got == want


def test_publish_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "versions")
    df = spark.range(3)
    first = versions.publish(spark, {"t": df}, root, 7)
    again = versions.publish(spark, {"t": spark.range(10)}, root, 7)
    assert first == again
    assert spark.read.parquet(f"{first}/t.parquet").count() == 3
    assert versions.latest_version(spark, root) == 7


def test_streams_keep_state_in_rocksdb_unless_the_session_names_a_provider(spark):
    from storefront.streaming.common import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER, ensure_disk_backed_state

    named = spark.conf.get(STATE_STORE_PROVIDER, None)
    try:
        spark.conf.unset(STATE_STORE_PROVIDER)
        ensure_disk_backed_state(spark)
        assert spark.conf.get(STATE_STORE_PROVIDER, None) == ROCKSDB_PROVIDER
        chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(STATE_STORE_PROVIDER, chosen)
        ensure_disk_backed_state(spark)
        assert spark.conf.get(STATE_STORE_PROVIDER, None) == chosen
    finally:
        if named is None:
            spark.conf.unset(STATE_STORE_PROVIDER)
        else:
            spark.conf.set(STATE_STORE_PROVIDER, named)
