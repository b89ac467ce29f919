"""Recommendation quality on held-out purchases, and the co-purchase ranking contract."""

import math
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from storefront.operators import affinity as A
from storefront.operators import joins
from storefront.sources.tables import load_shop


def test_recommendations_beat_popularity_on_held_out_games(spark, sf001):
    shop = load_shop(spark, sf001)
    catalog = shop.games.select(F.col("id").alias("game_id"))
    items = shop.order_items.join(catalog, "game_id", "left_semi")
    last = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("id")))
    marked = items.withColumn("_r", last)
    held = marked.where("_r = 1").select("user_id", F.col("game_id").alias("held"))
    train = marked.where("_r > 1").select("user_id", "game_id").distinct()
    recs = A.recommend_games(train, shop.games)
    ours = recs.join(held, "user_id").where(F.col("game_id") == F.col("held")).select("user_id").distinct().count()
    popularity = [r["game_id"] for r in train.groupBy("game_id").count().orderBy(F.desc("count"), "game_id").limit(400).collect()]
    owned = {}
    for r in train.collect():
        owned.setdefault(r["user_id"], set()).add(r["game_id"])
    base = 0
    for r in held.collect():
        mine = owned.get(r["user_id"], set())
        if not mine:
            continue
        top = [g for g in popularity if g not in mine][:10]
        base += r["held"] in top
    users_with_training = held.join(train.select("user_id").distinct(), "user_id").count()
    assert users_with_training > 0
    assert ours >= base, (ours, base)


def test_recommendations_are_unowned_distinct_and_sorted(spark, sf0001):
    shop = load_shop(spark, sf0001)
    owned = A.ownership(shop.order_items, shop.games)
    recs = A.recommend_games(shop.order_items, shop.games).collect()
    mine = {(r["user_id"], r["game_id"]) for r in owned.collect()}
    by_user = {}
    for r in recs:
        assert (r["user_id"], r["game_id"]) not in mine
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["game_id"] for r in rows}) == len(rows) <= 10
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))


def _model_evaluated_directly(pairs, tags, k=A.RECOMMENDATIONS):
    """Scores every catalog game for every customer, with no ranking cut short."""
    mine = {}
    for u, g in pairs:
        mine.setdefault(u, set()).add(g)
    owned = {u: {g for g in have if g in tags} for u, have in mine.items()}
    sales = Counter(g for have in owned.values() for g in have)
    counts = {u: Counter(t for g in have for t in tags[g]) for u, have in owned.items()}
    everywhere = sum(counts.values(), Counter())
    group = {u: min(c, key=lambda t: (-c[t] / math.sqrt(everywhere[t]), t), default=None) for u, c in counts.items()}
    in_group = {}
    for u, have in owned.items():
        in_group.setdefault(group[u], Counter()).update(have)
    out = []
    for u, have in owned.items():
        near = in_group[group[u]] if group[u] else Counter()
        score = {g: (near[g] / near.total() if near[g] else 0) + sales[g] / sales.total() for g in tags if g not in have}
        best = sorted(score, key=lambda g: (-score[g], -sales[g], g))[:k]
        out += [(u, r + 1, g, round(score[g], 9)) for r, g in enumerate(best)]
    return sorted(out)


def test_recommendations_equal_the_model_evaluated_directly(spark):
    # Made-up purchases: customer 1 owns 35 of 40 games, customer 2 all, customer 3 only a game that left
    # the catalog; games 38 to 40 have no tag, and repeated patterns of owners give equal scores.
    names = ["Action", "Puzzle", "Racing", "Horror"]
    tags = {g: [] if g > 37 else sorted({names[g % 4], names[g * 7 % 3]}) for g in range(1, 41)}
    pairs = {(1, g) for g in range(1, 36)} | {(2, g) for g in range(1, 41)} | {(3, 99), (4, 39)}
    for u in range(5, 61):
        for g in range(1, 38):
            if (u * 7 + g * 13) % 9 == 0 or (u % 6 == 0 and g % 5 == 0):
                pairs.add((u, g))
    items = spark.createDataFrame(sorted(pairs) + [(1, 1)], "user_id long, game_id long")
    games = spark.createDataFrame([(g, ", ".join(t)) for g, t in tags.items()], "id long, category_name string")
    got = sorted((r.user_id, r.rank, r.game_id, round(r.score, 9)) for r in A.recommend_games(items, games).collect())
    want = _model_evaluated_directly(pairs, tags)
    assert {u for u, *_ in want} == {u for u, _ in pairs} - {2}
    assert got == want


def test_shared_owners_with_many_blocks_equals_direct_count(spark):
    # Made-up ownership: customer 1 owns 25 games, so with 3 games per block it spans 9 blocks;
    # light customers stay in one block.
    pairs = {(1, g) for g in range(1, 26)} | {(u, g) for u in range(2, 30) for g in range(1, 26) if (u + g) % 4 == 0}
    owned = spark.createDataFrame(sorted(pairs), "user_id int, game_id int")
    got = {(r["game_id"], r["other_game_id"]): r["shared"] for r in A.shared_owners(owned, games_per_block=3).collect()}
    owners = {}
    for u, g in pairs:
        owners.setdefault(g, set()).add(u)
    want = {
        (a, b): len(owners[a] & owners[b]) for a in owners for b in owners if a != b and owners[a] & owners[b]
    }
    assert got == want


def test_partitions_grow_with_the_purchases(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    items = spark.range(230).selectExpr("id % 40 AS user_id", "id % 7 AS game_id")
    games = spark.range(9).selectExpr("id", "'Action' AS category_name")
    plan = A.recommend_games(items, games)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id[^)]*, 23\)", plan)
    assert len(re.findall(r"hashpartitioning\(tag[^)]*, 23\)", plan)) >= 2


def test_also_bought_counts_pairs_where_libraries_meet(spark, monkeypatch):
    # Made-up purchases: customer 1 owns the whole catalog, some rows are repeated, and game 99 left the catalog.
    monkeypatch.setattr(A, "PAIRS_PER_TASK", 40)
    pairs = {(1, g) for g in range(1, 31)} | {(u, g) for u in range(2, 40) for g in range(1, 31) if (u * g) % 7 == 3}
    items = spark.createDataFrame(sorted(pairs) + [(1, 5), (2, 99), (None, 1), (None, 2)], "user_id long, game_id long")
    games = spark.range(1, 32).select("id")
    top = A.also_bought(items, games)
    plan = [line for line in top._jdf.queryExecution().executedPlan().toString().splitlines() if "Project" not in line]
    counting = next(i for i, line in enumerate(plan) if "partial_count" in line)
    assert "count(1)" in plan[counting - 1] and "Exchange" not in plan[counting - 1]
    assert A.catalog_blocks(A.ownership(items, games)) > 3
    owners = {}
    for u, g in pairs:
        owners.setdefault(g, set()).add(u)
    want = []
    for a in owners:
        near = sorted((-len(owners[a] & owners[b]), b) for b in owners if b != a and owners[a] & owners[b])
        want += [(a, rank + 1, b, -n) for rank, (n, b) in enumerate(near[:10])]
    assert sorted(tuple(r) for r in top.collect()) == sorted(want)
