"""Co-purchase affinity: games owned together, and recommendations learned from it.

``shared(a, b)`` -- the number of customers owning both games -- is the
product of the ownership matrix with itself. The catalog is cut into blocks,
and every pair of blocks is counted in one task. A customer's games travel as
lists, once for each other block they own games in, and are only paired where
they are counted: the pairs themselves, whose number grows with the square of
a library, are never shuffled. The number of blocks follows the number of
pairs, so that a task's counts fit in memory. Each task keeps its best k
partners of a game, and the final ranking sees only those, so the hit game's
long partner list never sorts in one task.

Recommendations don't need these pairs: they rank games within groups of
customers who favour the same category.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.categories import split_categories
from storefront.functions.ranking import positions
from storefront.operators.joins import tasks_for, with_group_stats
from storefront.session import ensure_checkpoint_dir

# Pairs of games that one task counts, on average: at worst, each is a row of its own in memory.
PAIRS_PER_TASK = 3_000_000
ALSO_BOUGHT = 10
RECOMMENDATIONS = 10
# Most customers ask for the first places of a ranking, so each of these is looked up in several tasks.
FIRST_PLACES = 100
PLACE_SALTS = 16


def ownership(order_items: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (user_id, game_id) pairs of catalog games."""
    catalog = games.select(F.col("id").alias("game_id"))
    sold = order_items.select("user_id", "game_id").join(catalog, "game_id", "left_semi")
    return sold.repartition(tasks_for(order_items), "user_id").distinct()


def catalog_blocks(owned: DataFrame) -> int:
    """How many blocks the catalog needs for a pair of blocks to hold about ``PAIRS_PER_TASK`` pairs."""
    size = F.col("count").cast("double")
    pairs = owned.groupBy("user_id").count().agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    return ceil(sqrt(2 * pairs / PAIRS_PER_TASK)) or 1


def _counted_in_blocks(owned: DataFrame, blocks: int) -> DataFrame:
    """(_task, game_id, other_game_id, shared) for every ordered pair of different games owned together.

    Co-ownership is symmetric, so each pair is counted once, in the task of
    its two blocks, and then yields both directions. All rows of a pair are in
    the partition of its ``_task``.
    """
    block = F.pmod(F.xxhash64("game_id"), F.lit(blocks)).cast("int")
    shelves = owned.select("user_id", "game_id", block.alias("block")).dropna().groupBy("user_id", "block")
    shelves = shelves.agg(F.collect_list("game_id").alias("games"))
    libraries = shelves.groupBy("user_id").agg(F.collect_list(F.struct("block", "games")).alias("_library"))
    shelf = libraries.select("_library", F.explode("_library").alias("_a"))
    others = F.filter("_library", lambda other: other["block"] >= F.col("_a.block"))
    met = shelf.select("_a", F.explode(others).alias("_b"))
    low, high = F.col("_a.block"), F.col("_b.block")
    met = met.where((low < high) | (F.size("_a.games") > 1)).select(
        (high * (high + 1) / 2 + low).cast("int").alias("_task"), (low == high).alias("_same"),
        F.col("_a.games").alias("_games"), F.col("_b.games").alias("_others"),
    )
    met = met.repartitionById(blocks * (blocks + 1) // 2, "_task")
    pairs = met.select("_task", "_same", "_others", F.explode("_games").alias("a"))
    pairs = pairs.select("_task", "_same", "a", F.explode("_others").alias("b")).where(~F.col("_same") | (F.col("a") < F.col("b")))
    half = pairs.groupBy("_task", "a", "b").agg(F.count(F.lit(1)).alias("shared"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return half.select("_task", both.alias("_p"), "shared").select(
        "_task", F.col("_p.a").alias("game_id"), F.col("_p.b").alias("other_game_id"), "shared"
    )


def shared_owners(owned: DataFrame, games_per_block: int | None = None) -> DataFrame:
    """(game_id, other_game_id, shared) for every ordered pair of different games owned together.

    ``owned`` holds distinct (user_id, game_id) pairs. By default the size of
    a block of the catalog follows from the number of pairs.
    """
    if games_per_block is None:
        blocks = catalog_blocks(owned)
    else:
        blocks = ceil(owned.select("game_id").distinct().count() / games_per_block) or 1
    return _counted_in_blocks(owned, blocks).drop("_task")


def also_bought(order_items: DataFrame, games: DataFrame, k: int = ALSO_BOUGHT) -> DataFrame:
    """For each game, the ``k`` games most often owned by the same customers.

    The best ``k`` of each task that counted the game's pairs come first, then the best ``k`` of those.
    """
    owned = ownership(order_items, games)
    counted = _counted_in_blocks(owned, catalog_blocks(owned))
    best_first = [F.desc("shared"), F.asc("other_game_id")]
    in_task = F.row_number().over(Window.partitionBy("game_id", "_task").orderBy(*best_first))
    near = counted.withColumn("_r", in_task).where(F.col("_r") <= k).select("game_id", "other_game_id", "shared")
    rank = F.row_number().over(Window.partitionBy("game_id").orderBy(*best_first))
    ranked = near.repartition(tasks_for(order_items), "game_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("game_id", "rank", "other_game_id", "shared")


def favourite_tags(owned: DataFrame, games: DataFrame) -> DataFrame:
    """(user_id, tag): the category that stands out most among each customer's games.

    A customer's games with a tag are weighed against the root of all
    purchases with it, so that a tag most of the catalog carries does not win
    everywhere. Equal weights go to the first tag in text order.
    """
    tags = games.select(F.col("id").alias("game_id"), F.explode(F.array_distinct(split_categories("category_name"))).alias("tag"))
    tagged = owned.join(tags, "game_id").select("user_id", "tag").repartition(tasks_for(owned), "user_id")
    per_user = tagged.groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("_n"))
    everywhere = per_user.groupBy("tag").agg(F.sum("_n").alias("_all"))
    weight = F.col("_n") / F.sqrt("_all")
    return per_user.join(everywhere, "tag").groupBy("user_id").agg(F.min_by("tag", F.struct(-weight, "tag")).alias("tag"))


def _group_and_shop() -> Column:
    """One row for the customer's group and one for that of all customers, whose tag is empty."""
    return F.explode(F.array_distinct(F.array(F.lit(""), F.coalesce("tag", F.lit(""))))).alias("tag")


def _scores(owned: DataFrame, group: DataFrame, games: DataFrame) -> DataFrame:
    """(tag, game_id, _pop, score): what each game scores in each group that bought it, and every catalog game in the shop."""
    sold = owned.join(group, "user_id", "left").select("game_id", _group_and_shop())
    sold = sold.groupBy("tag", "game_id").agg(F.count(F.lit(1)).alias("_n"))
    share = with_group_stats(sold, ["tag"], F.sum("_n").alias("_all")).withColumn("_share", F.col("_n") / F.col("_all"))
    shop = share.where(F.col("tag") == "").select("game_id", F.col("_n").alias("_pop"), F.col("_share").alias("score"))
    catalog = games.select(F.lit("").alias("tag"), F.col("id").alias("game_id")).join(shop, "game_id", "left")
    groups = share.where(F.col("tag") != "").select("tag", "game_id", "_share").join(shop, "game_id")
    return catalog.fillna(0, ["_pop", "score"]).unionByName(
        groups.select("tag", "game_id", "_pop", (F.col("_share") + F.col("score")).alias("score"))
    )


def recommend_games(order_items: DataFrame, games: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """``k`` catalog games that each buying customer does not own, or all of them if there are fewer.

    Customers with the same favourite tag form a group. A game's score for a
    customer is its share of the group's purchases plus its share of all
    purchases, so every catalog game has one. Ties go to the game that sold
    more, then to the lower id.

    The work is linear in purchases: a customer with n games finds the best k
    others among the first n + k places of the group's ranking and the first
    n + k of the whole shop's. A game further down in both has at least k
    better ones before it that the customer lacks. The number of partitions
    grows with the purchases, so that a task's memory does not.
    """
    tasks = tasks_for(order_items)
    ensure_checkpoint_dir(order_items.sparkSession)
    owned = ownership(order_items, games).checkpoint()
    group = favourite_tags(owned, games).checkpoint()
    ranking = positions(
        _scores(owned, group, games), ["tag", "game_id"], [("score", False), ("_pop", False), ("game_id", True)],
        "_place", group=["tag"],
    )
    library = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("_owned"))
    buyers = order_items.select("user_id").distinct().join(library, "user_id", "left").join(group, "user_id", "left")
    places = F.explode(F.sequence(F.lit(1), (F.coalesce("_owned", F.lit(0)) + k).cast("int"))).alias("_place")
    salts = F.when(F.col("_place") <= FIRST_PLACES, PLACE_SALTS).otherwise(1)
    asked = buyers.select("user_id", "tag", places).select("user_id", "_place", _group_and_shop())
    asked = asked.withColumn("_salt", F.pmod(F.xxhash64("user_id"), salts).cast("int"))
    ranking = ranking.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    at = ["tag", "_place", "_salt"]
    found = asked.repartition(tasks, *at).join(ranking.repartition(tasks, *at).hint("merge"), at)
    none = F.lit(None)
    mine = owned.select("user_id", "game_id", none.cast("bigint").alias("_pop"), none.cast("double").alias("score"))
    # One shuffle by customer serves the grouping and the window. A customer has at most a few rows for each game.
    new = (
        found.select("user_id", "game_id", "_pop", "score").unionByName(mine).repartition(tasks, "user_id")
        .groupBy("user_id", "game_id")
        .agg(F.max("_pop").alias("_pop"), F.max("score").alias("score"), F.count_if(F.col("score").isNull()).alias("_mine"))
        .where(F.col("_mine") == 0)
    )
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("_pop"), F.asc("game_id"))
    return new.select("user_id", F.row_number().over(best_first).alias("rank"), "game_id", "score").where(F.col("rank") <= k)


ALSO_BOUGHT_SQL = """
WITH o AS (SELECT DISTINCT user_id, game_id FROM order_items WHERE game_id IN (SELECT id FROM games)),
p AS (SELECT a.game_id, b.game_id AS other_game_id, count(*) AS shared
      FROM o a JOIN o b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY shared DESC, other_game_id) AS rank FROM p)
SELECT game_id, CAST(rank AS INTEGER) AS rank, other_game_id, CAST(shared AS BIGINT) AS shared FROM r WHERE rank <= 10
"""
