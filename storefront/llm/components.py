"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node of ``edges`` (``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour (large-star and small-star), until all edges lead
    straight to a root. Only minima are gathered per node, never its list of
    neighbours, so a node with very many links is no burden. Each round's edges
    are written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.select(larger, smaller).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        hung = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = hung.groupBy("a").agg(F.min("b").alias("root"))
        links = hung.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = links.filter("a > b").distinct().checkpoint()
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
