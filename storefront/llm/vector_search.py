"""Nearest vectors by inner product, through a small-world graph for each shard.

Vectors are dealt to shards of bounded size. Each shard is indexed by a
hierarchical navigable small-world graph: layers of ever fewer vectors, in
which every vector is linked to a few near ones in different directions. An
index is one row for each shard and holds the graph as flat neighbour arrays. A
query walks from the top layer down to its neighbourhood in every shard, and the
shards' results are merged.

Inner product turns into plain nearness by one more dimension that gives all
indexed vectors the same length and is 0 in queries. Equal vectors are indexed
once, with the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.texts import read_table
from storefront.session import ensure_checkpoint_dir

#: Vectors in a shard at most (about), and shards at least.
SHARD_ROWS = 50_000
SHARDS = 6
#: Links that a vector picks in a layer, and candidates held while searching and building.
LINKS = 24
#: Further places for links from vectors that come later. Once they are taken, the best LINKS are picked anew.
SPARE = 16
WIDTH = LINKS + SPARE
BEAM = 128
BUILD_BEAM = 64
#: Vectors inserted or searched together.
TOGETHER = 256
QUERY_EVERY = 20
NEAREST = 20


class SmallWorld:
    """The graph of one shard: ``layers`` has (members' rows, their neighbours' rows or -1), top layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        graph, n = cls(vectors, []), len(vectors)
        order = np.random.default_rng(0).permutation(n)
        sizes = [n]
        while sizes[-1] > TOGETHER:
            sizes.append(sizes[-1] // LINKS)
        for size in reversed(sizes):
            # The members of the layer above come first, so a walk can always start from them.
            links = np.full((n, WIDTH), -1, np.int32)
            graph.layers.append((order[:size], links))
            done = min(size, TOGETHER)
            graph.insert(links, order[:done], np.tile(order[:done], (done, 1)))
            while done < size:
                new = order[done : done + min(TOGETHER, done)][: size - done]
                near, _ = graph.search(vectors[new], BUILD_BEAM)
                graph.insert(links, new, np.concatenate([near, np.tile(new, (len(new), 1))], axis=1))
                done += len(new)
        return graph

    def spread(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """For each row, up to LINKS of its candidates, each nearer to it than to those chosen before."""
        near = np.where(near == rows[:, None], -1, near)
        score = np.where(near >= 0, (self.vectors[near] @ self.vectors[rows][:, :, None])[:, :, 0], -np.inf)
        best = np.argsort(-score, axis=1, kind="stable")[:, : 3 * LINKS]
        near, score = np.take_along_axis(near, best, 1), np.take_along_axis(score, best, 1)
        members = self.vectors[near]
        mutual = members @ members.transpose(0, 2, 1)
        again = np.take_along_axis(near, np.maximum(np.arange(near.shape[1]) - 1, 0)[None].repeat(len(near), 0), 1) == near
        again[:, 0] = False
        chosen = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (chosen & (mutual[:, k] > score[:, k, None])).any(axis=1)
            chosen[:, k] = ~hidden & (near[:, k] >= 0) & ~again[:, k] & (chosen.sum(axis=1) < LINKS)
        # Places left over go to the nearest of the others.
        rank = np.argsort(np.where(chosen, 0, np.where((near >= 0) & ~again, 1, 2)), axis=1, kind="stable")[:, :LINKS]
        valid = np.take_along_axis((near >= 0) & ~again, rank, 1)
        found = np.where(valid, np.take_along_axis(near, rank, 1), -1)
        return np.pad(found, ((0, 0), (0, LINKS - found.shape[1])), constant_values=-1)

    def insert(self, links: np.ndarray, rows: np.ndarray, near: np.ndarray) -> None:
        """Link ``rows`` to the best of ``near`` and back."""
        links[rows, :LINKS] = self.spread(rows, near)
        start, end = np.repeat(rows, LINKS), links[rows, :LINKS].ravel()
        start, end = start[end >= 0], end[end >= 0]
        new = ~(links[end] == start[:, None]).any(axis=1)
        start, end = start[new], end[new]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[start], self.vectors[end]), end))
        start, end = start[order], end[order]
        targets, first, count = np.unique(end, return_index=True, return_counts=True)
        which = np.repeat(np.arange(len(targets)), count)
        place = np.arange(len(end)) - first[which]
        used = (links[targets] >= 0).sum(axis=1)
        fits = used + count <= WIDTH
        direct = fits[which]
        links[end[direct], (used[which] + place)[direct]] = start[direct]
        back = np.full((len(targets), 2 * LINKS), -1, np.int64)
        few = place < 2 * LINKS
        back[which[few], place[few]] = start[few]
        full, back = targets[~fits], back[~fits]
        for at in range(0, len(full), TOGETHER):
            some = full[at : at + TOGETHER]
            picked = self.spread(some, np.concatenate([links[some], back[at : at + TOGETHER]], axis=1))
            links[some] = np.pad(picked, ((0, 0), (0, SPARE)), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the nearest members found for each query, nearest first (-1: none)."""
        top = self.layers[0][0][:TOGETHER]
        near = np.tile(top, (len(queries), 1))
        score = queries @ self.vectors[top].T
        for depth, (_, links) in enumerate(self.layers):
            width = beam if depth == len(self.layers) - 1 else LINKS
            best = np.argsort(-score, axis=1)[:, :width]
            near, score = np.take_along_axis(near, best, 1), np.take_along_axis(score, best, 1)
            seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
            line = np.arange(len(queries))[:, None]
            seen[line, near] = True
            seen[:, -1] = True
            open_ = near >= 0
            while open_.any():
                # The nearest members not yet visited, a few for each query at once.
                turn = np.argsort(~open_, axis=1, kind="stable")[:, :4]
                step = np.where(np.take_along_axis(open_, turn, 1), np.take_along_axis(near, turn, 1), -1)
                np.put_along_axis(open_, turn, False, 1)
                new = np.where(step[:, :, None] >= 0, links[step], -1).reshape(len(queries), -1)
                new = np.sort(new, axis=1)
                new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
                new = np.where(seen[line, new], -1, new)
                seen[line, new] = True
                gain = np.full(new.shape, -np.inf, score.dtype)
                query, place = np.nonzero(new >= 0)
                gain[query, place] = np.einsum("nd,nd->n", queries[query], self.vectors[new[query, place]])
                near, score = np.concatenate([near, new], 1), np.concatenate([score, gain], 1)
                open_ = np.concatenate([open_, new >= 0], 1)
                best = np.argsort(-score, axis=1, kind="stable")[:, :width]
                near, score, open_ = (np.take_along_axis(x, best, 1) for x in (near, score, open_))
        return near, score


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared.

    Null ids, and vectors that are null, empty, zero or hold a null or
    non-finite component take no part. Rows equal in both count once.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")).filter(fit).distinct()


def build_index(vectors: DataFrame, most_ids: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard with its vectors, ids and graph, for ``vectors`` from ``usable_vectors``.

    Only vectors of the same length share a shard. Of equal vectors' ids, the
    ``most_ids`` smallest are kept; no others can be among so many nearest.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= most_ids)
    distinct = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(SHARDS, -(-distinct.count() // shard_rows))
    placed = distinct.select(
        F.size("embedding").alias("dims"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), "embedding", "ids"
    )

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")])
        dims = table.column("dims")[0].as_py()
        vectors = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float32).reshape(-1, dims)
        length = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
        even = np.concatenate([vectors, np.sqrt(length.max() - length)[:, None].astype(np.float32)], axis=1)
        graph = SmallWorld.build(even)
        return pa.table({
            "dims": pa.array([dims], pa.int32()), "shard": table.column("shard").slice(0, 1),
            "vectors": [table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).tobytes()],
            "even": [even.tobytes()], "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "members": [[members.astype(np.int32).tobytes() for members, _ in graph.layers]],
            "links": [[links.tobytes() for _, links in graph.layers]],
        })

    schema = "dims int, shard int, vectors binary, even binary, ids array<array<bigint>>, members array<binary>, links array<binary>"
    return placed.withColumn("first", F.get("ids", F.lit(0))).groupBy("dims", "shard").applyInArrow(build, schema)


def nearest(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest other ids found in ``index`` for each row (``vec_id``, ``embedding``) of ``queries``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product
    in double precision. Ties go to the smaller id.
    """
    index = index.checkpoint()
    shards = index.select("dims", "shard")
    asked = queries.select(F.col("vec_id").alias("query"), "embedding", F.size("embedding").alias("dims")).join(shards, "dims")
    # In each shard's task the index row sorts first, then the queries stream past it.
    rows = index.withColumn("asked", F.lit(0)).unionByName(asked.withColumn("asked", F.lit(1)), allowMissingColumns=True)
    rows = rows.repartition("dims", "shard").sortWithinPartitions("dims", "shard", "asked", "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = ids = vectors = None
        for batch in batches:
            is_query = batch.column("asked").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(is_query)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if not is_query[start]:
                    row = batch.slice(end - 1, 1).to_pylist()[0]
                    dims, ids = row["dims"], row["ids"]
                    vectors = np.frombuffer(row["vectors"]).reshape(-1, dims)
                    even = np.frombuffer(row["even"], np.float32).reshape(-1, dims + 1)
                    layers = [
                        (np.frombuffer(m, np.int32), np.frombuffer(n, np.int32).reshape(-1, WIDTH))
                        for m, n in zip(row["members"], row["links"])
                    ]
                    graph = SmallWorld(even, layers)
                    continue
                for at in range(start, end, TOGETHER):
                    part = batch.slice(at, min(end, at + TOGETHER) - at)
                    query = part.column("embedding").flatten().to_numpy().astype(np.float64).reshape(part.num_rows, -1)
                    near, _ = graph.search(np.pad(query, ((0, 0), (0, 1))).astype(np.float32), beam)
                    score = np.where(near >= 0, np.einsum("nd,nkd->nk", query, vectors[near]), -np.inf)
                    found = []
                    for q, members, values in zip(part.column("query").to_pylist(), near.tolist(), score.tolist()):
                        others = sorted((-s, i) for m, s in zip(members, values) if m >= 0 for i in ids[m] if i != q)
                        found += [(q, i, -s) for s, i in others[:k]]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    merged = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(merged)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, out of all."""
    ensure_checkpoint_dir(spark)
    vectors = usable_vectors(read_table(spark, source, "embeddings")).checkpoint()
    index = build_index(vectors, NEAREST + 1)
    return nearest(index, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEAREST)
