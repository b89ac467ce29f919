"""Compress vectors to one byte for each of their parts, with a codebook for every part position.

Codebooks are learned by rounds of assigning parts to their nearest entry and
averaging. All arithmetic is on integers, so the same vectors give the same
codes on any cluster.

The nearest entry is found with a geometric near-neighbour access tree over
the entries of a codebook. A node has a few split points, and every other
entry hangs below the split point closest to it. The node stores how near and
how far the entries below each split point are from every split point. By the
triangle inequality, the distances of a query to the split points then rule
out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.texts import read_table
from storefront.session import ensure_checkpoint_dir

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Split points of a tree node. As many entries or fewer are compared one by one.
SPLITS = 8
#: Relative error allowed to each rounded distance, far above that of a square root in double precision.
ROUNDING = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return total


@dataclass(frozen=True)
class Node:
    """Split points with, for each, the entries below it."""

    numbers: np.ndarray
    points: np.ndarray
    children: list
    #: nearest[i, j] and farthest[i, j]: distances from split point i to the entries below j.
    nearest: np.ndarray
    farthest: np.ndarray


def build_tree(entries: np.ndarray, numbers: np.ndarray | None = None) -> Node:
    """The tree over the rows of ``entries``; split points are chosen far from each other."""
    numbers = np.arange(len(entries)) if numbers is None else numbers
    points = entries[numbers]
    if len(numbers) <= SPLITS:
        return Node(numbers, points, [], np.empty(0), np.empty(0))
    chosen = [0]
    gap = squared(points, points[:1])[:, 0]
    while len(chosen) < SPLITS:
        gap[chosen] = -1
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(points, points[chosen[-1:]])[:, 0])
    rest = np.setdiff1d(np.arange(len(numbers)), chosen)
    distances = squared(points[rest], points[chosen])
    owner = distances.argmin(1)
    children, nearest, farthest = [], np.full((SPLITS, SPLITS), np.inf), np.full((SPLITS, SPLITS), -np.inf)
    for j in range(SPLITS):
        below = owner == j
        children.append(build_tree(entries, numbers[rest[below]]) if below.any() else None)
        if below.any():
            nearest[:, j] = np.sqrt(distances[below].min(0)) * (1 - ROUNDING)
            farthest[:, j] = np.sqrt(distances[below].max(0)) * (1 + ROUNDING)
    return Node(numbers[chosen], points[chosen], children, nearest, farthest)


def nearest_entries(tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each row; of equally near ones the lowest number."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    number = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        distances = squared(queries[rows], node.points)
        near = distances.min(1)
        # Equal distances are settled on integers, whatever rounding does to their roots.
        lowest = np.where(distances == near[:, None], node.numbers, np.iinfo(np.int64).max).min(1)
        better = (near < best[rows]) | ((near == best[rows]) & (lowest < number[rows]))
        best[rows[better]], number[rows[better]] = near[better], lowest[better]
        if not node.children:
            return
        closest, roots = distances.argmin(1), np.sqrt(distances)
        # The subtree of the closest split point comes first: what it finds rules out more of the others.
        for first in (True, False):
            for j, child in enumerate(node.children):
                mine = np.flatnonzero((closest == j) == first)
                if child is None or not len(mine):
                    continue
                reach = np.sqrt(best[rows[mine]])[:, None] * (1 + ROUNDING)
                too_far = roots[mine] * (1 - ROUNDING) - reach > node.farthest[:, j]
                too_near = roots[mine] * (1 + ROUNDING) + reach < node.nearest[:, j]
                mine = mine[~(too_far | too_near).any(1)]
                if len(mine):
                    visit(child, rows[mine])

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return number, best


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.filter(F.col(column).isNotNull() & ~F.exists(F.col(column).cast("array<double>"), bad))


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers: rows x parts x components."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(flat) and np.abs(flat).max() > 2**28:
        raise ValueError(f"components beyond {2**28 // SCALE} do not fit the integer distances")
    return flat.astype(np.int64).reshape(len(column), parts, -1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as parts x entries x components; None without vectors.

    They start as the parts of the vectors with the smallest ``vec_id``. Each
    round replaces every entry by the mean of the parts nearest to it, rounded
    down; an entry that is nearest to none stays. The driver sees only the
    codebooks and their sums, whose size does not depend on the table.
    """
    start = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    if not start:
        return None
    books = whole_numbers(pa.array([row["embedding"] for row in start]), parts).transpose(1, 0, 2)
    width = books.shape[2]
    sums = [f"s{i}" for i in range(width)]

    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            trees = [build_tree(book) for book in books]
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                cut = whole_numbers(batch.column(0), parts)
                for part, tree in enumerate(trees):
                    number, _ = nearest_entries(tree, cut[:, part])
                    np.add.at(total[part], number, np.column_stack([np.ones(len(cut), np.int64), cut[:, part]]))
            part, entry = np.nonzero(total[:, :, 0])
            columns = [part, entry, *total[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *sums])

        schema = ", ".join(f"{name} long" for name in ["part", "entry", "n", *sums])
        found = vectors.select("embedding").mapInArrow(totals, schema).groupBy("part", "entry")
        books = books.copy()
        for row in found.agg(*[F.sum(name).alias(name) for name in ["n", *sums]]).collect():
            books[row["part"], row["entry"]] = [row[name] // row["n"] for name in sums]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and ``error``, the squared distance to the vector it stands for."""
    parts = len(books)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in books]
        for batch in batches:
            cut = whole_numbers(batch.column(2), parts)
            found = [nearest_entries(tree, cut[:, part]) for part, tree in enumerate(trees)]
            codes = np.column_stack([number for number, _ in found]).astype(np.uint8)
            error = sum(distance for _, distance in found)
            code = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], code, pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(work, schema)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors and how much each and each label loses by them.

    Reads ``vec_id``, ``embedding`` and ``label``. Vectors that are null, have a
    null or non-finite component, or differ in length from the first one (by
    ``vec_id``) are left out. Their length must be a multiple of ``parts``.
    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the sum of
    ``error`` over the same label, null labels together) and
    ``codebooks_sha256``. Repeated rows are encoded and counted each; a table
    without usable vectors gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = usable(vectors.select("vec_id", "label", "embedding"))
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(1).collect()
    length = len(first[0]["embedding"]) if first else parts
    if length == 0 or length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    vectors = vectors.filter(F.size("embedding") == length)
    books = learn_codebooks(vectors, parts, entries, rounds)
    if books is None:
        books = np.empty((parts, 0, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = (encode_vectors(vectors, books) if first else vectors.selectExpr("vec_id", "label", "'' AS code", "0L AS error")).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """The codes of all embeddings."""
    return compress_vectors(read_table(spark, source, "embeddings"))
