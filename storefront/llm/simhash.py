"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; documents whose fingerprints differ in
few bits are linked. Equal fingerprints are merged first. Each of the others
is masked in 2^(r+1) - 1 ways, where r is the largest distance. The masks are
built so that any two fingerprints within r bits agree completely under at
least one of them: bit i carries a vector m(i) of r + 1 bits, and mask v keeps
the bits whose vectors have an odd overlap with v. At most r differing bits
span at most r dimensions, so some v is orthogonal to all of them.

Fingerprints that agree under a mask meet in one task. There, a search from
member to member links a group with at most one edge for each member, not one
for each pair. A group too large for that is masked again by a second family.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.components import connected_components
from storefront.llm.texts import per_text, read_table, unused_names
from storefront.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Distinct fingerprints that are compared in one group; larger groups are divided by further masks.
GROUP_SIZE = 50_000
ALL_BITS = (1 << 64) - 1


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` and the SimHash ``fingerprint`` (long) of every row of ``docs``, from its ``text``.

    Words are runs of characters other than ASCII white space, after
    lower-casing A-Z. Every run of ``words`` words counts, repeats included; a
    shorter text is one shingle, and a text without words (or null) has
    fingerprint 0. A bit is set if more than half of the shingles' XXH64
    hashes have it.
    """

    def make():
        from xxhash import xxh64_intdigest

        lower = bytes(range(256)).lower()

        def simhash(text: bytes | None) -> int:
            parts = (text or b"").translate(lower).split()
            if not parts:
                return 0
            ends = np.cumsum([len(part) + 1 for part in parts])
            starts = [0, *ends[: max(0, len(parts) - words)].tolist()]
            stops = (ends[min(words, len(parts)) - 1 :] - 1).tolist()
            text = b" ".join(parts)
            hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 65_536):
                bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

        return lambda texts: [[simhash(text) for text in texts]]

    return per_text(docs, make, {"fingerprint": "long"}, carry=carry)


def covering_masks(radius: int, turn: int = 1) -> list[int]:
    """Masks under at least one of which any two fingerprints within ``radius`` bits agree.

    ``turn`` deals the vectors to the bits in another order, for a further family.
    """
    vectors = (1 << (radius + 1)) - 1
    dealt = [1 + (i * turn + i // vectors) % vectors for i in range(64)]
    masks = [sum(1 << i for i, m in enumerate(dealt) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def group_links(group: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Edges that connect the members of ``group`` as all pairs within ``radius`` bits would."""
    if len(group) == 2:
        near = int(group[0] ^ group[1]).bit_count() <= radius
        return ([int(group[0])], [int(group[1])]) if near else ([], [])
    left, right, rest = [], [], group
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                found = rest[near].tolist()
                left += [int(at)] * len(found)
                right += found
                reached += list(rest[near])
                rest = rest[~near]
    return left, right


def near_links(points: DataFrame, radius: int = MAX_BITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct ``fingerprint`` values of ``points`` within ``radius`` bits.

    Dividing a group repeats its members once per mask, so ``group_size``
    should be as large as a task's memory allows.
    """
    ensure_checkpoint_dir(points.sparkSession)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(left, right, mask=None) -> pa.RecordBatch:
            masks = pa.array([mask] * len(left), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(left, np.uint64).view(np.int64)), pa.array(np.array(right, np.uint64).view(np.int64)), masks],
                ["a", "b", "mask"],
            )

        held, held_mask, split = np.zeros(0, np.uint64), None, False
        for batch in batches:
            value = batch.column(0).to_numpy().view(np.uint64)
            mask = batch.column(1).to_numpy().view(np.uint64)
            begins = np.flatnonzero((mask[1:] != mask[:-1]) | ((value[1:] ^ value[:-1]) & mask[1:] != 0)) + 1
            edges = [0, *begins.tolist(), len(value)]
            if len(held) and (mask[0] != held_mask or (value[0] ^ held[0]) & held_mask):
                if len(held) > 1 and not split:
                    yield answer(*group_links(held, radius))
                held, split = held[:0], False
            left, right = [], []
            for start, end in zip(edges, edges[1:]):
                group = np.concatenate([held, value[start:end]]) if len(held) else value[start:end]
                if split or len(group) > group_size:
                    # Too many for one group: its members go on to the next family of masks.
                    split, many = True, value[start:end] if split else group
                    yield answer(many, many, int(mask[start : start + 1].view(np.int64)[0]))
                    group = group[:1]
                if end == len(value):
                    held, held_mask = group.copy(), mask[start]
                else:
                    if len(group) > 1:
                        a, b = group_links(group, radius)
                        left += a
                        right += b
                    held, split = held[:0], False
            if left:
                yield answer(left, right)
        if len(held) > 1 and not split:
            yield answer(*group_links(held, radius))

    points = points.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    links, turn = None, 1
    while True:
        masks = F.array(*[F.lit(mask).cast("long") for mask in covering_masks(radius, turn)])
        masked = points.select("fingerprint", F.explode(masks).alias("more"), "mask").select(
            "fingerprint", F.col("mask").bitwiseOR(F.col("more")).alias("mask")
        )
        key = F.col("fingerprint").bitwiseAND(F.col("mask"))
        met = masked.repartition("mask", key).sortWithinPartitions("mask", key, "fingerprint")
        found = met.mapInArrow(link, "a long, b long, mask long").checkpoint()
        new = found.filter("mask is null").select("a", "b")
        links = new if links is None else links.unionByName(new)
        points = found.filter("mask is not null").select(F.col("a").alias("fingerprint"), "mask").distinct()
        if points.isEmpty():
            return links
        turn += 2


def first_of_linked(prints: DataFrame, key: Column, radius: int) -> DataFrame:
    """Every ``fingerprint`` of ``prints`` with ``first``, the smallest ``key`` of the rows that links lead to."""
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("first"))
    return linked.drop("first").join(smallest, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Null ``doc_id`` values are passed over for it: it
    is null only where no linked document has one. Repeated rows are answered
    each. See ``fingerprints`` for texts without words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    classes = first_of_linked(prints, F.col("doc_id"), radius)
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group that ``near_duplicates`` links.

    The row with the smallest ``doc_id`` stays, a null one only where no other
    is linked. Rows are told apart by ``doc_id`` and text, so a ``doc_id`` may
    stand for several texts; of rows equal in both, any one stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    version, id_, of = unused_names(docs, "version", "id", "of")
    docs = docs.withColumn(version, F.xxhash64("text"))
    prints = fingerprints(docs, words, ("doc_id", version)).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", version)
    rows = prints.groupBy("fingerprint", "doc_id", version).agg(F.count(F.lit(1)).alias("times"))
    # Most rows have no copy; only the others are looked up.
    copied = rows.join(first_of_linked(prints, row, radius), "fingerprint").select(
        F.col("doc_id").alias(id_), F.col(version).alias(of), row.eqNullSafe(F.col("first")).alias("stays"), "times"
    ).filter("not stays or times > 1").checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col(version) == F.col(of))
    alone = docs.join(copied, same, "left_anti")
    repeated = docs.join(copied.filter("stays"), same, "left_semi").dropDuplicates(["doc_id", version])
    return alone.unionByName(repeated).drop(version)


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of near copies of every document."""
    found = near_duplicates(read_table(spark, source, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
