"""Pack tokenised documents into sequences of fixed capacity with little padding.

The packing follows the linear grouping scheme for bin packing. It is planned
on the table of lengths (how many pieces have 1, 2, ... tokens), which has no
more rows than a sequence has places, however many documents there are:

1. large lengths are put into groups of equal cardinality and rounded up to
   the largest of their group, which leaves few different sizes;
2. a linear program over the ways to fill one sequence with these sizes finds
   how often to use each; it is solved by adding, again and again, the most
   valuable way of filling a sequence at the current prices;
3. actual lengths take the rounded places, so sequences have room to spare;
4. what is left over and all small lengths go where they fit best.

The plan says where the n-th piece of each length goes. Pieces are numbered
within their length by Spark, and each looks up its own place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.segments import SegmentMemory, packed, token_bytes
from storefront.llm.texts import read_table, tokenizer_file
from storefront.session import ensure_checkpoint_dir

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Rounded sizes at most; more of them waste less room and take longer to plan.
GROUPS = 128
#: Lengths up to this part of the capacity are small and only fill gaps.
SMALL_PART = 20


class Plan:
    """Places for the pieces of each length, from the number of pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, dict(sorted(counts.items(), reverse=True))
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0
        #: (length, first number, first sequence, pieces for each sequence, offset of the first)
        self.places: list[tuple[int, int, int, int, int]] = []
        #: Room in a sequence -> [(first sequence, number of sequences)]
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.fill_rounded()
        self.fit_rest()

    def put(self, length: int, pieces: int, sequence: int, each: int, room: int) -> None:
        self.places.append((length, self.used[length], sequence, each, self.capacity - room))
        self.used[length] += pieces
        self.left[length] -= pieces

    def fill_rounded(self) -> None:
        large = [(length, n) for length, n in self.left.items() if self.capacity > length > self.capacity // SMALL_PART]
        total = sum(n for _, n in large)
        groups: list[list[list[int]]] = []
        seen = 0
        for length, n in large:
            while n:
                group = seen * GROUPS // total
                take = min(n, -(-(group + 1) * total // GROUPS) - seen)
                if group == len(groups) or not groups:
                    groups.append([])
                groups[-1].append([length, take])
                seen, n = seen + take, n - take
        groups = [group for group in groups if group]
        if not groups:
            return
        sizes = np.array([group[0][0] for group in groups])
        demand = np.array([sum(n for _, n in group) for group in groups], float)
        for ways, times in best_fillings(sizes, demand, self.capacity):
            first, self.sequences = self.sequences, self.sequences + times
            spans = [(first, times, self.capacity)]
            for group, slots in zip(groups, ways):
                for _ in range(slots):
                    spans = self.put_slot(group, spans)
            for start, n, room in spans:
                self.open[room].append((start, n))

    def put_slot(self, group: list[list[int]], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """One more piece of ``group`` into each sequence of ``spans`` (start, number, room)."""
        after = []
        for start, n, room in spans:
            while n:
                length, there = group[0]
                take = min(n, there)
                self.put(length, take, start, 1, room)
                after.append((start, take, room - length))
                start, n = start + take, n - take
                if take == there:
                    group.pop(0)
                else:
                    group[0][1] -= take
        return after

    def fit_rest(self) -> None:
        for length in self.left:
            while n := self.left[length]:
                room = next((r for r in range(length, self.capacity) if self.open.get(r)), None)
                if room is None:
                    each = self.capacity // length
                    self.open[self.capacity].append((self.sequences, -(-n // each)))
                    self.sequences += -(-n // each)
                    room = self.capacity
                start, there = self.open[room].pop()
                each = min(n, room // length)
                full = min(there, n // each)
                self.put(length, full * each, start, each, room)
                self.open[room - each * length].append((start, full))
                if full < there:
                    self.open[room].append((start + full, there - full))

    def table(self) -> list[np.ndarray]:
        """Key (length and first number), then the other parts of ``places``, in the key's order."""
        places = np.array(sorted(self.places), np.int64).reshape(-1, 5)
        return [places[:, 0] << 44 | places[:, 1], *places[:, 1:].T]


def best_fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence (pieces of each size) and how often to use each, never beyond ``demand``."""
    basis = np.diag(capacity // sizes).astype(float)
    # The best filling of a room rests on rooms smaller by a size at least, so that many rooms are settled at once.
    smallest = int(sizes.min())
    spans = [np.arange(room, min(room + smallest, capacity + 1)) for room in range(smallest, capacity + 1, smallest)]
    smaller = [(span, np.where(sizes <= span[:, None], span[:, None] - sizes, capacity + 1)) for span in spans]
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, choice = np.zeros(capacity + 2), np.full(capacity + 1, -1)
        value[-1] = -np.inf
        for span, rest in smaller:
            worth = value[rest] + prices
            best = worth.argmax(axis=1)
            most = worth[np.arange(len(span)), best]
            value[span], choice[span] = np.maximum(most, 0), np.where(most > 0, best, -1)
        if value[capacity] <= 1 + 1e-6:
            break
        way, room = np.zeros(len(sizes)), capacity
        while choice[room] >= 0:
            way[choice[room]] += 1
            room -= sizes[choice[room]]
        step, times = np.linalg.solve(basis, way), np.linalg.solve(basis, demand)
        ratio = np.where(step > 1e-9, np.maximum(times, 0) / np.maximum(step, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = way
    left, chosen = demand.astype(int).copy(), []
    for way, times in zip(basis.T.astype(int), np.linalg.solve(basis, demand)):
        times = min(int(times + 1e-6), int((left[way > 0] // way[way > 0]).min()))
        if times > 0:
            chosen.append((way, times))
            left -= way * times
    return chosen


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """The token sequence of every row of ``docs`` in pieces of at most ``capacity`` tokens.

    Each document's ids are followed by ``end``. Only longer documents are
    cut, and all of their pieces but the first are full. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``. A null text counts as
    an empty one.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, last = SegmentMemory(tokenizer_json, packed), packed([end])
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = token_bytes(text.as_py() or "", memory) + last
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n, capacity), n]
                rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, crc = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *[pa.array(column, pa.int64()) for column in (start, length, crc)]], names,
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType())])
    for name in names[2:]:
        schema = schema.add(name, "long")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` and others) with ``sequence_id`` and ``offset``.

    Every row gets a place, repeated rows and null ids included. The plan on
    the driver has at most one count for each length up to ``capacity``.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = pieces.groupBy("length", "_part").count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    keys, first, sequence, each, offset = Plan(by_length, capacity).table()

    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("_row", F.row_number().over(within)).join(before, ["length", "_part"])
    numbered = numbered.select(*[c for c in pieces.columns if c != "_part"], (F.col("_row") - 1 + F.col("_before")).alias("_n"))
    schema = T.StructType([*numbered.schema.fields[:-1]]).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, n = batch.column("length").to_numpy(), batch.column("_n").to_numpy()
            at = np.searchsorted(keys, length << 44 | n, "right") - 1
            turn, slot = np.divmod(n - first[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + turn), pa.array(offset[at] + slot * length)], schema.names
            )

    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their places; see ``cut_documents`` and ``pack``."""
    return pack(cut_documents(docs, tokenizer_json, capacity), capacity)


def packed_documents(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
