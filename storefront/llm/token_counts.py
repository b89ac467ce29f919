"""Token counts of whole texts, with each distinct pre-token counted once.

1. Every task groups its documents into blocks. A block keeps, for each
   distinct segment (see ``segments``), the documents that hold it and how
   often. These frequencies are stored as small packed arrays.
2. Each block is cut by a hash of the segment. All blocks' shares of one hash
   range meet in one task, which asks the tokenizer once for the number of
   pieces of each distinct segment and multiplies it by the frequencies.
3. The shares of a block are added up for each of its documents.

Ids are never built for whole texts. A word that stands in every document
crosses the network once per block, not once per document.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.segments import SegmentMemory, segments
from storefront.llm.texts import read_table, tokenizer_file

#: A block ends with the document that fills it; both bound a task's memory.
BLOCK_BYTES = 24_000_000
BLOCK_ROWS = 16_384


def _small(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in the narrowest type that holds them, its width first."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _shares(number: dict[str, int], rows: list[np.ndarray], buckets: int) -> Iterator[tuple]:
    """A block's segments and their frequencies, one tuple for each hash bucket in use."""
    terms = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    pairs, times = np.unique(terms * len(rows) + row, return_counts=True)
    term, row = np.divmod(pairs, max(1, len(rows)))
    names = list(number)
    bucket = np.fromiter((zlib.crc32(name.encode()) % buckets for name in names), np.int64, len(names))
    starts = np.searchsorted(term, np.arange(len(names) + 1))
    for b in np.unique(bucket).tolist():
        own = np.flatnonzero(bucket == b)
        at = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in own.tolist()])
        held = starts[own + 1] - starts[own]
        yield b, " ".join([names[i] for i in own.tolist()]), _small(held), _small(row[at]), _small(times[at])


def count_tokens(docs: DataFrame, tokenizer_json: str, buckets: int | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``, from its ``text``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Special tokens written in a text count as the tokenizer reads them; none
    are added. A null text counts as an empty one. Every row is answered,
    whether its ``doc_id`` is null or repeated; other columns are not read.
    ``buckets`` (default: the session's shuffle partitions) sets how many
    hash ranges share the distinct segments.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType
    about = T.StructType().add("doc_id", id_type).add("n_bytes", "long").add("n_first", "long")
    packed = (
        T.StructType().add("block", "string").add("bucket", "integer").add("terms", "string")
        .add("held", "binary").add("row", "binary").add("times", "binary").add("docs", T.ArrayType(about))
    )
    summed = T.StructType().add("block", "string").add("sums", "binary").add("docs", T.ArrayType(about))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = SegmentMemory(tokenizer_json, len)
        part, blocks = TaskContext.get().partitionId(), 0

        def fresh() -> tuple[dict, list, list]:
            number: dict[str, int] = defaultdict()
            number.default_factory = number.__len__
            return number, [], []

        def close() -> pa.RecordBatch:
            shares = list(_shares(number, rows, buckets)) or [(0, "", _small(rows[0]), _small(rows[0]), _small(rows[0]))]
            n = len(shares)
            info = pa.array([held, *[None] * (n - 1)], info_type)
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{part}-{blocks}"] * n), pa.array([s[0] for s in shares], pa.int32()),
                 pa.array([s[1] for s in shares]), *[pa.array([s[k] for s in shares], pa.binary()) for k in (2, 3, 4)], info],
                packed.names,
            )

        (number, rows, held), size = fresh(), 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            info_type = pa.list_(pa.struct([("doc_id", ids.type), ("n_bytes", pa.int64()), ("n_first", pa.int64())]))
            for doc_id, text in zip(ids, texts):
                text = text.as_py() or ""
                first, *rest = segments(text)
                rows.append(np.array([number[s] for s in rest], np.int64))
                n_bytes = len(text.encode())
                held.append({"doc_id": doc_id.as_py(), "n_bytes": n_bytes, "n_first": memory.alone(first)})
                size += n_bytes
                if size >= BLOCK_BYTES or len(rows) >= BLOCK_ROWS:
                    yield close()
                    (number, rows, held), size, blocks = fresh(), 0, blocks + 1
        if rows:
            yield close()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = SegmentMemory(tokenizer_json, len)
        for batch in batches:
            for k in range(batch.num_rows):
                _, _, terms, held, row, times, docs = (batch.column(c)[k] for c in range(7))
                held, row, times = (_wide(x.as_py()) for x in (held, row, times))
                names = segments(" " + terms.as_py())[1:] if len(held) else []
                counts = np.fromiter((memory[name] for name in names), np.int64, len(names))
                weights = np.repeat(counts, held) * times
                sums = np.bincount(row, weights).astype(np.int64) if len(row) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(k, 1), pa.array([_small(sums)], pa.binary()), batch.column(6).slice(k, 1)],
                    summed.names,
                )

    def total(shares: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, docs = np.zeros(0, np.int64), None
        for batch in shares:
            for k in range(batch.num_rows):
                part = _wide(batch.column(1)[k].as_py())
                if len(part) > len(sums):
                    part, sums = sums, part.copy()
                sums[: len(part)] += part
                if batch.column(2)[k].is_valid:
                    docs = batch.column(2).slice(k, 1).flatten()
        doc_id, n_bytes, n_first = docs.flatten()
        sums = np.pad(sums, (0, len(docs) - len(sums))) + n_first.to_numpy()
        yield pa.RecordBatch.from_arrays([doc_id, n_bytes, pa.array(sums)], ["doc_id", "n_bytes", "n_tokens"])

    result = T.StructType().add("doc_id", id_type).add("n_bytes", "long").add("n_tokens", "long")
    return (
        docs.select("doc_id", "text")
        .mapInArrow(frequencies, packed)
        .repartition(buckets, "bucket")
        .mapInArrow(pieces, summed)
        .groupBy("block")
        .applyInArrow(total, result)
    )


def document_token_counts(spark: SparkSession, source: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(read_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
