"""Reading document tables and running a function over their texts, task by task."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text handed to a text function at once (a longer document comes alone); bounds a task's Python memory.
SLICE_BYTES = 1_000_000

ARROW_TYPES = {
    "long": pa.int64(),
    "integer": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}

TextFunction = Callable[[list], Sequence[Sequence]]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def unused_names(docs: DataFrame, *names: str) -> list[str]:
    """``names`` behind so many underscores that no column of ``docs`` is called like one of them."""
    longest = max((len(name) - len(name.lstrip("_")) for name in docs.columns), default=0)
    return ["_" * (longest + 1) + name for name in names]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR).

    It is read once by the driver and travels with the tasks, so executors
    need no tokenizer folder. Its size does not depend on the data.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of rows whose ``column`` holds about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes + 1) // most
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def per_text(
    docs: DataFrame,
    make: Callable[[], TextFunction],
    columns: dict[str, str],
    slice_bytes: int = SLICE_BYTES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns ``carry`` of every row of ``docs`` with ``columns`` computed from its ``text``.

    ``make`` runs once in each task and returns a function that takes a list of
    texts as UTF-8 bytes (None where the text is null) and returns one list
    for each of ``columns`` (name to SQL type). Rows are neither moved nor
    merged: a repeated row is answered twice, a null ``doc_id`` stays null.
    """
    kept = len(carry)
    names = [*carry, *columns]
    kinds = [ARROW_TYPES[kind] for kind in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, kept, slice_bytes):
                results = work(part.column(kept).to_pylist())
                arrays = [pa.array(values, kind) for values, kind in zip(results, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *arrays], names)

    schema = T.StructType([docs.schema[name] for name in carry])
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    rows = docs.select(*[F.col(f"`{name}`") for name in carry], F.col("text").cast("binary").alias("_text"))
    return rows.mapInArrow(run, schema)
