"""Language identification by prediction by partial matching over bytes.

For each language, a context tree counts which byte follows each context of up
to ``ORDER`` bytes. A text's code length under a language is the number of bits
that an arithmetic coder driven by this tree would need: in the longest known
context, a byte costs its frequency there; if it never followed that context,
an escape is paid and the next shorter context is asked. The language with the
shortest code wins.

The statistics are frozen after training, so the cost of a byte depends only
on the bytes just before it. All costs are therefore laid out as tables with
one column for each language, and scoring a text is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.texts import per_text, read_table
from storefront.session import ensure_checkpoint_dir

#: Longest context in bytes.
ORDER = 4
#: Labelled documents used for each language, and the bytes after which no further one is taken.
TRAINING_DOCS = 400
TRAINING_BYTES = 8_000_000
#: Characters counted at once; bounds a task's memory for long texts.
PIECE = 1_000_000
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: every fifth by the checksum of its number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of ``texts`` with the ``order`` bytes before it, as one number; and each text's first position.

    Letters are read in lower case; before a text stand line ends.
    """
    texts = [b"\n" * order + text.decode(errors="replace").lower().encode() for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    grams = np.zeros(max(0, len(data) - order), np.uint64)
    for k in range(order + 1):
        grams = grams << np.uint64(8) | data[k : k + len(grams)]
    starts = np.cumsum([0, *map(len, texts)])
    return grams, starts


class CodeLengths:
    """Costs in bits of bytes after their contexts, a column for each language."""

    def __init__(self, languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray, order: int):
        self.languages, self.order = languages, order
        self.costs: list[tuple] = []
        self.escapes: list[tuple] = []
        shorter, cost = None, np.full((1, len(languages)), 8.0)
        for k in range(order + 1):
            keys, at = np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, language), counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                known = -np.log2(seen / (total + kinds)[of])
            below = cost[np.searchsorted(shorter, keys & np.uint64((1 << 8 * k) - 1))] if k else cost
            cost, shorter = np.where(seen > 0, known, escape[of] + below), keys
            self.costs.append((self.index(keys), cost.astype(np.float32)))
            self.escapes.append((self.index(contexts), escape.astype(np.float32)))

    @staticmethod
    def index(keys: np.ndarray) -> list[tuple]:
        """Hash tables that hold every key once: what collides in one goes to the next."""
        tables, rows, salt = [], np.arange(len(keys)), 0x9E3779B97F4A7C15
        while len(rows):
            bits = max(4, int(len(rows) * 3).bit_length())
            slot = (keys[rows] * np.uint64(salt) >> np.uint64(64 - bits)).astype(np.int64)
            held, row = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits, np.int32)
            held[slot], row[slot] = keys[rows], rows
            tables.append((np.uint64(salt), np.uint64(64 - bits), held, row))
            rows = rows[held[slot] != keys[rows]]
            salt = (salt * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1
        return tables

    @staticmethod
    def find(tables: list[tuple], keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 if it is unknown."""
        found, open_ = np.full(len(keys), -1, np.int32), np.arange(len(keys))
        for salt, shift, held, row in tables:
            wanted = keys[open_]
            slot = (wanted * salt >> shift).astype(np.int64)
            hit = held[slot] == wanted
            found[open_[hit]] = row[slot[hit]]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Bits needed for each text under each language."""
        grams, starts = _grams(texts, self.order)
        # The places that run from one text into the next belong to the line ends before it.
        size = np.diff(starts) - self.order
        text = np.repeat(np.arange(len(texts)), size)
        at = np.arange(len(text)) + text * self.order
        grams = grams[at]
        bits = np.zeros((len(texts), len(self.languages)))

        def add(rows: np.ndarray, costs: np.ndarray, of: np.ndarray) -> None:
            for column in range(len(self.languages)):
                bits[:, column] += np.bincount(of, costs[rows, column], len(texts))

        for k in range(self.order, -1, -1):
            keys = grams & np.uint64((1 << 8 * (k + 1)) - 1)
            found = self.find(self.costs[k][0], keys)
            known = found >= 0
            add(found[known], self.costs[k][1], text[known])
            grams, text, keys = grams[~known], text[~known], keys[~known]
            if not len(text):
                break
            context = self.find(self.escapes[k][0], keys >> np.uint64(8))
            add(context[context >= 0], self.escapes[k][1], text[context >= 0])
        return bits + 8 * np.bincount(text, minlength=len(texts))[:, None]


def train(labelled: DataFrame, order: int = ORDER, per_language: int = TRAINING_DOCS, most_bytes: int = TRAINING_BYTES) -> CodeLengths | None:
    """Learn from the ``text`` and ``lang`` of ``labelled``; None if it has no usable row.

    For each language, the documents that come first in a fixed random order
    are used whole: ``per_language`` of them, or fewer once they hold
    ``most_bytes`` bytes. So a language with only long texts is learned from
    fewer of them. That bounds the model; scoring reads every text whole.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    usable = labelled.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    order_key = F.xxhash64("doc_id", "text")
    keyed = usable.select("lang", order_key.alias("at"), F.octet_length("text").alias("size"), F.pmod(order_key, F.lit(64)).alias("slice"))
    # First within slices of a language, so that a language with most of the rows is no single task's.
    first = keyed.withColumn("n", F.row_number().over(Window.partitionBy("lang", "slice").orderBy("at"))).filter(F.col("n") <= per_language)
    in_order = Window.partitionBy("lang").orderBy("at")
    before = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = first.select("lang", "at", F.row_number().over(in_order).alias("n"), before.alias("before")).filter(
        (F.col("n") <= per_language) & (F.col("before") < most_bytes)
    )
    last = {row["lang"]: row["last"] for row in chosen.groupBy("lang").agg(F.max("at").alias("last")).collect()}
    if not last:
        return None
    bound = F.element_at(F.create_map(*[F.lit(x) for pair in last.items() for x in pair]), F.col("lang"))
    languages = sorted(last)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(0)).to_pylist():
                texts = [text.decode(errors="replace") for text in batch.filter(pc.equal(batch.column(0), name)).column(1).to_pylist()]
                for piece in (text[at : at + PIECE] for text in texts for at in range(0, len(text), PIECE)):
                    grams, counts = np.unique(_grams([piece.encode()], order)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([languages.index(name)] * len(grams), pa.int32()), pa.array(grams.view(np.int64)), pa.array(counts)],
                        ["language", "gram", "n"],
                    )

    sample = usable.filter(order_key <= bound).select("lang", F.col("text").cast("binary").alias("text"))
    grams = sample.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    table = grams.toArrow()
    language, gram, n = (table.column(name).to_numpy() for name in ("language", "gram", "n"))
    return CodeLengths(languages, gram.view(np.uint64), language, n, order)


def predict(docs: DataFrame, model: CodeLengths | None, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row of ``docs`` with ``lang_pred`` and ``score``, from its ``text`` alone.

    ``score`` is the language's probability if all were equally likely before.
    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if nothing could be learned. Rows are not moved or merged.
    """

    def make():
        def work(texts):
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            rows = [i for i, text in enumerate(texts) if text and model and any(map(str.isalpha, text.decode()))]
            if rows:
                bits = model.score([texts[i] for i in rows])
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
                for i, k, p in zip(rows, best.tolist(), chance.tolist()):
                    names[i], scores[i] = model.languages[k], p
            return names, scores

        return work

    return per_text(docs, make, {"lang_pred": "string", "score": "double"}, carry=carry)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, source, "documents")
    found = predict(docs, train(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
