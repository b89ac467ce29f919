"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents`` (others are left out), with ``n_chars`` brought up to
date.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import language_id, line_dedup, packing, simhash, suffix_dedup
from storefront.llm.texts import read_table, tokenizer_file
from storefront.session import ensure_checkpoint_dir


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _like(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` and the length of the new text."""
    length = {"n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return rows.select(*[length.get(name, F.col(f"`{name}`")) for name in docs.columns if name in COLUMNS])


def known_language(
    spark: SparkSession, docs: DataFrame, source: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Name the language of every text that has none in ``lang``, and drop texts of no language.

    Null texts and texts without a letter go, and with ``languages`` also those
    predicted to be in another language than these. Without labelled texts to
    learn from, ``lang`` stays as it is and ``languages`` can't be applied, which is an error.
    """
    model = language_id.train(docs.filter(~language_id.held_out(F.col("doc_id"))))
    if model is None:
        if languages is not None:
            raise ValueError("no labelled text to learn languages from")
        return _like(docs, docs.filter(F.col("text").rlike(r"\p{L}")))
    found = language_id.predict(docs, model, [name for name in docs.columns if name in COLUMNS])
    wanted = F.col("lang_pred") != language_id.UNKNOWN if languages is None else F.col("lang_pred").isin(*languages)
    return _like(docs, found.filter(wanted).withColumn("lang", F.coalesce("lang", "lang_pred")))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop long lines that stand in many documents, except from the newest of these."""
    return _like(docs, line_dedup.dedup_lines(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    return _like(docs, simhash.drop_near_duplicates(docs))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages of 50 bytes and more that a document with a smaller id already has.

    Where a cut divides a character, the rest of it becomes U+FFFD.
    """
    found = suffix_dedup.remove_repeats(docs)
    return _like(docs, found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))))


def training_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near copies", one_of_near_copies),
    ("passages", unrepeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is written to the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, source, "documents")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
    return STAGES[-1][1](spark, docs, source)
