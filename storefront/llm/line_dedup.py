"""Drop lines that repeat across many documents, keeping the newest document's copy.

To find them, only hashes of the lines are shuffled. They are
range-partitioned by hash and sorted by document and position, so one pass
sees each document's first occurrence of a line next to the other documents'.
What comes back for a document is a compressed bitmap of the lines it keeps,
and only then do the texts meet their bitmaps in a join.

All of it is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.texts import read_table, unused_names
from storefront.session import ensure_checkpoint_dir

#: Characters stripped from both ends of a line before it is compared.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULTS = ("n_lines", "n_dropped")
MIN_LETTERS = 40
MIN_DOCUMENTS = 5
#: Parts into which the documents of one line are dealt, so that no task gets a very common line whole.
SLICES = 32


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _version(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(text)


def line_bitmaps(docs: DataFrame, min_letters: int = MIN_LETTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines each document keeps; documents that keep all of them have no row.

    A line's key is the line without outer blanks and with A-Z in lower case.
    Keys of at least ``min_letters`` characters that stand in at least
    ``min_documents`` documents stay only in the document with the largest
    ``doc_id`` among them (there, with all repeats). A null ``doc_id`` is
    smaller than any other; rows equal in ``doc_id`` and text are one document.

    Returns ``doc_id``, ``version`` (of the text) and ``keep``: runs of
    (``skip``, ``bits``), where ``skip`` words of 64 lines are kept whole and
    the next word keeps the lines whose bits are set.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    line = docs.select("doc_id", _version(F.col("text")).alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    key = line.select("doc_id", "version", "pos", F.btrim("line", F.lit(BLANKS)).alias("key"))
    key = key.filter(F.char_length("key") >= min_letters).withColumn("key", ascii_lower(F.col("key")))
    # Two hashes with different seeds make 128 bits: no collisions to expect among trillions of lines.
    hashes = key.select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"), "doc_id", "version", "pos",
    ).checkpoint()

    group = ["h1", "h2", "slice"]
    newest_first = [F.col("doc_id").desc_nulls_last(), F.col("version"), F.col("pos")]
    ordered = hashes.repartitionByRange(*group).sortWithinPartitions(*group, *newest_first)
    before = Window.partitionBy(*group).orderBy(*newest_first)
    document = F.struct("doc_id", "version")
    first_in_document = ordered.withColumn("before", F.lag(document).over(before)).filter(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(document)
    )
    common = (
        first_in_document.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("newest"), F.collect_set("slice").alias("slices"))
        .filter(F.col("documents") >= min_documents)
        .select("h1", "h2", "newest", F.explode("slices").alias("slice"))
    )
    dropped = hashes.join(common, group).filter(F.coalesce(F.col("doc_id") < F.col("newest"), F.col("newest").isNotNull()))

    bit = F.expr("shiftleft(1L, pos % 64)")
    words = dropped.groupBy("doc_id", "version", F.shiftright("pos", 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    sparse = words.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    skip = lambda x, i: x["word"] - F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1) - 1
    runs = F.transform("words", lambda x, i: F.struct(skip(x, i).alias("skip"), x["bits"].alias("bits")))
    return sparse.select("doc_id", "version", runs.alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that ``bitmaps`` keep, plus ``n_lines`` and ``n_dropped``.

    A null text stays null if nothing is dropped from it, and has one empty
    line. The other columns of ``docs`` are passed on, except those named like
    a result.
    """
    doc, version, keep, lines, rest = unused_names(docs, "doc", "version", "keep", "lines", "rest")
    everything = F.lit(-1).cast("long")
    full = F.flatten(F.transform("keep", lambda run: F.concat(F.array_repeat(everything, run["skip"]), F.array(run["bits"]))))
    kept = bitmaps.select(F.col("doc_id").alias(doc), F.col("version").alias(version), full.alias(keep))
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & (_version(F.col("text")) == F.col(version))
    split = docs.join(kept, same, "left").withColumn(lines, _lines(F.col("text")))
    word = lambda i: F.coalesce(F.get(keep, F.shiftright(i, 6)), everything)
    left = F.when(F.col(keep).isNull(), F.col(lines)).otherwise(
        F.filter(lines, lambda _, i: F.getbit(word(i), i % 64) == 1)
    )
    split = split.withColumn(rest, left)
    text = F.when(F.col(keep).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return split.select(
        *[text.alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns if name not in RESULTS],
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(rest)).cast("long").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_letters: int = MIN_LETTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the repeated lines; see ``line_bitmaps`` and ``keep_lines``."""
    return keep_lines(docs, line_bitmaps(docs, min_letters, min_documents))


def document_lines(spark: SparkSession, source: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the rest."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
