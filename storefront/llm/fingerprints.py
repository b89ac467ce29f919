"""Compact document fingerprints by one-permutation MinHash.

Each run of five words is hashed once. The top bits of the hash choose one of
``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows from
a filled one that a fixed random order picks for it (optimal densification),
so documents that fill the same bins borrow alike. Only ``BITS`` low-order bits
of each bin are kept and packed into 64-bit words. Two different hashes agree in
these by chance once in 2^BITS; the estimate of likeness corrects for that.

All of it is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.texts import read_table
from storefront.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 4
#: Bins packed into one 64-bit word.
PER_WORD = 64 // BITS


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``, the fingerprint of its column ``text`` as an array of 64-bit words.

    Words are separated by white space. A shorter text is one shingle of all
    its words; all texts without words (or null) have the same fingerprint.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")
    df = df.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)])
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))
    df = df.withColumn("_hashes", F.sort_array(F.transform(starts, shingle)))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    # In sorted order, the first hash of a bin is its smallest.
    smallest = F.filter("_hashes", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.coalesce(F.get("_hashes", i - 1), F.lit(0)))))
    df = df.withColumn("_filled", smallest)
    df = df.withColumn("_bins", F.transform("_filled", lambda h: bin_of(h).cast("int")))
    low = (1 << BITS) - 1

    def value(i: Column) -> Column:
        # Every filled bin gets a random rank for bin i, with the kept bits below it; the lowest rank lends.
        ranked = F.transform("_filled", lambda h: F.xxhash64(i, bin_of(h)).bitwiseAND(~low).bitwiseOR(h.bitwiseAND(low)))
        at = F.array_position("_bins", i)
        own = F.get("_filled", (at - 1).cast("int"))
        return F.when(at > 0, own).otherwise(F.array_min(ranked)).bitwiseAND(low)

    df = df.withColumn("_values", F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value))
    packed = [
        F.aggregate(F.slice("_values", word * PER_WORD + 1, PER_WORD), F.lit(0).cast("long"), lambda x, v: F.shiftleft(x, BITS).bitwiseOR(v))
        for word in range(BINS // PER_WORD)
    ]
    return df.withColumn(name, F.array(*packed)).drop("_words", "_hashes", "_filled", "_bins", "_values")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1."""
    differing = F.lit(0)
    ones = sum(1 << (BITS * k) for k in range(PER_WORD))
    for word in range(BINS // PER_WORD):
        x = F.get(a, F.lit(word)).bitwiseXOR(F.get(b, F.lit(word)))
        any_bit = x
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, k))
        differing = differing + F.bit_count(any_bit.bitwiseAND(F.lit(ones)))
    agree, chance = 1 - differing / BINS, 2.0**-BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def written(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""))


def in_descending_order(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, counted from 1 by descending ``doc_id``, and ``documents``, their number.

    Rows are range-partitioned and written once; a table with one row for each
    partition then tells where each partition starts.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("version")]
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("documents"),
    )
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = parts.withColumn("_row", place).join(F.broadcast(offsets), "_part")
    return numbered.withColumn("place", F.col("_row") + F.col("_offset")).drop("_part", "_row", "_offset")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and that of the next document.

    Documents are in descending order of ``doc_id`` (a null one last), and the
    first follows the last. The edited text has the last half of the document
    replaced by as much of the start of the next one. Returns ``doc_id``,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A null text counts as an empty one.
    Rows equal in ``doc_id`` and text are answered once; a single document is
    its own next one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))
    key = ["doc_id", "version"]
    prints = with_fingerprint(docs, "text", "fingerprint").select(*key, F.char_length("text").alias("n_chars"), "fingerprint")
    placed = in_descending_order(prints.dropDuplicates(key))
    following = placed.select(
        F.col("place").alias("next_place"), F.col("doc_id").alias("next_id"), F.col("version").alias("next_version"),
        F.col("fingerprint").alias("next_fingerprint"),
    )
    chain = placed.withColumn("next_place", F.col("place") % F.col("documents") + 1).join(following, "next_place").checkpoint()

    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "text")
    is_next = F.col("_id").eqNullSafe(F.col("next_id")) & (F.col("_version") == F.col("next_version"))
    is_own = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_version") == F.col("version"))
    heads = texts.join(chain.select("place", "next_id", "next_version", half.alias("half")), is_next)
    heads = heads.select("place", F.substring("text", F.lit(1), F.col("half")).alias("head")).dropDuplicates(["place"])
    own = chain.select("place", "doc_id", "version", "n_chars", "fingerprint", "next_fingerprint")
    rest = texts.join(own, is_own).withColumn("kept", F.substring("text", F.lit(1), F.col("n_chars") - half))
    rest = rest.drop("_id", "_version", "version", "text").dropDuplicates(["place"])
    edited = rest.join(heads, "place").withColumn("edited", F.concat("kept", "head")).drop("kept", "head")
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    found = compare_with_next(read_table(spark, source, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("fingerprint").alias("fingerprint"),
        written("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next",
    )
