"""What the stages of the corpus pipeline decide, and texts that are long or full of matches."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storefront.llm import license_scan, line_dedup, simhash


def test_language_stage_names_languages_and_keeps_the_wanted(spark):
    # Made-up texts: 20 labelled ones of each language, and some without a label or a letter.
    german, english = "der Fluss und die Ähre im Wind ", "the river and the stone in the wind "
    made = [(i, (german, english)[i % 2] * 5, ("de", "en")[i % 2]) for i in range(40)]
    made += [(50, "und die Ähre der Flut", None), (51, "and the wind of the river", None), (52, "12 34", None), (53, None, "en")]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    lang = {row.doc_id: row.lang for row in corpus_pipeline.known_language(spark, table, "").collect()}
    assert lang == {i: label for i, _, label in made[:40]} | {50: "de", 51: "en"}
    only = corpus_pipeline.known_language(spark, table, "", languages=["de"])
    assert {row.doc_id for row in only.collect()} == {i for i in range(0, 40, 2)} | {50}
    with pytest.raises(ValueError):
        corpus_pipeline.known_language(spark, table.withColumn("lang", F.lit(None).cast("string")), "", languages=["de"])


def test_a_long_text_full_of_notices_is_scanned_in_linear_time(spark):
    notices = 300_000
    table = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr(f"repeat('mit license released under the mit license ', {notices})").alias("text")
    )
    start = time.monotonic()
    row = license_scan.scan_licenses(table).first()
    assert time.monotonic() - start < 120
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (7 * notices, 2 * notices, 0, 7 * notices - 2)
    spans = row.spans.split(",")
    assert len(spans) == notices and spans[-1] == f"mit:{7 * notices - 5}:5:0"


def test_columns_named_like_helpers_pass_through(spark):
    line = "a line of well over forty letters that stands in many texts"
    names = ["_doc", "_version", "_keep", "__lines", "_rest", "_id", "_of"]
    table = spark.createDataFrame([(i, f"{line}\n{i}") for i in range(6)], "doc_id long, text string")
    table = table.select("*", *[F.lit(name).alias(name) for name in names])
    for found in (line_dedup.dedup_lines(table), simhash.drop_near_duplicates(table)):
        assert all(row[name] == name for row in found.collect() for name in names)
    assert line_dedup.dedup_lines(table).agg(F.sum("n_dropped")).first()[0] == 5


def test_a_line_that_every_document_has(spark):
    # One made-up line in 3,000 documents, twice in each.
    line = "this line is the same in each of the documents of the table"
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{line}\n"), F.col("id"), F.lit(f"\n{line}")).alias("text"))
    found = line_dedup.dedup_lines(table).groupBy("n_dropped").count().collect()
    assert {row.n_dropped: row["count"] for row in found} == {2: 2999, 0: 1}
