"""Operators on documents against brute force, over small made-up texts with odd rows."""

import os
import random
import zlib
from array import array

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storefront.llm import fingerprints, language_id, license_scan, line_dedup, packing, simhash, token_counts, trie_bpe
from storefront.llm.texts import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, kept string"


def texts() -> dict:
    """Made-up documents: prose, copies, near copies, shared lines and passages, and odd ones."""
    rng = random.Random(5)
    words = ["tree", "Ähre", "river", "été", "stone", "cloud", "the", "of", "x1", "don't", "mañana", "LAMP,"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    line = prose(15)
    made = {i: "\n".join([prose(rng.randrange(1, 60)), line if i % 3 else line.upper(), prose(5)]) for i in range(30)}
    made |= {40: made[3], 41: made[3] + " end", 42: "", 43: None, 44: "  \t\n", 45: "a" * 3000, 46: "ab " * 3000, 47: "12 34", 48: "x  y \x18 <|endoftext|>"}
    made |= {50: "Released under the MIT License.", 51: "licensed undr the apache licence", 52: "GNU General Public License general public license"}
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "fr", None, None, 7, "old") for i, t in texts().items()]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3).cache()


def rows(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_common_lines_stay_in_the_newest_document(docs):
    found, held = rows(line_dedup.dedup_lines(docs)), {}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
    for i, text in texts().items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                held.setdefault(key(line), set()).add(i)
    for i, text in texts().items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 5 or max(held[key(x)]) == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert (found[i]["text"] or "") == "\n".join(kept)


def test_tokens_equal_the_librarys(docs):
    from tokenizers import Tokenizer

    byte, word = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
    counts, encoded = rows(token_counts.count_tokens(docs, byte)), rows(trie_bpe.encode_and_decode(docs, word))
    pieces = packing.pack_documents(docs, byte, 64).collect()
    byte, word = Tokenizer.from_str(byte), Tokenizer.from_str(word)
    for i, text in texts().items():
        ids = byte.encode(text or "", add_special_tokens=False).ids
        assert counts[i]["n_tokens"] == len(ids)
        for piece in (p for p in pieces if p["doc_id"] == i):
            part = array("I", (ids + [2])[piece["start"] : piece["start"] + piece["length"]]).tobytes()
            assert zlib.crc32(part) == piece["ids_crc32"]
        ids = word.encode(text or "", add_special_tokens=False).ids
        assert bytes(encoded[i]["ids"]) == array("I", ids).tobytes()
        assert encoded[i]["decoded"] == word.decode(ids, skip_special_tokens=False)
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    for (a, start, length), (b, after, _) in zip(places, places[1:]):
        assert after == (start + length if a == b else 0) and start + length <= 64


def test_packing_wastes_little():
    rng = random.Random(1)
    counts = {}
    for _ in range(20_000):
        n = rng.randint(1, 500)
        counts[n] = counts.get(n, 0) + 1
    plan = packing.Plan(counts, 1024)
    assert plan.sequences < 1.02 * sum(n * k for n, k in counts.items()) / 1024


def test_near_copies_share_a_component(docs):
    found = rows(simhash.near_duplicates(docs))
    prints = {i: row["fingerprint"] for i, row in found.items()}
    for i in found:
        reached, todo = {i}, [i]
        while todo:
            at = todo.pop()
            new = {j for j in prints if j not in reached and ((prints[at] ^ prints[j]) % 2**64).bit_count() <= 4}
            reached |= new
            todo += new
        assert found[i]["component_id"] == min(reached)
    assert found[42]["fingerprint"] == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    # Made-up texts: ids that are repeated, shared by two texts, or missing.
    a, b, c, d = ("tree river stone " * 9, "lamp cloud été " * 9, "of the mañana x1 " * 9, "don't Ähre seven " * 9)
    made = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_copies(spark, table, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)


def test_covering_masks_miss_no_pair():
    rng = random.Random(2)
    for turn in (1, 3):
        masks = simhash.covering_masks(4, turn)
        for _ in range(3000):
            differing = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(mask & differing == 0 for mask in masks)


def test_large_groups_of_near_fingerprints_are_divided(spark):
    points = spark.createDataFrame([(1 << i | 1 << j,) for i in range(12) for j in range(i)], "fingerprint long")
    links = simhash.near_links(points, group_size=40).collect()
    reached = {links[0]["a"]}
    for _ in range(70):
        reached |= {x for link in links if reached & set(link) for x in link}
    assert len(reached) == 66


def test_licences_and_their_errors(docs):
    found = rows(license_scan.scan_licenses(docs))
    assert (found[50]["base_labels"], found[50]["first_word"], found[50]["n_base"]) == ("mit", 3, 1)
    assert (found[51]["base_labels"], found[51]["labels"]) == ("", "apache")
    assert (found[52]["n_base"], found[52]["first_word"], found[52]["last_word"]) == (2, 1, 4)
    assert found[43]["n_words"] == 0 and found[43]["first_word"] is None


def test_licences_with_typographic_characters(spark):
    # Made-up notices with characters of several bytes, before, in and after the phrase.
    made = ["“Été” released under the “MIT” License", "“released” under the mit license’s", "𝒜𝒜 released𝒜 under𝒜 the mit license 𝒜𝒜", "released “under” “the” mit license"]
    found = rows(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    assert [found[i]["spans"] for i in range(4)] == ["mit:1:5:2", "mit:0:5:1", "mit:1:5:2", ""]


def test_fingerprints_estimate_likeness(docs):
    found = rows(fingerprints.compare_with_next(docs))
    made = texts()
    order = sorted(made, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, half = made[i] or "", len(made[i] or "") // 2
        assert found[i]["edited"] == text[: len(text) - half] + (made[after] or "")[:half]
    assert found[40]["fingerprint"] == found[3]["fingerprint"] and found[41]["near_next"] > 0.7


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = language_id.held_out(F.col("doc_id"))
    found = language_id.predict(docs.filter(out), language_id.train(docs.filter(~out)), ["doc_id", "lang"])
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()


def test_languages_with_only_long_texts_are_learned(spark):
    long = "der Fluss und die Ähre " * 1000
    made = [(i, long, "de") for i in range(4)] + [(i, "the river and the stone", "en") for i in range(4, 8)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train(table, most_bytes=30_000)
    assert model.languages == ["de", "en"]
    bits = model.score([b"und die", b"and the"])
    assert bits.argmin(axis=1).tolist() == [0, 1]


def test_texts_stay_if_no_language_can_be_learned(spark):
    made = [(1, "river stone", None), (2, "Ähre", None), (3, "12 34", None), (4, None, None), (5, "", None), (6, "1 木", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    assert set(rows(corpus_pipeline.known_language(spark, table, ""))) == {1, 2, 6}


def test_empty_tables_and_the_whole_pipeline(spark, docs):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "").checkpoint()
        assert "sequence_id" in table.columns
    empty, byte = docs.limit(0), tokenizer_file("byte_bpe_50k.json")
    assert token_counts.count_tokens(empty, byte).count() == fingerprints.compare_with_next(empty).count() == 0
