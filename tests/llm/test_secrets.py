"""Secrets against a plain scan; all credentials here are made up for the test."""

import os
import random
import re
import string

from storefront.llm.secret_scan import chi_squared_p, runs_p, scan_secrets, serial_p, spans, upper_tail
from pyspark.sql import functions as F

NAMES = "(?ai:password|passwd|secret|token|api_?key)"
KINDS = (
    ("assign", re.compile(NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
)


def plain(text):
    found, counts = [], []
    for i, (kind, pattern, group, least) in enumerate(KINDS):
        matches = [m for m in pattern.finditer(text or "") if len(m[group]) >= least]
        counts.append(len(matches))
        found += [(m.start(), i, m.end(), kind) for m in matches]
    return (*counts, ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)))


def test_known_looks(spark):
    rnd = random.Random(3)
    pieces = ["token", "=", " ", '"', "'", ":", "AKIA", "ABCDEFGHIJKLMN", "deadbeef01", "é", "😀", "secret", "API_KEY", "x", "-", "\n"]
    texts = ["password: token = abcdefghijklmnop", "token==aaaaaaaaaaaaaaa", "", None, "AKIA" * 9 + "0123456789abcdef" * 3]
    texts += ["".join(rnd.choices(pieces, k=60)) for _ in range(300)]
    # A long text with thousands of matches, more than one block of positions.
    texts.append("".join(rnd.choices(pieces, k=60_000)))
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 1)], "doc_id long, text string, tested int")
    found = {row["doc_id"]: row for row in scan_secrets(frame).collect()}
    assert found[None]["spans"] == ""
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:5] == plain(text), text
        assert set(found[i]["base_spans"].split(",")) - {""} <= set(found[i]["spans"].split(","))


def test_all_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(source)
    texts = {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}
    assert {row["doc_id"]: tuple(row)[1:5] for row in scan_secrets(docs).collect()} == {k: plain(t) for k, t in texts.items()}


def test_random_strings_are_found_and_words_left(spark):
    rnd = random.Random(5)
    alphabets = [string.ascii_letters + string.digits, string.hexdigits[:16], string.ascii_letters + string.digits + "+/"]
    words = "annual report of revenue growth and customer satisfaction in the region number page section chapter version update".split()
    rows = []
    for i in range(3000):
        if i % 3:
            made = "1"
            while len(made) < 32:
                made += rnd.choice("_-") + rnd.choice([*words, str(rnd.randint(1, 2025))])
        else:
            made = "".join(rnd.choices(alphabets[i // 3 % 3], k=40))
        rows.append((i, f"see {made} there"))
    hits = {row["doc_id"] for row in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if "random" in row["spans"]}
    found = sum(i % 3 == 0 for i in hits)
    assert found >= 900, found
    assert len(hits) - found <= 200, len(hits) - found


def test_p_values_are_even_for_random_strings(spark):
    """A tenth of random strings should have a p-value below a tenth, and so on."""
    rnd, alphabet = random.Random(7), string.digits + "abcdef"
    rows = [("".join(rnd.choices(alphabet, k=64)),) for _ in range(4000)]
    tests = [test(F.col("s"), F.lit(alphabet)) for test in (chi_squared_p, runs_p, serial_p)]
    values = spark.createDataFrame(rows, "s string").select(*tests).collect()
    for column in zip(*values):
        for share in (0.1, 0.5, 0.9):
            assert abs(sum(p < share for p in column) / len(column) - share) < 0.06
    assert abs(spark.range(1).select(upper_tail(F.lit(1.96))).first()[0] - 0.025) < 1e-4


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert spark.range(1).select(spans(F.lit(""), "a+")).first()[0] == []
