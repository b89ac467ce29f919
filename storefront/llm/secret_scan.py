"""Find passwords, access keys and other secrets in texts.

Secrets with a known look are found by patterns. Others are found by being
random: a long run of letters and digits counts as a secret if nothing
distinguishes it from symbols drawn at random from its encoding. Three tests
look at each such string:

* chi-squared: is every symbol of the encoding equally frequent?
* runs: do symbols of the lower and upper half of the encoding alternate as often as chance has it?
* serial correlation: does a symbol tell anything about the next one?

Their p-values become one by Fisher's method. The strings of the whole table
are then judged together: among those set aside as not random, at most
``LOST`` are expected to be random after all (Benjamini and Hochberg's
control of false discoveries). Short strings give weaker evidence than long
ones, so each range of lengths has a threshold of its own.

All of it is made of DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.texts import read_table
from storefront.session import ensure_checkpoint_dir

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Secrets of a known look.
PATTERNS = (("assign", ASSIGNED), ("access", "AKIA[A-Z0-9]{14,}"), ("hex", "[0-9a-f]{16,}"))
#: Fewest characters of a value given to a name. A shorter one is no secret, and what it covers is no part of another.
SHORTEST_VALUE = 12
RANDOM = "random"

#: Strings tested for randomness. They need a letter and a digit: of random ones, under 2 in 100 lack either.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings with the pattern of their strings. The first that fits is taken.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
    ("^[A-Z2-7]+$", UPPER + DIGITS[2:8]),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS),
    ("^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("", UPPER + LOWER + DIGITS + "-_"),
)
#: Upper ends of the ranges of lengths that share a threshold.
LENGTHS = (24, 32, 48, 64, 128)
LOST = 0.05
SMALLEST_P = 1e-12
#: Steps of the logarithm to which p-values are rounded up when they are ranked.
STEP = 0.01
#: Entries that are summed one after the other in ``running_totals``.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each entry of an array, built in blocks so that long arrays stay cheap."""
    last = lambda sums: F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))

    def in_order(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda sums, x: F.concat(sums, F.array(last(sums) + x)))

    def whole(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda start: in_order(F.slice(values, start, BLOCK)))
        return let(blocks, lambda blocks: let(
            in_order(F.transform(blocks, last)),
            lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.transform(
                block, lambda x: x + F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            ))),
        ))

    return let(numbers, whole)


def spans(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` from left to right, with ``start`` and ``end`` in characters and the ``found`` text."""

    def located(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        steps = let(between, lambda pieces: F.transform(found, lambda match, i: F.char_length(F.get(pieces, i)) + F.char_length(match)))
        return let(running_totals(steps), lambda ends: F.transform(found, lambda match, i: F.struct(
            (F.get(ends, i) - F.char_length(match)).alias("start"), F.get(ends, i).alias("end"), match.alias("found")
        )))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (rational approximation, error below 2e-7)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    series = reduce(lambda sum, c: (sum + c) * t, (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592), F.lit(0.0))
    half = series * F.exp(-x * x) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def chi_squared_p(found: Column, alphabet: Column) -> Column:
    """How often random strings are at least as uneven in their use of the symbols."""
    n, symbols = F.char_length(found), F.char_length(alphabet)
    counts = F.transform(F.split(alphabet, ""), lambda symbol: n - F.char_length(F.replace(found, symbol, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda sum, c: sum + c.cast("double") * c)
    spread = (squares * symbols / n - n) / (symbols - 1)
    # The cube root of a chi-squared variable is close to normal.
    deviation = 2 / (9 * (symbols - 1))
    return upper_tail((F.cbrt(spread) - (1 - deviation)) / F.sqrt(deviation))


def runs_p(found: Column, alphabet: Column) -> Column:
    """How often random strings change at least as unusually often or seldom between the halves of the alphabet."""
    half = F.floor(F.char_length(alphabet) / 2).cast("int")
    halves = F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), F.char_length(alphabet) - half))
    n = F.char_length(found).cast("double")

    def test(bits: Column) -> Column:
        changes = sum(n - F.char_length(F.replace(bits, F.lit(pair), F.lit(""))) for pair in ("01", "10")) / 2
        ones = n - F.char_length(F.replace(bits, F.lit("1"), F.lit("")))
        both = 2 * ones * (n - ones)
        expected = both / n + 1
        variance = both * (both - n) / (n * n * (n - 1))
        return F.when(variance > 0, 2 * upper_tail(F.abs(changes + 1 - expected) / F.sqrt(variance))).otherwise(SMALLEST_P)

    return let(F.call_function("translate", found, alphabet, halves), test)


def serial_p(found: Column, alphabet: Column) -> Column:
    """How often neighbouring symbols of random strings are at least as correlated."""
    n = F.char_length(found).cast("double")
    numbers = F.transform(F.split(found, ""), lambda symbol: F.instr(alphabet, symbol).cast("double"))

    def test(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda sum, x: sum + x)
        return let(total / n, lambda mean: let(
            F.aggregate(
                values,
                F.struct(F.lit(0.0).alias("before"), F.lit(0.0).alias("products"), F.lit(0.0).alias("squares")),
                lambda s, x: F.struct(
                    (x - mean).alias("before"),
                    (s["products"] + s["before"] * (x - mean)).alias("products"),
                    (s["squares"] + (x - mean) * (x - mean)).alias("squares"),
                ),
            ),
            # Neighbours in a random order have an expected correlation of -1 / n.
            lambda s: F.when(s["squares"] > 0, 2 * upper_tail(F.abs(s["products"] / s["squares"] + 1 / n) * F.sqrt(n)))
            .otherwise(SMALLEST_P),
        ))

    return let(numbers, test)


def randomness(found: Column) -> Column:
    """The combined p-value of the three tests under the encoding that fits ``found``."""

    def combined(alphabet: Column) -> Column:
        tests = [test(found, alphabet) for test in (chi_squared_p, runs_p, serial_p)]
        logs = [F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(SMALLEST_P))) for p in tests]
        return let(-(logs[0] + logs[1] + logs[2]), lambda x: F.exp(-x) * (1 + x + x * x / 2))

    return let(F.coalesce(*[F.when(found.rlike(pattern), F.lit(alphabet)) for pattern, alphabet in ENCODINGS]), combined)


def length_range(found: Column) -> Column:
    return reduce(lambda range, end: range + (F.char_length(found) > end).cast("int"), LENGTHS, F.lit(0))


def thresholds(tested: DataFrame, lost: float = LOST) -> dict[int, float]:
    """For each range of lengths, the largest p-value at which a string is set aside as not random.

    p-values are rounded up to steps, so only a count for each range and step
    is gathered: at most ``-log(SMALLEST_P) / STEP`` rows for each range.
    """
    step = F.floor(-F.log(F.greatest("p", F.lit(SMALLEST_P))) / STEP)
    counts = tested.groupBy("range", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    in_range = Window.partitionBy("range")
    ranked = counts.select(
        "range", F.exp(-F.col("step") * STEP).alias("p"),
        F.sum("n").over(in_range.orderBy(F.col("step").desc())).alias("rank"), F.sum("n").over(in_range).alias("all"),
    )
    found = ranked.filter(F.col("p") <= lost * F.col("rank") / F.col("all")).groupBy("range").agg(F.max("p").alias("p"))
    return {row["range"]: row["p"] for row in found.collect()}


def written(found: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def known_secrets(text: Column, number: int) -> Column:
    """The secrets that look like one of ``PATTERNS``."""
    kind, pattern = PATTERNS[number]
    found = spans(text, pattern)
    if kind == "assign":
        found = F.filter(found, lambda x: F.char_length(F.regexp_extract(x["found"], pattern, 1)) >= SHORTEST_VALUE)
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs``, from its ``text``; rows are neither moved nor merged.

    Returns ``doc_id``, the number of secrets of each known look (``n_assign``:
    a value given to a name like password; ``n_access``: an access key;
    ``n_hex``: hexadecimal digits), ``base_spans`` with these, and ``spans``
    that also has the strings found to be random. Spans are written as
    ``kind:start:end`` in characters, the end exclusive, ordered by start and
    then kind. One string can appear under several kinds. A null text counts
    as an empty one and has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    kinds = [kind for kind, _ in PATTERNS] + [RANDOM]
    known = [known_secrets(text, i) for i in range(len(PATTERNS))]
    mixed = F.filter(spans(text, CANDIDATE), lambda x: x["found"].rlike("[0-9]") & x["found"].rlike("[A-Za-z]"))
    tested = F.transform(mixed, lambda x: F.struct(
        x["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), x["end"].alias("end"),
        length_range(x["found"]).alias("range"), randomness(x["found"]).alias("p"),
    ))
    found = docs.select("doc_id", *[found.alias(kind) for kind, found in zip(kinds, known)], tested.alias("tested")).checkpoint()

    limits = thresholds(found.select(F.inline("tested")))
    limit = lambda x: F.coalesce(*[F.when(x["range"] == range, p) for range, p in limits.items()], F.lit(-1.0))
    random = F.transform(
        F.filter("tested", lambda x: x["p"] > limit(x)),
        lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")),
    )
    base = F.concat(*kinds[:-1])
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds[:-1]],
        written(F.sort_array(base), kinds).alias("base_spans"), written(F.sort_array(F.concat(base, random)), kinds).alias("spans"),
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """The secrets of every document."""
    found = scan_secrets(read_table(spark, source, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
