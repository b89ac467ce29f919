"""Load shop tables from a text dump: one line for each row, fields between tabs.

Null is written ``\\N``. A backslash, tab, newline or carriage return inside a
value is written as a backslash and a backslash, t, n or r. Lines that do not
fit are set aside with the reason, so one damaged line never ends a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront import schemas
from storefront.sources import versions
from storefront.sources.tables import read_table

FIELD_COUNT, BAD_VALUE = "FIELD_COUNT", "BAD_VALUE"
#: Fractional digits read from a decimal to see whether it has more than its type holds.
DECIMAL_CHECK = "decimal(38,12)"


def unescaped(field: Column) -> Column:
    """The value written in a field; null for ``\\N`` and for a backslash that starts nothing known."""
    pieces = F.split(field, r"\\\\", -1)
    plain = F.transform(pieces, lambda piece: reduce(
        lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")), piece
    ))
    broken = F.exists(pieces, lambda piece: piece.rlike(r"\\(?![tnr])"))
    return F.when(~F.contains(field, F.lit("\\")), field).when(~broken, F.array_join(plain, "\\"))


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``, null if it is not exactly one."""
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    exact = text == F.trim(text)
    if isinstance(kind, T.DecimalType):
        exact = exact & (value == text.try_cast(DECIMAL_CHECK))
    return F.when(exact, value)


def parse_dump(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``line``, its ``row`` (a struct of ``schema``) and the ``reason`` why it has none.

    ``lines`` has one line in ``value``. The reason is FIELD_COUNT if a line has
    too few or too many fields, and BAD_VALUE if a value does not fit its type.
    """
    fields = lines.select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("fields"))
    counted = F.size("fields") == len(schema)
    raw = [F.get("fields", F.lit(i)) for i in range(len(schema))]
    values = [typed(unescaped(text), field.dataType).alias(field.name) for text, field in zip(raw, schema)]
    parsed = fields.select("line", "fields", counted.alias("counted"), F.struct(*values).alias("row"))
    misfit = [F.col(f"row.`{field.name}`").isNull() & (text != "\\N") for text, field in zip(raw, schema)]
    reason = F.when(~F.col("counted"), FIELD_COUNT).when(reduce(lambda a, b: a | b, misfit), BAD_VALUE)
    return parsed.select("line", reason.alias("reason"), "row").withColumn("row", F.when(F.col("reason").isNull(), F.col("row")))


def load_text_dump(spark: SparkSession, folder: str, root: str, version: int = 0) -> DataFrame:
    """Load ``<folder>/<table>.txt`` for every shop table and publish them as typed tables under ``root``.

    The published version also has ``quarantine``, with the table, full text and
    reason of each line set aside. Returns one row per table: ``lines``,
    ``loaded``, ``quarantined`` and ``text_chars``, the characters of all text
    that was loaded.
    """
    tables, aside = {}, []
    for name, schema in schemas.STATE_TABLES.items():
        parsed = parse_dump(spark.read.text(f"{folder}/{name}.txt", lineSep="\n"), schema)
        tables[name] = parsed.where(F.col("reason").isNull()).select("row.*")
        aside.append(parsed.where(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "line", "reason"))
    published = versions.publish(spark, {**tables, "quarantine": reduce(DataFrame.unionByName, aside)}, root, version)
    return load_report(spark, published)


def load_report(spark: SparkSession, published: str) -> DataFrame:
    """What a published load holds, counted in its typed tables and its quarantine."""
    loaded = []
    for name, schema in schemas.STATE_TABLES.items():
        texts = [F.coalesce(F.char_length(f.name), F.lit(0)) for f in schema if isinstance(f.dataType, T.StringType)]
        chars = reduce(lambda a, b: a + b, texts, F.lit(0)).cast("bigint")
        loaded.append(read_table(spark, published, name).agg(
            F.count(F.lit(1)).alias("loaded"), F.coalesce(F.sum(chars), F.lit(0)).alias("text_chars")
        ).select(F.lit(name).alias("table_name"), "*"))
    aside = spark.read.parquet(f"{published}/quarantine.parquet").groupBy("table_name").agg(F.count(F.lit(1)).alias("_aside"))
    quarantined = F.coalesce("_aside", F.lit(0))
    return reduce(DataFrame.unionByName, loaded).join(aside, "table_name", "left").select(
        "table_name", (F.col("loaded") + quarantined).alias("lines"), "loaded", quarantined.alias("quarantined"), "text_chars"
    )
