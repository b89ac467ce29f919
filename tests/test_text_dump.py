"""Lines of a text dump, good and damaged."""

from decimal import Decimal

from storefront.sources.text_dump import load_text_dump, parse_dump
from storefront import schemas
from storefront.sources import versions


def test_escapes_and_damaged_lines(spark):
    lines = [
        ("1\ta\\\\tb\\tc\\n\\r \t2.50", (1, "a\\tb\tc\n\r ", Decimal("2.50")), None),
        ("2\t\t\\N", (2, "", None), None),
        ("3\t\\\\N\t1", (3, "\\N", Decimal("1.00")), None),
        ("\\N\t\\\\\\\\\t-1", (None, "\\\\", Decimal("-1.00")), None),
        ("4\tx", None, "FIELD_COUNT"), ("4\tx\t1\t", None, "FIELD_COUNT"), ("", None, "FIELD_COUNT"),
        ("5x\tx\t1", None, "BAD_VALUE"), (" 5\tx\t1", None, "BAD_VALUE"), ("5\tx\t1.005", None, "BAD_VALUE"),
        ("5\t\\x\t1", None, "BAD_VALUE"), ("5\tx\t", None, "BAD_VALUE"), ("99999999999999999999\tx\t1", None, "BAD_VALUE"),
    ]
    schema = spark.createDataFrame([], "id bigint, name string, price decimal(18,2)").schema
    found = parse_dump(spark.createDataFrame([(line,) for line, *_ in lines], "value string"), schema).collect()
    assert [(r.line, r.row and tuple(r.row), r.reason) for r in found] == lines


def test_damaged_lines_are_kept_aside(spark, tmp_path):
    for name, schema in schemas.STATE_TABLES.items():
        (tmp_path / f"{name}.txt").write_text("\t".join(["\\N"] * len(schema)) + "\nbroken line\n")
    report = load_text_dump(spark, str(tmp_path), str(tmp_path / "shop")).collect()
    assert [tuple(row)[1:] for row in report] == [(2, 1, 1, 0)] * 7
    folder = versions.committed_attempt(spark, str(tmp_path / "shop"), 0)
    aside = spark.read.parquet(f"{folder}/quarantine.parquet").collect()
    assert {(row.line, row.reason) for row in aside} == {("broken line", "FIELD_COUNT")} and len(aside) == 7


def test_report_counts_what_is_published(spark, tmp_path):
    """Loading a committed version again changes nothing, so the report must not count the new dump."""
    for lines in ("", "broken line\n"):
        for name, schema in schemas.STATE_TABLES.items():
            (tmp_path / f"{name}.txt").write_text("\t".join(["\\N"] * len(schema)) + "\n" + lines)
        report = load_text_dump(spark, str(tmp_path), str(tmp_path / "shop")).collect()
        assert [tuple(row)[1:] for row in report] == [(1, 1, 0, 0)] * 7
