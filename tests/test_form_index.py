"""Test form index parsing and validation on synthetic data, some of it deliberately malformed."""

from pyspark.sql import functions as F

from tests.support.builders import LandingZoneBuilder, day, entry_line
from tests.support.compare import collect_sorted_tuples
from tradetrail.functions.links import index_path
from tradetrail.sources import form_index

PATH = "archive/data/7/0000000007-26-000001.txt"
JUNE_FIRST = day("2026-06-01")


def _parse_lines(spark, lines):
    landing = LandingZoneBuilder().index("2026-06-01", *lines).landing(spark)
    return {
        lines[row[0] - 1]: row[2:]
        for row in collect_sorted_tuples(form_index.parse_entries(landing.lines))
    }


def _validate_fetches(spark, builder):
    landing = builder.landing(spark)
    return form_index.with_current_flag(
        form_index.validate_fetches(landing.fetches, landing.lines)
    )


def test_parses_fields_from_right_to_left(spark):
    expected = {
        f"4    GROWTH FUND 2019   55  20260601 {PATH}": ("4", "GROWTH FUND 2019", 55),
        f"SC 13G/A  Two  Spaces 007 20260601 {PATH}  ": ("SC 13G/A", "Two  Spaces", 7),
        f"4  Émile\tØrn　 9\t20260601\t{PATH}\r": ("4", "Émile\tØrn", 9),
        f"4  A 1 20250101 archive/x 2 20260601 {PATH}": (
            "4",
            "A 1 20250101 archive/x",
            2,
        ),
        f"4  $1 \\ {'9' * 18} 20260601 {PATH}": ("4", "$1 \\", 10**18 - 1),
    }
    parsed = _parse_lines(spark, list(expected))
    assert parsed == {
        line: (*fields, JUNE_FIRST, PATH) for line, fields in expected.items()
    }


def test_skips_headers_and_malformed_lines(spark):
    lines = [
        "",
        "Form Type   Company Name   CIK   Date Filed  File Name",
        "-" * 80,
        f" 4   INDENTED  1  20260601  {PATH}",
        f"4 ONE SPACE 1 20260601 {PATH}",
        f"4     1  20260601  {PATH}",
        f"4   LONG CIK  {'9' * 19}  20260601  {PATH}",
        f"4   OTHER DIGITS  ١٢  20260601  {PATH}",
        f"4   TRAILER  1  20260601  {PATH} x",
        "4   TORN  1  20260601  archive/",
        f"\t4\t1\t20260601\t{PATH}\tLOOKS PARSED",
    ]
    assert _parse_lines(spark, lines) == {}


def test_handles_very_long_lines(spark):
    lines = [
        "word " * 300_000,
        "4  name" + " " * 1_000_000 + "x",
        "4  " + "12345678 " * 100_000,
    ]
    assert _parse_lines(spark, lines) == {}


def test_invalid_dates_parse_as_null(spark):
    dates = ["20260230", "20261301", "00000101", "20240229"]
    parsed = _parse_lines(spark, [entry_line("a", date=date) for date in dates])
    assert [fields[3] for fields in parsed.values()] == [
        None,
        None,
        None,
        day("2024-02-29"),
    ]


def test_first_matching_validation_rule_takes_precedence(spark):
    entry = entry_line("a")
    bad_date_entry = entry_line("b", form="8-K", date="20261399")
    cases = [
        (403, [entry], "absent", 1),
        (404, [], "absent", 0),
        (503, ["<html>"], "http_error", 0),
        (200, ["<!doctype html>", "<HtMl>", bad_date_entry], "html", 1),
        (200, ["x" * 494, "<html>", entry], "html", 1),
        (200, ["x" * 495, "<html>", entry], "ok", 1),
        (200, [""] * 495 + ["<html>"], "html", 0),
        (200, [""] * 496 + ["<html>"], "no_rows", 0),
        (200, [entry, bad_date_entry], "bad_date", 2),
        (200, ["Form Type"], "no_rows", 0),
        (200, ["", "  \t"], "ok", 0),
        (200, [], "ok", 0),
    ]
    builder = LandingZoneBuilder()
    for status, lines, _, _ in cases:
        builder.index("2026-06-01", *lines, status=status)
    actual = collect_sorted_tuples(
        _validate_fetches(spark, builder), "fetch_id", "verdict", "entry_count"
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_later_invalid_fetch_does_not_replace_valid_fetch(spark):
    builder = (
        LandingZoneBuilder()
        .index("2026-06-01", at=5)
        .index("2026-06-01", at=5)
        .index("2026-06-01", at=4)
    )
    builder.index("2026-06-01", "<html>Slow down", at=9).index("2026-06-02", status=500)
    validated_df = _validate_fetches(spark, builder)
    assert collect_sorted_tuples(validated_df.filter("is_current"), "fetch_id") == [
        (2,)
    ]
    assert collect_sorted_tuples(
        form_index.get_rejected_files(validated_df),
        "fetch_id",
        "reason",
        "opening_text",
    ) == [
        (4, "html", "<html>Slow down"),
        (5, "http_error", ""),
    ]


def test_ownership_entries_derive_filing_dir_from_path(spark):
    other_forms = [
        entry_line("no", form=form) for form in ("424B2", "S-4/A", "4/a", "40-F")
    ]
    builder = LandingZoneBuilder().index(
        "2026-06-01",
        entry_line("07-26-1", cik=555),
        entry_line("07-26-2.txt", form="4/A"),
        "4   NO FOLDER  1  20260601  archive/x-1",
        *other_forms,
    )
    entries = form_index.extract_ownership_entries(
        builder.landing(spark).lines, _validate_fetches(spark, builder)
    )
    assert collect_sorted_tuples(entries, "accession_number", "filing_dir") == [
        ("07-26-1", "/archive/data/1/07261"),
        ("07-26-2.txt", "/archive/data/1/07262.txt"),
        ("x-1", None),
    ]


def test_index_path_includes_quarter(spark):
    paths = [index_path(F.lit(day(date))) for date in ("2026-03-31", "2026-10-01")]
    assert tuple(spark.range(1).select(*paths).first()) == (
        "/archive/daily-index/2026/QTR1/form.20260331.idx",
        "/archive/daily-index/2026/QTR4/form.20261001.idx",
    )
