"""Tests for market downloads and snapshot refresh. Inputs are synthetic; most are deliberately invalid."""

from tests.support.builders import day, make_dataframe, market_csv, responses
from tests.support.compare import collect_sorted_tuples
from tradetrail.operators.staging import market_returns
from tradetrail.plans.market_refresh import refresh_market
from tradetrail.sources.market import validate_downloads, parse_closes

HEADER = "observation_date,SP500"


def _downloads(spark, *bodies):
    return make_dataframe(spark, "market_fetches", responses("download_id", bodies))


def test_parses_closes_by_header_and_drops_holidays(spark):
    body = (
        'note,"SP500",observation_date\r\n"a, b", 10.5 ,2026-01-02\r\n\r\n'
        ',.,2026-01-05\r\n, ,never\r\n,"1e2",2026-01-06,extra'
    )
    closes_df = parse_closes(_downloads(spark, body))
    assert collect_sorted_tuples(closes_df, "observation_date", "close_level") == [
        (day("2026-01-02"), 10.5),
        (day("2026-01-06"), 100.0),
    ]


def test_malformed_downloads_are_marked_unreadable(spark):
    bad_records = [
        "2026-01-02",
        " ",
        "2026-02-30,1",
        " 2026-01-02,1",
        "2026-01-02,1x",
        ",1",
    ]
    bodies = [None, "", "<html>", "observation_date,sp500\n", f"\n{HEADER}\n"]
    bodies += [market_csv(1000) + record for record in bad_records]
    validated_df = validate_downloads(_downloads(spark, *bodies)).drop(
        "download_id", "fetched_at"
    )
    assert collect_sorted_tuples(validated_df) == [
        ("unreadable", None, None, None)
    ] * len(bodies)


def test_download_requires_at_least_1000_closes(spark):
    bodies = [HEADER, market_csv(999), market_csv(998) + "2020-01-01,5\n2020-01-01,6"]
    assert collect_sorted_tuples(
        validate_downloads(_downloads(spark, *bodies)).drop("fetched_at")
    ) == [
        (0, "too_short", 0, 0, None),
        (1, "too_short", 999, 0, day("2022-09-25")),
        (2, "ok", 1000, 1, day("2020-01-01")),
    ]


def test_latest_valid_download_overwrites_snapshot(spark, workspace):
    refresh_market(workspace, _downloads(spark, market_csv(1200, first="2010-01-01")))
    downloads_df = _downloads(
        spark, market_csv(1100), market_csv(1000, level=7), market_csv(5), None
    )
    for _ in range(2):
        accepted = refresh_market(workspace, downloads_df)
        closes = collect_sorted_tuples(workspace.market_closes.read())
        assert (accepted.close_count, accepted.through_date) == (
            1000,
            day("2022-09-26"),
        )
        assert (len(closes), closes[0]) == (1000, (day("2020-01-01"), 7.0))
        assert collect_sorted_tuples(
            workspace.refused_downloads.read(), "download_id", "verdict"
        ) == [
            (2, "too_short"),
            (3, "unreadable"),
        ]


def test_snapshot_is_unchanged_without_valid_download(spark, workspace):
    refresh_market(workspace, _downloads(spark, market_csv(1000)))
    assert refresh_market(workspace, _downloads(spark, market_csv(999))) is None
    assert workspace.market_closes.read().count() == 1000


def test_returns_are_computed_across_date_gaps(spark):
    levels = {
        "2019-12-31": 100.0,
        "2024-01-02": 150.0,
        "2024-01-05": 0.0,
        "2025-01-02": 5.0,
    }
    rows = [
        {"observation_date": day(date), "close_level": level}
        for date, level in levels.items()
    ]
    returns = collect_sorted_tuples(
        market_returns(make_dataframe(spark, "market_closes", rows))
    )
    assert [daily_return for _, _, daily_return in returns] == [None, 0.5, -1.0, None]
