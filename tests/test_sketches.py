"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support.brute_force import grouped
from tests.support.compare import collect_dicts, sql_rows
from tradetrail.analytics import queries, sketches
from tradetrail.operators.sql import STAGED_TRANSACTIONS


@pytest.fixture(params=["large_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        """
        SELECT kind, if(kind = 'all', (SELECT min(filed_date) FROM form4_lake),
                date_trunc(if(kind = 'all', 'day', kind), filed_date)::DATE) AS start,
            count(*) AS row_count, count(DISTINCT owner_cik) AS owners,
            count(DISTINCT issuer_cik) AS issuers, count(DISTINCT accession_number) AS filings
        FROM (SELECT *, unnest(['month', 'quarter', 'all']) AS kind FROM form4_lake) GROUP BY 1, 2
        """,
    )
    estimates = collect_dicts(queries.approx_active_insiders(spark, data_dir))
    estimates_by_period = grouped(estimates, "period_kind", "period_start")
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        (estimate,) = estimates_by_period[expected["kind"], expected["start"]]
        assert estimate["row_count"] == expected["row_count"]
        for name in sketches.DISTINCT_COUNTS:
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_quantiles(spark, data_dir):
    measures = "price_per_share AS price, shares, shares * price_per_share AS value"
    trades = sql_rows(
        data_dir, f"SELECT transaction_code, {measures} FROM ({STAGED_TRANSACTIONS})"
    )
    estimates = collect_dicts(
        queries.approx_trade_quantiles(spark, data_dir).orderBy("per_mille")
    )
    assert len(estimates) == 2 * 3 * 5
    for (code, measure), rows in grouped(
        estimates, "transaction_code", "measure_name"
    ).items():
        raw_values = (
            trade[measure] for trade in trades if trade["transaction_code"] == code
        )
        values = sorted(value for value in raw_values if value is not None)
        assert [row["estimate"] for row in rows] == sorted(
            row["estimate"] for row in rows
        )
        for row in rows:
            min_rank = bisect_left(values, row["estimate"]) + 1
            max_rank = bisect_right(values, row["estimate"])
            target_rank = len(values) * row["per_mille"] / 1000
            tolerance = len(values) * 0.0005 + 1
            assert row["value_count"] == len(values)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_frequent_filers(spark, data_dir):
    rows = sql_rows(
        data_dir, "SELECT issuer_cik AS issuer, owner_cik AS owner FROM form4_lake"
    )
    exact_counts = Counter(filer for row in rows for filer in row.items())
    total = len(rows)
    estimates = queries.approx_frequent_filers(spark, data_dir).collect()
    frequent_filers = {
        filer for filer, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_filers <= {row[:2] for row in estimates}
    for kind, cik, estimate, total_rows in estimates:
        assert total_rows == total
        assert exact_counts[kind, cik] >= 0.001 * total
        assert estimate == pytest.approx(exact_counts[kind, cik], abs=0.001 * total)
