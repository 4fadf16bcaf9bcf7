"""Tests for amendment resolution, the plausibility filter, both marts and their data quality checks."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import day, lake, trade
from tests.support.compare import collect_sorted_tuples
from tradetrail.functions.trades import is_priced_trade
from tradetrail.operators import checks, marts, staging


def _amendment(accession="A-2", **changes):
    return trade(accession, filed="2026-03-09", is_amendment=True, **changes)


def _standing(spark, *rows):
    return collect_sorted_tuples(
        staging.resolve_amendments(lake(spark, *rows)), "accession_number"
    )


def _clean_transactions(spark, *rows):
    return staging.clean_transactions(lake(spark, *rows))


def test_removes_duplicates(spark):
    assert _standing(spark, trade(), trade(), trade()) == [("A-1",)]


def test_amendment_takes_precedence_over_later_original(spark):
    assert _standing(
        spark, trade(), _amendment(), trade("A-3", filed="2027-01-04")
    ) == [("A-2",)]


def test_originals_are_deduplicated_to_latest_filing(spark):
    later_trades = [
        trade(accession, filed="2026-03-03") for accession in ("A-2", "A-3")
    ]
    assert _standing(spark, trade("A-9"), *later_trades) == [("A-3",)]


@pytest.mark.parametrize(
    "correction", [{"transaction_code": "p"}, {"transaction_date": day("2026-03-01")}]
)
def test_amendment_with_different_code_or_date_keeps_original(spark, correction):
    assert _standing(spark, trade(), _amendment(**correction)) == [("A-1",), ("A-2",)]


def test_partial_amendment_keeps_unmatched_original_rows(spark):
    assert _standing(spark, trade(), trade(transaction_seq=1), _amendment()) == [
        ("A-1",),
        ("A-2",),
    ]


def test_implausible_amendment_still_supersedes_original(spark):
    assert _clean_transactions(
        spark, trade(), _amendment(price_per_share=3e6)
    ).isEmpty()


def test_values_at_threshold_are_plausible(spark):
    cases = [
        (100.0, 10000.0, False),
        (100.0, 10000.01, True),
        (99.9, 2e6, False),
        (None, 2e6, False),
        (None, 2e6 + 1, True),
        (2e9, 10.0, False),
        (2e9, 10.01, True),
        (1e15, None, False),
    ]
    rows = [
        trade(transaction_seq=seq, shares=shares, price_per_share=price)
        for seq, (shares, price, _) in enumerate(cases)
    ]
    staged_df = staging.staged_transactions(lake(spark, *rows))
    flags = collect_sorted_tuples(staged_df, "transaction_seq", "is_implausible")
    assert [flag for _, flag in flags] == [flag for _, _, flag in cases]


def test_flows_count_priced_open_market_trades_only(spark):
    clean_df = _clean_transactions(
        spark,
        trade(),
        trade(transaction_seq=1, price_per_share=0.0),
        trade(owner_cik=101, shares=None),
        trade(owner_cik=102, price_per_share=None),
        trade(owner_cik=103, transaction_code="G"),
        trade(issuer_cik=2, transaction_code="S"),
        trade(issuer_cik=3, price_per_share=None),
    )
    assert collect_sorted_tuples(
        marts.insider_flows(clean_df), "issuer_cik", *marts.FLOW_MEASURES
    ) == [
        (1, 1000.0, None, 1000.0, 2, 0),
        (2, None, 1000.0, -1000.0, 0, 1),
    ]


def test_flags_all_buys_on_first_plausible_buy_date(spark):
    clean_df = _clean_transactions(
        spark,
        trade("implausible", "2026-01-05", price_per_share=3e6),
        trade("grant", "2026-01-06", transaction_code="A"),
        trade("unpriced", "2026-01-07", price_per_share=None),
        trade("same day", "2026-01-07", transaction_seq=1),
        trade("sale", "2026-01-07", transaction_code="S"),
        trade("later", "2026-01-08"),
        trade("other issuer", "2026-01-09", issuer_cik=2),
    )
    first_buys_df = marts.owner_transactions(clean_df).filter("is_first_buy")
    assert collect_sorted_tuples(first_buys_df, "accession_number") == [
        ("other issuer",),
        ("same day",),
        ("unpriced",),
    ]


def test_owner_role_uses_highest_priority_relationship(spark):
    cases = [
        ({"is_officer": True, "officer_title": "CFO"}, "CFO"),
        ({"is_officer": True}, "Officer"),
        ({"is_ten_percent_owner": True, "officer_title": "CFO"}, "Director"),
        ({"is_director": False, "is_ten_percent_owner": True}, "10% owner"),
        ({"is_director": False}, "Other"),
    ]
    clean_df = _clean_transactions(
        spark, *(trade(owner_cik=n, **fields) for n, (fields, _) in enumerate(cases))
    )
    roles = collect_sorted_tuples(
        marts.owner_transactions(clean_df), "owner_cik", "owner_role"
    )
    assert [role for _, role in roles] == [role for _, role in cases]


def test_latest_clean_date_ignores_superseded_trades(spark):
    lake_df = lake(
        spark, trade(), _amendment(price_per_share=None), trade("old", "2020-01-06")
    )
    assert staging.get_latest_clean_date(lake_df, is_priced_trade()) == day(
        "2020-01-06"
    )
    assert staging.get_latest_clean_date(lake(spark), is_priced_trade()) is None


def test_first_buy_check_reports_each_violation_type(spark):
    histories = {
        1: ["P1*", "P1*", "P2", "S1"],
        2: ["P1", "P2"],
        3: ["P1*", "P2*"],
        4: ["P1*", "P1"],
        5: ["S1*"],
    }
    rows = [
        trade(spec, f"2026-03-0{spec[1]}", owner_cik=owner, transaction_code=spec[0])
        for owner, trade_specs in histories.items()
        for spec in trade_specs
    ]
    flagged_df = lake(spark, *rows).withColumn(
        "is_first_buy", F.col("accession_number").endswith("*")
    )
    assert collect_sorted_tuples(
        checks.first_buy_violations(flagged_df), "owner_cik", "violation"
    ) == [
        (2, "bad_p_flagging"),
        (2, "earliest_p_not_flagged"),
        (3, "bad_p_flagging"),
        (4, "earliest_p_not_flagged"),
        (5, "non_p_flagged"),
    ]
    checks.validate_first_buys(flagged_df.filter("owner_cik = 1"))
    with pytest.raises(checks.DataTestFailure, match="non_p_flagged"):
        checks.validate_first_buys(flagged_df.filter("owner_cik = 5"))
