"""Compare landing zone queries that have no SQL equivalent with Python reference results."""

import datetime as dt
import math
import re
from collections import Counter
from itertools import chain, combinations
from tempfile import TemporaryDirectory

import pytest

from tests.support import brute_force
from tests.support.brute_force import ExpectedIngestion, grouped
from tests.support.builders import write_tables
from tests.support.compare import assert_rows, sql_rows
from tests.support.running import run_per_param_concurrently
from tradetrail.analytics import queries as analytics
from tradetrail.analytics.sql import SIMILAR_OWNER_NAMES
from tradetrail.operators.marts import FLOW_MEASURES
from tradetrail.operators.sql import CLEAN_ROWS, INSIDER_FLOWS, OWNER_TRANSACTIONS
from tradetrail.plans import queries as plans
from tradetrail.sources import queries as sources
from tradetrail.streaming import queries as streaming
from tradetrail.streaming.sql import CLUSTER_SPELLS, DAILY_FLOWS

REFERENCE_IMPLEMENTATIONS = {}


def register_reference(query):
    """Register a function that computes a query's expected rows from an `ExpectedIngestion`."""
    return lambda function: REFERENCE_IMPLEMENTATIONS.setdefault(query, function)


def _count_filings(rows):
    return len({row["accession_number"] for row in rows})


@register_reference(sources.validate_documents)
def verdicts(landed):
    return [document for document in landed.documents if document["http_status"] == 200]


@register_reference(sources.parse_ownership_xml)
def headers(landed):
    return [document | document["header"] for document in landed.valid]


@register_reference(sources.flatten_transactions)
def transactions(landed):
    return [
        document | line
        for document in landed.valid
        for line in document["transactions"]
    ]


@register_reference(sources.derivative_transactions)
def derivatives(landed):
    return [
        document | line for document in landed.valid for line in document["derivatives"]
    ]


def _owner_rows(landed):
    return [
        document
        | document["header"]
        | owner
        | {"owner_seq": seq, "owner_count": len(document["owners"])}
        | ({"owner_cik": 0} if owner["owner_cik"] is brute_force.INVALID else {})
        for document in landed.valid
        for seq, owner in enumerate(document["owners"])
    ]


@register_reference(sources.reporting_owners)
def reporting_owners(landed):
    return _owner_rows(landed)


def _joint_filer_pairs(landed):
    documents = grouped(_owner_rows(landed), "document_id").values()
    owner_sets = [
        {owner["owner_cik"] for owner in owners} - {0} for owners in documents
    ]
    return [pair for owner_ciks in owner_sets for pair in combinations(owner_ciks, 2)]


@register_reference(analytics.independent_cluster_spells)
def independent_spells(landed):
    matches = sql_rows(landed.data_dir, SIMILAR_OWNER_NAMES)
    edges = _joint_filer_pairs(landed) + [
        (r["owner_cik_a"], r["owner_cik_b"]) for r in matches
    ]
    group_ids = {
        cik: min(group)
        for cik, group in brute_force.connected_components(edges).items()
    }
    trades = grouped(
        sql_rows(landed.data_dir, CLEAN_ROWS), "issuer_cik", "transaction_code"
    )
    spells = sql_rows(landed.data_dir, CLUSTER_SPELLS)
    for spell in spells:
        buyers = {
            group_ids.get(row["owner_cik"], row["owner_cik"])
            for row in trades[spell["issuer_cik"], "P"]
            if spell["spell_start"] <= row["transaction_date"] <= spell["spell_end"]
        }
        spell |= {"independent_buyers": len(buyers), "is_independent": len(buyers) > 1}
    assert any(spell["independent_buyers"] < spell["buyers"] for spell in spells)
    return spells


@register_reference(analytics.joint_filer_groups)
def joint_filer_groups(landed):
    pairs = _joint_filer_pairs(landed)
    partners = brute_force.build_adjacency(pairs)
    expected = [
        dict(
            owner_cik=cik,
            partners=len(partners[cik]),
            group_id=min(group),
            group_size=len(group),
        )
        for cik, group in brute_force.connected_components(pairs).items()
    ]
    assert expected
    return expected


@register_reference(sources.footnoted_prices)
def footnoted_prices(landed):
    return [
        document
        | line
        | {"note_seq": seq, "footnote_id": footnote_id}
        | {"footnote_text": document["footnotes"].get(footnote_id) or None}
        for document in landed.valid
        for line in document["transactions"]
        for seq, footnote_id in enumerate(line["notes"])
    ]


@register_reference(sources.resolve_filings)
def resolved_entries(landed):
    return landed.entries


@register_reference(sources.skipped_filings)
def skipped_filings(landed):
    return [e | {"reason": e["outcome"]} for e in landed.entries if e["is_skipped"]]


@register_reference(sources.index_coverage)
def index_coverage(landed):
    def classify(entry):
        if entry["outcome"] != "valid":
            return "skipped" if entry["is_skipped"] else "fetch_errors"
        if entry["document"]["transactions"]:
            return "with_transactions"
        return (
            "derivative_only" if entry["document"]["derivatives"] else "holdings_only"
        )

    expected = []
    for date, entries in grouped(landed.entries, "index_date").items():
        filings = grouped(entries, "accession_number").values()
        row = Counter(
            classify(min(filing, key=lambda e: e["line_id"])) for filing in filings
        )
        row["index_date"], row["index_rows"], row["filings"] = (
            date,
            len(entries),
            len(filings),
        )
        row["coverage"] = row["with_transactions"] / len(entries)
        expected.append(row)
    return expected


@register_reference(sources.skip_drift_by_agent)
def skip_drift(landed):
    first_entries = {}
    for entry in sorted(landed.entries, key=lambda e: (e["index_date"], e["line_id"])):
        if entry["outcome"] != "fetch_error":
            accession = entry["accession_number"]
            date = entry["index_date"]
            week_start = date - dt.timedelta(date.weekday())
            group_key = {"agent": accession.split("-")[0], "week_start": week_start}
            first_entries.setdefault(accession, entry | group_key)
    expected = []
    for filings in grouped(first_entries.values(), "agent", "week_start").values():
        skipped = [filing for filing in filings if filing["is_skipped"]]
        skip_counts = Counter(filing["outcome"] for filing in skipped)
        ranked = [
            (-skip_counts[f["outcome"]], f["outcome"], f["accession_number"])
            for f in skipped
        ]
        _, reason, example = min(ranked, default=(0, None, None))
        skip_rate = len(skipped) / len(filings)
        counts = {
            "filings": len(filings),
            "skipped": len(skipped),
            "skip_rate": skip_rate,
        }
        drift = {
            "is_drift": skip_rate > 0.02,
            "top_reason": reason,
            "example_accession": example,
        }
        expected.append(filings[0] | counts | drift)
    return expected


@register_reference(sources.market_fetch_guard)
def market_verdicts(landed):
    return map(brute_force.read_download, landed.tables["market_fetches"])


@register_reference(plans.market_refresh)
def refreshed_closes(landed):
    return landed.closes


@register_reference(plans.daily_ingest)
def lake_rows(landed):
    return chain(*landed.partitions.values())


@register_reference(plans.ingest_status)
def ingest_status(landed):
    outcomes = {day["outcome"] for day in landed.status}
    assert outcomes == {"written", "fetch_failed", "index_rejected"}
    return landed.status


@register_reference(plans.freshness_record)
def freshness_record(landed):
    return [day for day in landed.status if day["filed_date"] == max(landed.partitions)]


@register_reference(plans.resumable_backfill)
def backfilled_days(landed):
    stored_dates = {row["filed_date"] for row in landed.tables["lake_partitions"]}
    fetched_dates = {fetch["index_date"] for fetch in landed.fetches}
    expected = []
    date = dt.date(2024, 7, 22)
    has_failed = False
    while date <= max(fetched_dates):
        row_count = None
        if date in stored_dates:
            outcome = "kept"
        elif has_failed:
            outcome = "pending"
        elif date in landed.partitions:
            outcome = "written"
            row_count = len(landed.partitions[date])
        else:
            has_failed = date in fetched_dates
            outcome = "failed" if has_failed else "not_landed"
        expected.append(
            {"filed_date": date, "outcome": outcome, "row_count": row_count}
        )
        date += dt.timedelta(3 if date.weekday() == 4 else 1)
    return expected


@register_reference(plans.rematerialize_partitions)
def rewritten_partitions(landed):
    def get_outcome(date):
        if date not in landed.partitions:
            return "kept"
        return "replaced" if date in landed.stored else "added"

    return [
        {
            "filed_date": date,
            "outcome": get_outcome(date),
            "rows_before": len(landed.stored[date]) if date in landed.stored else None,
            "rows_after": len(rows),
            "filings_after": _count_filings(rows),
        }
        for date, rows in (landed.stored | landed.partitions).items()
    ]


@register_reference(plans.trial_run_code_summary)
def trial_summary(landed):
    date, entries = max(grouped(landed.entries, "index_date").items())
    sample = sorted(entries, key=lambda e: e["line_id"])[:25]
    partitions = dict(landed.stored)
    if all(entry["outcome"] != "fetch_error" for entry in sample):
        partitions[date] = [
            line for e in sample for line in e["document"].get("transactions", [])
        ]
    expected = []
    for code, rows in grouped(chain(*partitions.values()), "transaction_code").items():
        factors = [(row["shares"], row["price_per_share"]) for row in rows]
        values = [math.prod(pair) for pair in factors if None not in pair]
        rounded = (
            math.copysign(math.floor(abs(sum(values)) + 0.5), sum(values))
            if values
            else None
        )
        expected.append(
            {"transaction_code": code, "row_count": len(rows), "gross_value": rounded}
        )
    return expected


@register_reference(plans.nightly_run)
def flows_after_the_night(landed):
    rows = chain(*(landed.stored | landed.partitions).values())
    statement = f"""
        SELECT *, (SELECT max(close_level) FROM market_closes
            WHERE observation_date = transaction_date) AS close_level
        FROM ({DAILY_FLOWS})"""
    with TemporaryDirectory() as tmp_dir:
        write_tables(tmp_dir, form4_lake=rows, market_closes=landed.closes)
        return sql_rows(tmp_dir, statement)


def _sum_column(rows, column):
    values = [row[column] for row in rows if row.get(column) is not None]
    return math.fsum(values) if values else None


def _build_expected_marts(partitions):
    with TemporaryDirectory() as tmp_dir:
        write_tables(tmp_dir, form4_lake=chain(*partitions.values()))
        return sql_rows(tmp_dir, INSIDER_FLOWS), sql_rows(tmp_dir, OWNER_TRANSACTIONS)


@register_reference(plans.catch_up_marts)
def marts_after_both_changes(landed):
    partitions = landed.stored | landed.partitions
    flows, after = _build_expected_marts(
        {d: rows for d, rows in partitions.items() if f"{d:%Y-%m}" != "2026-01"}
    )
    flows, after, before = (
        grouped(rows, "issuer_cik", "transaction_date")
        for rows in (flows, after, _build_expected_marts(landed.stored)[1])
    )
    return [
        next(iter(flows[key]), dict.fromkeys(FLOW_MEASURES))
        | {
            "issuer_cik": key[0],
            "transaction_date": key[1],
            "rows_before": len(before[key]),
            "rows_after": len(after[key]),
            "amendment_rows": sum(row["is_amendment"] for row in after[key]),
            "first_buys": sum(row["is_first_buy"] for row in after[key]),
            "gross_value": _sum_column(after[key], "gross_value"),
        }
        for key in before.keys() | after.keys()
    ]


@register_reference(plans.publish_open_lake)
def published_days(landed):
    status_by_date = {day["filed_date"]: day for day in freshness_record(landed)}
    return [
        {
            "filed_date": date,
            "row_count": len(rows),
            "filings": _count_filings(rows),
            "total_shares": _sum_column(rows, "shares"),
            "status_rows": status_by_date.get(date, {}).get("row_count"),
            "status_skip_rate": status_by_date.get(date, {}).get("skip_rate"),
        }
        for date, rows in (landed.stored | landed.partitions).items()
    ]


@register_reference(plans.restore_all_data)
def restored_datasets(landed):
    def compute_control_totals(backup_seq, partitions, closes, status, freshness):
        flows, transactions = _build_expected_marts(partitions)
        for name, rows, date_col, amount_col in [
            ("lake", list(chain(*partitions.values())), "filed_date", "shares"),
            (
                "partitions",
                [{"filed_date": day} for day in partitions],
                "filed_date",
                None,
            ),
            ("market", closes, "observation_date", "close_level"),
            ("insider_flows", flows, "transaction_date", "buy_value"),
            ("owner_transactions", transactions, "transaction_date", "gross_value"),
            ("ingest_status", status, "filed_date", "filings_attempted"),
            ("freshness_record", freshness, "filed_date", "filings_attempted"),
        ]:
            yield {
                "backup_seq": backup_seq,
                "dataset_name": name,
                "row_count": len(rows),
                "through_date": max((row[date_col] for row in rows), default=None),
                "control_total": _sum_column(rows, amount_col),
                "is_intact": True,
            }

    updated = landed.stored | landed.partitions
    yield from compute_control_totals(
        1, landed.stored, landed.tables["market_closes"], [], []
    )
    yield from compute_control_totals(
        2, updated, landed.closes, landed.status, freshness_record(landed)
    )


@register_reference(plans.redo_drifted_days)
def recovered_filings(landed):
    repaired = ExpectedIngestion(landed.data_dir)
    for row in repaired.tables["filing_documents"]:
        row["body"] = row["body"] and re.sub(
            r"(\d\d)/(\d\d)/(\d{4})", r"\3-\1-\2", row["body"]
        )
    reparsed = {entry["line_id"]: entry for entry in repaired.entries}
    skipped = [
        e for e in skipped_filings(landed) if e["index_date"] in landed.partitions
    ]
    rerun_dates = {
        e["index_date"] for e in skipped if reparsed[e["line_id"]]["outcome"] == "valid"
    }
    assert rerun_dates
    for entry in skipped:
        date, new_entry = entry["index_date"], reparsed[entry["line_id"]]
        dates = [
            line["transaction_date"]
            for line in new_entry["document"].get("transactions", [])
        ]
        yield entry | {
            "filed_date": date,
            "old_outcome": entry["outcome"],
            "new_outcome": new_entry["outcome"],
            "rows_recovered": len(dates),
            "first_transaction_date": min(dates, default=None),
            "day_redone": date in rerun_dates,
            "day_rows": len(repaired.partitions[date]),
        }


@register_reference(streaming.stream_daily_ingest)
def streamed_partitions(landed):
    valid_fetches = [
        fetch for fetch in landed.fetches if landed.rows_of(fetch) is not None
    ]
    expected = []
    for date, fetches in grouped(valid_fetches, "index_date").items():
        fetch = brute_force.get_latest_record(fetches, "fetch_id")
        rows = landed.rows_of(fetch)
        shares = [row["shares"] for row in rows if row["shares"] is not None]
        counts = {
            "filed_date": date,
            "row_count": len(rows),
            "filings": _count_filings(rows),
        }
        expected.append(
            fetch | counts | {"total_shares": sum(shares) if shares else None}
        )
    return expected


@register_reference(streaming.stream_parse_health)
def hourly_verdicts(landed):
    def add_group_keys(row):
        verdict = {200: row["verdict"], 404: "not_found"}.get(
            row["http_status"], "http_error"
        )
        ts = row["fetched_at"].astimezone(dt.UTC)
        return row | {
            "fetch_date": ts.date(),
            "fetch_hour": ts.hour,
            "verdict": verdict,
        }

    groups = grouped(
        map(add_group_keys, landed.documents), "fetch_date", "fetch_hour", "verdict"
    )
    return [
        rows[0]
        | dict(
            responses=len(rows), example_document_id=min(r["document_id"] for r in rows)
        )
        for rows in groups.values()
    ]


@pytest.fixture(scope="module", params=["sample_dir", "tangled_dir"])
def landed(request):
    return ExpectedIngestion(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def results(spark, landed, request):
    yield from run_per_param_concurrently(
        request, "query", lambda query: query(spark, landed.data_dir)
    )


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_brute_force(results, landed, query):
    assert_rows(results[query].result(), REFERENCE_IMPLEMENTATIONS[query](landed))
