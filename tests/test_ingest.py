"""Tests for ingestion, backfill, trial runs and reprocessing, using small synthetic landing zones."""

import datetime as dt
from dataclasses import replace

import pytest

from tests.support.builders import (
    LandingZoneBuilder,
    day,
    document_xml,
    entry_line,
    lake,
    listing_json,
    trade,
    transaction_xml,
)
from tests.support.compare import collect_sorted_tuples
from tradetrail.plans.backfill import backfill
from tradetrail.plans.ingest import ingest
from tradetrail.plans.redo import reprocess_drifted_days
from tradetrail.plans.trial import trial_run

MON, TUE, WED, THU, FRI = (f"2026-06-0{n}" for n in range(1, 6))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def _simulate_crash(*_):
    raise SimulatedCrash


def _accessions_by_date(workspace):
    rows = collect_sorted_tuples(
        workspace.lake.read(), "filed_date", "accession_number"
    )
    return {
        str(date): [a for filed_date, a in rows if filed_date == date]
        for date in workspace.lake.days()
    }


def _read_freshness(workspace):
    return [
        (str(date), row_count)
        for date, row_count, *_ in collect_sorted_tuples(workspace.freshness.read())
    ]


def test_ingest_keeps_duplicates_and_records_skipped_filings(spark, workspace):
    zone = (
        LandingZoneBuilder()
        .filing("twice", document_xml([transaction_xml()] * 2))
        .filing("garbled", "<a>")
    )
    zone.filing("holdings", document_xml([])).filing("pulled", status=404)
    zone.listing("withdrawn", None, 404).listing("paper", listing_json("scan.pdf"))
    accessions = [
        "twice",
        "twice",
        "garbled",
        "holdings",
        "pulled",
        "withdrawn",
        "paper",
        "unknown",
    ]
    zone.index(MON, *map(entry_line, accessions)).index(TUE, status=403)
    for _ in range(2):
        status_df = ingest(workspace, zone.landing(spark))
        assert _accessions_by_date(workspace) == {MON: ["twice"] * 4, TUE: []}
        assert (
            collect_sorted_tuples(status_df)
            == collect_sorted_tuples(workspace.ingest_status.read())
            == [
                (day(MON), "written", 4, 8, 5, 0.625),
                (day(TUE), "written", 0, 0, 0, 0.0),
            ]
        )
        assert collect_sorted_tuples(
            workspace.skipped_filings.read(), "accession_number", "reason"
        ) == [
            ("garbled", "malformed"),
            ("paper", "no_document"),
            ("pulled", "missing_file"),
            ("unknown", "missing_dir"),
            ("withdrawn", "missing_dir"),
        ]


def test_failed_days_keep_existing_rows(spark, workspace):
    workspace.lake.replace_days(
        lake(spark, *(trade("old", date) for date in (MON, TUE, WED)))
    )
    zone = (
        LandingZoneBuilder()
        .failing_day(MON, "a")
        .index(TUE, "<html>Slow down")
        .index(WED, status=404)
    )
    status_df = ingest(workspace, zone.landing(spark))
    assert [row[1] for row in collect_sorted_tuples(status_df)] == [
        "fetch_failed",
        "index_rejected",
        "written",
    ]
    assert _accessions_by_date(workspace) == {MON: ["old"], TUE: ["old"], WED: []}
    assert collect_sorted_tuples(
        workspace.rejected_indexes.read(), "reason", "opening_text"
    ) == [("html", "<html>Slow down")]


def test_skip_rate_rounds_half_to_even(spark, workspace):
    valid_entry = entry_line("good")
    skipped_entry = entry_line("unknown")
    zone = (
        LandingZoneBuilder()
        .filing("good")
        .index(MON, skipped_entry, *[valid_entry] * 159)
    )
    zone.index(TUE, *[skipped_entry] * 3, *[valid_entry] * 157)
    assert collect_sorted_tuples(
        ingest(workspace, zone.landing(spark)), "skip_rate"
    ) == [(0.0062,), (0.0188,)]


def test_freshness_date_never_regresses_and_rerun_updates_status(spark, workspace):
    zone = LandingZoneBuilder().good_day(MON, "a").index(TUE, entry_line("late"))
    ingest(workspace, zone.landing(spark), [day(TUE)])
    assert _accessions_by_date(workspace) == {TUE: []}
    ingest(workspace, zone.landing(spark), [day(MON)])
    assert _read_freshness(workspace) == [(TUE, 0)]
    ingest(workspace, zone.filing("late").landing(spark), [day(TUE)])
    assert _read_freshness(workspace) == [(TUE, 1)]
    assert workspace.skipped_filings.read().isEmpty()
    written_at = workspace.freshness.read().first().written_at
    assert abs(dt.datetime.now() - written_at) < dt.timedelta(minutes=5)


def test_backfill_stops_at_first_failure_and_resumes_once_fixed(spark, workspace):
    workspace.lake.replace_days(lake(spark, trade("old", "2026-05-29")))
    zone = (
        LandingZoneBuilder()
        .good_day("2026-05-29", "x")
        .good_day("2026-05-30", "weekend")
        .good_day(MON, "a")
    )
    zone.index(WED, status=403).failing_day(THU, "b").good_day(FRI, "c")

    def run_backfill():
        report_df = backfill(
            workspace, zone.landing(spark), day("2026-05-29"), day(FRI)
        )
        return [row[1:] for row in collect_sorted_tuples(report_df)]

    before_failure = [
        ("kept", None),
        ("written", 1),
        ("not_landed", None),
        ("written", 0),
    ]
    assert run_backfill() == [*before_failure, ("failed", None), ("pending", None)]
    assert _accessions_by_date(workspace) == {
        "2026-05-29": ["old"],
        MON: ["a"],
        WED: [],
    }
    zone.filing("b")
    assert run_backfill() == [*before_failure, ("written", 1), ("written", 1)]


@pytest.mark.parametrize(("part", "step"), [("lake", "commit"), ("freshness", "offer")])
def test_interrupted_backfill_resumes_without_reprocessing_days(
    spark, workspace, monkeypatch, part, step
):
    landing = (
        LandingZoneBuilder().good_day(MON, "a").failing_day(TUE, "b").landing(spark)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(getattr(workspace, part), step, _simulate_crash)
        backfill(workspace, landing, day(MON), day(TUE), days_per_step=1)
    committed_days = workspace.lake.days()
    report_df = backfill(workspace, landing, day(MON), day(TUE))
    assert collect_sorted_tuples(report_df) == [
        (day(MON), "written", 1),
        (day(TUE), "failed", None),
    ]
    assert all(
        workspace.lake.days()[date] == metadata
        for date, metadata in committed_days.items()
    )
    assert _read_freshness(workspace) == [(MON, 1)]


def test_trial_run_processes_only_first_n_entries(spark, workspace):
    workspace.lake.replace_days(
        lake(spark, trade(on=MON), trade(on=TUE, price_per_share=0.025))
    )
    zone = LandingZoneBuilder().filing("a").filing("b", status=500)
    landing = zone.index(MON, *map(entry_line, ["a", "unknown", "a", "b"])).landing(
        spark
    )
    assert collect_sorted_tuples(trial_run(workspace.lake, landing, day(MON), 4)) == [
        ("P", 2, 1003.0)
    ]
    assert collect_sorted_tuples(trial_run(workspace.lake, landing, day(TUE), 4)) == [
        ("P", 2, 1003.0)
    ]
    assert collect_sorted_tuples(trial_run(workspace.lake, landing, limit=3)) == [
        ("P", 1, 3.0),
        ("S", 2, 7500.0),
    ]


def test_reprocesses_only_drifted_days_even_after_crash(spark, workspace, monkeypatch):
    zone = (
        LandingZoneBuilder()
        .good_day(MON, "a")
        .filing("drifted", document_xml(period="06/01/2026"))
    )
    landing = zone.index(TUE, entry_line("drifted"), entry_line("unknown")).landing(
        spark
    )
    ingest(workspace, landing)
    monday_metadata = workspace.lake.days()[day(MON)]
    fixed_landing = replace(landing, date_format="MM/dd/yyyy")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(workspace.lake, "commit", _simulate_crash)
        reprocess_drifted_days(workspace, fixed_landing)
    reprocess_drifted_days(workspace, fixed_landing)
    assert _accessions_by_date(workspace) == {MON: ["a"], TUE: ["drifted"]}
    assert _read_freshness(workspace) == [(TUE, 1)]
    assert workspace.lake.days()[day(MON)] == monday_metadata

    days_before = workspace.lake.days()
    assert collect_sorted_tuples(
        reprocess_drifted_days(workspace, fixed_landing), "accession_number"
    ) == [("unknown",)]
    assert workspace.lake.days() == days_before
