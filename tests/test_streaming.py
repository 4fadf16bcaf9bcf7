"""Tests that streaming results are independent of batching, arrival order, and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    LandingZoneBuilder,
    day,
    deliver,
    document_xml,
    lake,
    read_tables,
    responses,
    trade,
    write_tables,
)
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tradetrail.storage.keyed import KeyedTable
from tradetrail.streaming import live_views, parse_health, sql
from tradetrail.streaming.arrivals import read_file_stream, replay_table_as_stream
from tradetrail.streaming.ingest import start_ingest

STATEMENTS = {
    "supersession": sql.CURRENT_VERSIONS,
    "filing_volume": sql.RAW_FILING_VOLUME,
    "insider_flows": sql.DAILY_FLOWS,
    "first_buys": sql.FIRST_BUYS,
    "cluster_alerts": sql.CLUSTER_SPELLS,
}


def _simulate_crash(*_):
    raise RuntimeError("stopped on purpose")


@pytest.mark.parametrize("name", STATEMENTS)
def test_view_recovers_from_crash_between_commits(
    spark, workspace, tangled_dir, tmp_path, monkeypatch, name
):
    view = live_views.VIEWS[name]
    input_dir = tmp_path / "arrivals"
    rows = read_tables(tangled_dir)["form4_lake"]

    def run_stream():
        view.start(
            workspace, read_file_stream(spark, input_dir, "form4_lake")
        ).awaitTermination()

    deliver(input_dir, "form4_lake", rows[:700])
    run_stream()
    deliver(input_dir, "form4_lake", rows[500:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(live_views.LiveView, "table", _simulate_crash)
        run_stream()
    run_stream()
    assert_matches_sql(view.table(workspace).read(), tangled_dir, STATEMENTS[name])


def test_replayed_table_arrives_in_multiple_batches(spark, workspace, small_dir):
    query = live_views.FILING_VOLUME.start(
        workspace, replay_table_as_stream(spark, small_dir, "form4_lake", 3)
    )
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]


def test_batch_size_respects_byte_limit(spark, workspace, tmp_path):
    input_dir = tmp_path / "arrivals"
    for n in range(4):
        deliver(input_dir, "form4_lake", [trade(f"A-{n}")])
    max_batch_bytes = 2 * max(file.stat().st_size for file in input_dir.iterdir())
    stream_df = read_file_stream(spark, input_dir, "form4_lake", max_batch_bytes)
    query = live_views.FILING_VOLUME.start(workspace, stream_df)
    query.awaitTermination()
    assert len(query.recentProgress) == 2


def test_view_recovers_from_failed_fact_upsert(spark, workspace, monkeypatch):
    view = live_views.INSIDER_FLOWS
    first = trade()
    second = trade(owner_cik=2)
    view.apply(workspace, lake(spark, first))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", _simulate_crash)
        view.apply(workspace, lake(spark, second))
    for row in (second, first):
        view.apply(workspace, lake(spark, row))
    assert collect_sorted_tuples(view.table(workspace).read(), "distinct_buyers") == [
        (2,)
    ]


def test_alerts_merge_on_late_trade_and_split_when_amendment_invalidates_it(
    spark, workspace
):
    view = live_views.CLUSTER_ALERTS

    def apply_and_get_changes(*rows):
        view.apply(workspace, lake(spark, *rows))
        changes_df = view.table(workspace).last_changes()
        return [
            (start.day, end.day, withdrawn)
            for _, start, end, *_, withdrawn in collect_sorted_tuples(changes_df)
        ]

    dates = ("2026-03-01", "2026-03-15")
    cluster_trades = [
        trade(on=date, owner_cik=cik, shares=5000.0) for date in dates for cik in (1, 2)
    ]
    late_trade = trade("bridge", "2026-03-08")
    amendment = late_trade | {"is_amendment": True, "price_per_share": 9e6}
    assert apply_and_get_changes(*cluster_trades) == [(1, 1, False), (15, 15, False)]
    assert apply_and_get_changes(late_trade) == [(1, 15, False), (15, 15, True)]
    assert apply_and_get_changes(amendment) == [(1, 1, False), (15, 15, False)]
    assert apply_and_get_changes(late_trade) == []


def test_ingest_keeps_latest_successful_fetch_regardless_of_arrival_order(
    spark, workspace, tmp_path
):
    date = "2026-06-01"
    builder = (
        LandingZoneBuilder()
        .good_day(date, "early", at=1)
        .good_day(date, "full", "too", at=2)
    )
    builder.failing_day(date, "broken", at=3).index(date, "<html>", at=4).index(
        date, status=404, at=5
    )
    data_dir = write_tables(tmp_path / "landed", **builder.tables)
    input_dir = tmp_path / "arrivals"
    stale, complete, failed, blocked, not_found = builder.tables["index_fetches"]

    def ingest_and_read_lake(*fetches):
        deliver(input_dir, "index_fetches", fetches)
        stream_df = read_file_stream(spark, input_dir, "index_fetches")
        query = start_ingest(workspace, stream_df, data_dir)
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [
            len(fetches)
        ]
        return collect_sorted_tuples(workspace.lake.read(), "accession_number")

    assert ingest_and_read_lake(failed, complete, complete) == [("full",), ("too",)]
    assert ingest_and_read_lake(stale, blocked) == [("full",), ("too",)]
    assert collect_sorted_tuples(
        workspace.ingest_status.read(), "outcome", "row_count"
    ) == [("written", 2)]
    assert collect_sorted_tuples(workspace.rejected_indexes.read(), "reason") == [
        ("html",)
    ]
    assert ingest_and_read_lake(not_found) == []
    assert workspace.lake.days()[day(date)]["fetch_id"] == not_found["fetch_id"]


def test_documents_are_counted_and_quarantined_exactly_once(
    spark, workspace, tmp_path, monkeypatch
):
    # Synthetic document bodies, two of them deliberately malformed.
    first, *others = responses(
        "document_id", ["<cut", document_xml(), "<cut"], file_name="f.xml"
    )
    input_dir = tmp_path / "arrivals"
    same_hour = {"fetched_at": first["fetched_at"]}

    def run_monitor():
        parse_health.monitor_documents(
            workspace, read_file_stream(spark, input_dir, "filing_documents")
        )

    deliver(input_dir, "filing_documents", [row | same_hour for row in others])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", _simulate_crash)
        run_monitor()
    deliver(input_dir, "filing_documents", [first])
    run_monitor()
    run_monitor()
    assert collect_sorted_tuples(
        parse_health.get_hourly_counts_table(workspace).read()
    ) == [
        (day("2026-07-01"), 0, "malformed", 2, 0),
        (day("2026-07-01"), 0, "valid", 1, 1),
    ]
    quarantined_df = parse_health.read_quarantined_documents(workspace)
    assert collect_sorted_tuples(quarantined_df, "document_id", "body") == [
        (0, "<cut"),
        (2, "<cut"),
    ]


def test_monitor_stops_all_queries_when_count_query_fails(
    spark, workspace, tmp_path, monkeypatch
):
    input_dir = tmp_path / "arrivals"
    deliver(
        input_dir,
        "filing_documents",
        responses("document_id", [None], file_name="f.xml"),
    )
    stream_df = read_file_stream(spark, input_dir, "filing_documents")
    monkeypatch.setattr(KeyedTable, "upsert", _simulate_crash)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        parse_health.monitor_documents(workspace, stream_df, every="1 second")
    assert spark.streams.active == []
