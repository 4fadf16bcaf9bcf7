"""Check that backups are committed only after verification and restore all data exactly."""

import datetime as dt
from pathlib import Path

import pytest

from tests.support.builders import LandingZoneBuilder, day, make_dataframe, lake, trade
from tests.support.compare import sql_rows, collect_sorted_tuples
from tradetrail.plans import backup, queries, sql
from tradetrail.plans.catch_up import sync_marts
from tradetrail.plans.ingest import ingest
from tradetrail.storage.workspace import Workspace

MON, TUE, WED = (f"2026-06-0{n}" for n in range(1, 4))


@pytest.fixture
def backups(workspace):
    return backup.Backups(workspace.folder / "backups")


@pytest.fixture
def other(spark, tmp_path):
    return Workspace(spark, tmp_path / "other")


def test_fingerprints_detect_changes_and_ignore_row_order(spark, workspace):
    trade_a, trade_b = trade("a"), trade("b")
    variants = [
        [trade_a, trade_b],
        [trade_b, trade_a],
        [trade_a, trade_a, trade_b],
        [trade_a, trade_b, trade_b],
        [trade_a, trade_b | {"officer_title": ""}],
        [trade_a, trade_b | {"shares": None, "price_per_share": 0.0}],
        [trade_a, trade_b | {"shares": 0.0, "price_per_share": None}],
    ]
    dates = [day(MON) + dt.timedelta(n) for n in range(len(variants) + 2)]
    rows = [
        row | {"filed_date": date}
        for date, rows in zip(dates, variants)
        for row in rows
    ]
    workspace.lake.replace_days(lake(spark, *rows), dates)
    fingerprints = [
        row[2]
        for row in collect_sorted_tuples(
            backup.compute_partition_fingerprints(workspace.lake.snapshot())
        )
    ]
    assert (fingerprints[0], fingerprints[-1]) == (fingerprints[1], fingerprints[-2])
    assert len(set(fingerprints)) == len(dates) - 2


def test_verification_passes_intact_restore_and_detects_corruption(
    spark, workspace, backups, other
):
    workspace.lake.replace_days(lake(spark, trade(on=MON), trade(on=MON)), [day(TUE)])
    verification = backups.take(workspace, rehearsal=other)
    report = verification.partitions(spark)
    assert collect_sorted_tuples(report.drop("fingerprint")) == [
        (day(MON), 2, 2, True),
        (day(TUE), 0, 0, True),
    ]
    other.lake.replace_days(
        lake(spark, trade(on=MON), trade(on=MON, shares=1.0)), [day(WED)]
    )
    corrupted = verification._replace(
        found=backup.WorkspaceSnapshot.of(other).digests()
    )
    assert [row[-1] for row in collect_sorted_tuples(corrupted.partitions(spark))] == [
        False,
        True,
        False,
    ]


def test_backups_expire_after_35_days_without_being_deleted(spark, workspace, backups):
    workspace.lake.replace_days(lake(spark, trade()))
    dates = [day(MON) + dt.timedelta(n) for n in (0, 1, 36)]
    for date in dates:
        backups.take(workspace, date)
    (expired_path,) = map(Path, backups.released())
    assert backups.dates() == dates[1:]
    assert expired_path.name.startswith(MON) and expired_path.exists()


def test_corrupt_backup_does_not_replace_or_expire_valid_backup(
    spark, workspace, backups, other, monkeypatch
):
    workspace.lake.replace_days(lake(spark, trade("a"), trade("b")))
    backups.take(workspace, day(MON))
    original_copy_lake = backup.copy_lake

    def copy_truncated_lake(source, target):
        original_copy_lake(source._replace(rows=source.rows.limit(1)), target)

    with monkeypatch.context() as patch:
        patch.setattr(backup, "copy_lake", copy_truncated_lake)
        for date in (MON, "2026-12-01"):
            assert backups.take(workspace, day(date)).damaged() == ["lake"]
    assert (backups.dates(), len(backups.released())) == ([day(MON)], 2)
    backups.restore(day(MON), other)
    assert other.lake.read().count() == 2


def test_restore_recovers_all_datasets_and_removes_newer_data(
    spark, workspace, backups, other
):
    workspace.lake.replace_days(lake(spark, trade()))
    backups.take(workspace, day(MON))
    market_close = {"observation_date": day(MON), "close_level": 7.0}
    workspace.market_closes.replace(
        make_dataframe(spark, "market_closes", [market_close])
    )
    ingest(workspace, LandingZoneBuilder().good_day(TUE, "new").landing(spark))
    sync_marts(workspace)
    backups.take(workspace, day(TUE))

    backups.restore(day(TUE), other)
    assert collect_sorted_tuples(other.market_closes.read()) == [(day(MON), 7.0)]
    assert other.freshness.record() == workspace.freshness.record() != {}
    assert other.insider_flows.note() == other.lake.snapshot().state()

    backups.restore(day(MON), other)
    assert collect_sorted_tuples(other.lake.read(), "accession_number") == [("A-1",)]
    assert other.freshness.read().isEmpty()
    assert not any(table.exists() for table in other.tables().values())


def test_restore_rejects_corrupt_backup_before_modifying_workspace(
    spark, workspace, backups
):
    workspace.lake.replace_days(lake(spark, trade()))
    backups.take(workspace, day(MON))
    (backup_dir,) = Path(workspace.folder.path, "backups", "copies").iterdir()
    Workspace(spark, backup_dir).lake.replace_days(lake(spark, trade("tampered")))
    with pytest.raises(backup.CorruptBackupError, match="lake"):
        backups.restore(day(MON), workspace)
    assert collect_sorted_tuples(workspace.lake.read(), "accession_number") == [
        ("A-1",)
    ]


def test_restore_raises_on_freshness_row_count_mismatch(
    spark, workspace, backups, other
):
    ingest(workspace, LandingZoneBuilder().good_day(MON, "a").landing(spark))
    workspace.lake.replace_days(lake(spark), [day(MON)])
    backups.take(workspace, day(MON))
    with pytest.raises(backup.CorruptBackupError, match="miscounts"):
        backups.restore(day(MON), other)


def test_restores_all_sample_lake_partitions(spark, sample_dir):
    report = queries.backup_and_verify_lake(spark, sample_dir)
    counts = [
        (r["filed_date"], r["row_count"])
        for r in sql_rows(sample_dir, sql.LAKE_INVENTORY)
    ]
    assert collect_sorted_tuples(report.drop("fingerprint")) == [
        (date, n, n, True) for date, n in sorted(counts)
    ]
    assert report.select("fingerprint").distinct().count() == 1 + sum(
        n > 0 for _, n in counts
    )
