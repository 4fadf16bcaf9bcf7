"""Tests that non-Spark readers see exactly the current rows and status at stable paths."""

import json
from pathlib import Path

import duckdb
import pytest

from tests.support.builders import LandingZoneBuilder, day, lake, trade
from tradetrail.plans.ingest import ingest
from tradetrail.plans.open_lake import publish_lake
from tradetrail.schemas import LAKE_SCHEMA
from tradetrail.storage.folders import Folder

MON, TUE, WED = (f"2026-06-0{n}" for n in range(1, 4))


@pytest.fixture
def place(spark, tmp_path):
    return Folder(spark, str(tmp_path / "open"))


def _read_accessions(*folders):
    relation = duckdb.read_parquet(
        [f"{folder}/*.parquet" for folder in folders], hive_partitioning=True
    )
    assert set(LAKE_SCHEMA.names) <= set(relation.columns)
    return sorted(
        accession for (accession,) in relation.select("accession_number").fetchall()
    )


def test_rerun_updates_partition_manifest(spark, workspace):
    existing_rows = [trade("old", MON), trade("gone", TUE), trade("kept", WED)]
    workspace.lake.replace_days(lake(spark, *existing_rows))
    ingest(
        workspace,
        LandingZoneBuilder().good_day(MON, "new").index(TUE, status=404).landing(spark),
    )
    root = Path(workspace.folder.path)
    folders = [
        root / "lake" / line for line in (root / "lake/current.txt").read_text().split()
    ]
    assert _read_accessions(*folders) == ["kept", "new"]
    assert _read_accessions(folders[1]) == []
    status = json.loads((root / "freshness/status.json").read_text())
    assert (status["partition"], status["rows"]) == (TUE, 0)


def test_republish_updates_only_rewritten_partitions(spark, workspace, place, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", "1")
    existing_rows = [trade("old", MON)] * 3 + [trade("gone", TUE), trade("kept", WED)]
    workspace.lake.replace_days(lake(spark, *existing_rows))
    assert len(publish_lake(workspace, place)) == 3
    assert not Path(place.path, "status.json").exists()

    ingest(
        workspace,
        LandingZoneBuilder().good_day(MON, "new").index(TUE, status=404).landing(spark),
    )
    assert publish_lake(workspace, place) == [day(MON), day(TUE)]
    assert publish_lake(workspace, place) == []
    assert _read_accessions(f"{place.path}/*") == ["kept", "new"]
    assert json.loads(Path(place.path, "status.json").read_text())["partition"] == TUE


def test_interrupted_publish_completes_on_retry(spark, workspace, place, monkeypatch):
    ingest(workspace, LandingZoneBuilder().good_day(MON, "a").landing(spark))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "put_file", lambda *_: 1 / 0)
        publish_lake(workspace, place)
    assert not Path(place.path, "status.json").exists()
    assert publish_lake(workspace, place) == [day(MON)]
    assert _read_accessions(f"{place.path}/*") == ["a"]


def test_publish_rejects_destination_with_unrelated_files(workspace, place):
    place.put_text("theirs.txt", "keep")
    with pytest.raises(FileExistsError):
        publish_lake(workspace, place)
