import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, id_rank
from tradetrail.llm.exact_dedup import (
    Bucket,
    Directory,
    HashIndex,
    drop_exact_duplicates,
)
from tradetrail.storage.folders import VersionedRecord


def expected_dedup_results(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=id_rank),
            len(ids),
            not rank,
            hashlib.sha256(t.encode()).hexdigest(),
        )
        for t, ids in ids_by_text.items()
        for rank, doc_id in enumerate(sorted(ids, key=id_rank))
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 6000}, {"bucket_bytes": 30_000, "key_bits": 3}],
    ids=["one bucket", "splits and overflow", "colliding keys"],
)
def test_dedup_results_match_reference_grouping(docs, rows, options):
    index = HashIndex.build(docs, **options)
    expected = expected_dedup_results(rows)
    assert Counter(map(tuple, index.verdicts().collect())) == expected
    deduped_rows = index.kept_rows().collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        r[0] for r in expected if r[3]
    )
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS for row in deduped_rows
    )


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory()
    splits = {Bucket(0, 0): 1, Bucket(1, 1): 2, Bucket(2, 2): 3, Bucket(1, 0): 3}
    for bucket, depth in splits.items():
        directory.split(bucket)
        assert (directory.depth, len(directory.slots)) == (depth, 2**depth)
    assert [bucket.depth for bucket in directory.slots] == [2, 2, 2, 2, 3, 3, 2, 2]
    assert [row[2] for row in directory.rows({Bucket(3, 4): 5})] == [
        0,
        0,
        1,
        1,
        2,
        7,
        8,
        8,
    ]


def test_hot_key_is_distributed_across_pages(spark):
    rows = [(i, "the same" if i % 2 else f"text {i}") for i in range(2000)]
    index = HashIndex.build(documents(spark, rows), bucket_bytes=15_000)
    assert (
        max(row["count"] for row in index.entries.groupBy("page").count().collect())
        < 300
    )
    assert Counter(map(tuple, index.verdicts().collect())) == expected_dedup_results(
        rows
    )


def test_persisted_index_filters_seen_texts_from_new_batch(spark, tmp_path):
    existing_df = documents(spark, [(i, f"text {i}") for i in range(50)] + [(50, None)])
    HashIndex.build(existing_df, str(tmp_path), bucket_bytes=2000, key_bits=4)
    batch_df = documents(
        spark, [(1, "text\n 7"), (2, "text 70"), (3, ""), (4, "Text 7")]
    )
    assert {
        row.doc_id for row in HashIndex(spark, str(tmp_path)).unseen(batch_df).collect()
    } == {2, 4}
    with pytest.raises(FileExistsError):
        HashIndex.build(batch_df, str(tmp_path))


def test_incremental_index_keeps_each_text_from_its_earliest_batch(spark, rows):
    first_batch = rows[::3]
    second_batch = rows[1::3] + rows[2::3]
    initial_index = HashIndex.build(
        documents(spark, first_batch), bucket_bytes=3000, key_bits=5
    )
    updated_index = initial_index.add(documents(spark, second_batch))
    assert updated_index.directory.count() > initial_index.directory.count()

    expected_initial = expected_dedup_results(first_batch)
    seen_hashes = {result[4] for result in expected_initial}
    expected_new = Counter(
        r
        for r in expected_dedup_results(second_batch).elements()
        if r[4] not in seen_hashes
    )
    assert (
        Counter(map(tuple, updated_index.verdicts().collect()))
        == expected_initial + expected_new
    )
    assert Counter(map(tuple, initial_index.verdicts().collect())) == expected_initial
    inserted_rows = updated_index.kept_rows(updated_index.last_batch).collect()
    assert Counter(row.doc_id for row in inserted_rows) == Counter(
        r[0] for r in expected_new if r[3]
    )
    assert all(
        row[:2] in second_batch and list(row[2:]) == CONFLICTING_COLUMNS
        for row in inserted_rows
    )


def test_batch_without_bucket_splits_writes_only_new_texts(spark, tmp_path):
    existing_df = documents(spark, [(i, f"text {i}") for i in range(50)])
    index = HashIndex.build(existing_df, str(tmp_path), bucket_bytes=4000)
    batch_df = documents(spark, [(-1, "text  7"), (50, "text 50")])
    index = index.add(batch_df).add(batch_df)
    assert index.kept_rows(from_batch=2).count() == 0
    assert (
        spark.read.parquet(str(tmp_path / "buckets")).count()
        == index.entries.count()
        == 51
    )


def test_failed_and_stale_writes_leave_index_unchanged(
    spark, no_docs, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("lost before the version was recorded")

    committed_df = documents(spark, [(1, "one")])
    rejected_df = documents(spark, [(2, "other")])
    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(VersionedRecord, "update", fail_commit)
        HashIndex.build(rejected_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        HashIndex(spark, str(tmp_path))

    stale_index = HashIndex.build(no_docs, str(tmp_path))
    current_index = stale_index.add(committed_df)
    with pytest.raises(RuntimeError, match="has changed"):
        stale_index.add(rejected_df)
    with pytest.raises(ValueError, match="columns"):
        current_index.add(rejected_df.select("doc_id", "text"))
    assert [
        row.doc_id for row in HashIndex(spark, str(tmp_path)).verdicts().collect()
    ] == [1]


def test_empty_input_returns_no_rows(no_docs):
    deduped_df = drop_exact_duplicates(no_docs)
    assert (deduped_df.columns, deduped_df.count()) == (no_docs.columns, 0)
