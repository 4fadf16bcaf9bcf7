import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import split
from tradetrail.frames import local_frame
from tradetrail.llm.queries import read_table
from tradetrail.storage.scratch import materialize


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"))
    return results


def test_each_stage_drops_expected_documents(spark, small_dir):
    input_df = read_table(spark, small_dir, "documents")
    english_words = [
        word
        for row in input_df.filter("lang = 'en'").collect()
        for word in split(row.text)
    ]
    rng = random.Random(1)
    # Synthetic documents: an original, plus cases targeting each filtering stage.
    original, unique_text = (
        " ".join(rng.choices(english_words, k=length)) for length in (3000, 80)
    )
    passage = " ".join(original.split()[100:160])
    texts = [original, "12 34 !", original.replace(" ", "\n"), f"{original} more"]
    texts += [f"{passage} {unique_text}", passage]
    synthetic_rows = [
        (1000 + n, text, "en", "test", len(text)) for n, text in enumerate(texts)
    ]
    results = run_stages(
        spark, input_df.union(local_frame(spark, synthetic_rows, input_df.schema))
    )

    synthetic_by_stage = [
        df.filter("doc_id >= 1000").collect() for df in results.values()
    ]
    remaining_ids = [{row.doc_id - 1000 for row in rows} for rows in synthetic_by_stage]
    assert remaining_ids == [{0, 2, 3, 4, 5}, {0, 3, 4, 5}, {0, 4, 5}, {0, 4}, {0, 4}]
    assert results["language_id"].count() == input_df.count() + 5
    deduped_rows = (
        results["substring_dedup"].filter("doc_id >= 1000").orderBy("doc_id").collect()
    )
    assert deduped_rows == [
        synthetic_rows[0],
        (1004, unique_text, "en", "test", len(unique_text)),
    ]
    assert all(df.dtypes == input_df.dtypes for df in list(results.values())[:-1])


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, docs):
    null_lang = F.lit(None).cast("string")
    docs = docs.withColumns({"lang": null_lang, "tags": F.create_map("key", "page")})
    *filtered_dfs, packed_df = run_stages(spark, docs).values()
    extra_values = docs.drop("doc_id", "text").first()
    for df in filtered_dfs:
        assert df.dtypes == docs.dtypes
        assert all(row == extra_values for row in df.drop("doc_id", "text").collect())
    assert packed_df.filter("token_start = 0").count() == filtered_dfs[-1].count() > 50


def test_run_cleans_up_intermediate_files(spark, small_dir, tmp_path, monkeypatch):
    expected_df = run_stages(spark, read_table(spark, small_dir, "documents"))[
        "packing"
    ]
    monkeypatch.setattr(
        "tradetrail.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert sorted(packed_df.collect()) == sorted(expected_df.collect())
    result_files = {Path(file).name for file in packed_df.inputFiles()}
    assert {file.name for file in tmp_path.rglob("*.parquet")} == result_files


def test_empty_input_returns_no_batches(spark, small_dir, tmp_path):
    empty_df = read_table(spark, small_dir, "documents").limit(0)
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
