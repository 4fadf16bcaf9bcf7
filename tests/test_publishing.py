"""Tests for the warehouse build, its data tests, and the dashboard releases that depend on them."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import day, make_dataframe, lake, trade
from tests.support.compare import assert_matches_sql, sql_rows, collect_sorted_tuples
from tradetrail import views
from tradetrail.operators import marts, staging
from tradetrail.operators import sql as operators_sql
from tradetrail.operators.checks import DataTestFailure
from tradetrail.plans import dashboard, queries, warehouse
from tradetrail.reports import sql as reports_sql
from tradetrail.sources.tables import read_lake


def _make_closes_df(spark, *levels):
    rows = [
        {"observation_date": day("2026-03-02"), "close_level": level}
        for level in levels
    ]
    return make_dataframe(spark, "market_closes", rows)


def _failed_checks(results):
    return {(r.object_name, r.check_name): r.row_count for r in results if not r.passed}


def test_build_report_has_four_models_and_fifteen_tests(spark, sample_dir):
    report = queries.warehouse_build(spark, sample_dir).collect()
    model_counts = {
        row.object_name: row.row_count for row in report if row.check_name == "model"
    }
    staged_rows = sql_rows(sample_dir, operators_sql.STAGED_TRANSACTIONS)
    assert (len(model_counts), len({row[:2] for row in report})) == (4, 19)
    for name, row_count in model_counts.items():
        assert row_count == len(
            sql_rows(sample_dir, getattr(operators_sql, name.upper()))
        )
    assert {row["acquired_disposed"] for row in staged_rows} == {"A", "D"}
    assert {row[2:] for row in report if row.check_name != "model"} == {(0, True)}
    assert spark.sql("SELECT count(*) FROM staged_transactions").first()[0] == len(
        staged_rows
    )


def test_failed_data_test_stores_violations_and_raises(spark, workspace):
    lake_df = lake(
        spark, trade(), *(trade(owner_cik=n, acquired_disposed="a") for n in (1, 2))
    )
    build = warehouse.build_warehouse(workspace, lake_df, _make_closes_df(spark, 1.0))
    failed_check = ("staged_transactions.acquired_disposed", "accepted_values")
    assert _failed_checks(build.findings) == {failed_check: 1}
    assert collect_sorted_tuples(build.violations(*failed_check)) == [("a", 2)]
    with pytest.raises(DataTestFailure, match="accepted_values"):
        build.raise_on_failure()


def test_every_data_test_can_fail(spark, workspace):
    def append_null_row(df):
        return df.unionByName(spark.range(1).select(), allowMissingColumns=True)

    raw_df = lake(spark, *[trade(price_per_share=3e6, acquired_disposed="")] * 2)
    unflagged_df = marts.owner_transactions(raw_df).withColumn(
        "is_first_buy", F.lit(False)
    )
    models = {
        "staged_transactions": raw_df,
        "insider_flows": marts.insider_flows(raw_df),
        "owner_transactions": unflagged_df,
        "market_returns": staging.market_returns(_make_closes_df(spark, 1.0, 2.0)),
    }
    invalid_models = {name: append_null_row(df) for name, df in models.items()}
    failures = _failed_checks(
        warehouse.run_tests(invalid_models, workspace.folder / "violations")
    )
    assert len(failures) == 15
    assert {test: count for test, count in failures.items() if count != 1} == {
        ("owner_transactions", "plausible"): 2,
        ("owner_transactions", "first_buy"): 2,
    }


def test_every_release_dataset_matches_reference_sql(spark, workspace, sample_dir):
    lake_df = read_lake(spark, sample_dir)
    closes_df = views.closes(spark, sample_dir)
    rebuild = dashboard.rebuild_dashboard(workspace, lake_df, closes_df)
    manifest = rebuild.manifest.collect()
    assert len(manifest) == 18
    for name, kind, row_count, is_published in manifest:
        dataset = rebuild.release.dataset(name)
        sql_module = operators_sql if kind == "extract" else reports_sql
        assert_matches_sql(dataset, sample_dir, getattr(sql_module, name.upper()))
        assert (row_count, is_published) == (dataset.count(), True)
    assert dashboard.get_current_release(workspace) == rebuild.release


def test_current_release_is_unchanged_after_failed_data_tests_or_crash(
    spark, workspace, monkeypatch
):
    closes_df = _make_closes_df(spark, 1.0)
    valid_trades = [
        trade("first"),
        trade("second", "2026-03-03"),
        trade("elsewhere", issuer_cik=2),
    ]
    published = dashboard.rebuild_dashboard(
        workspace, lake(spark, *valid_trades), closes_df
    )
    assert collect_sorted_tuples(
        published.manifest.select("is_published").distinct()
    ) == [(True,)]

    rejected = dashboard.rebuild_dashboard(
        workspace, lake(spark, trade(acquired_disposed="?")), closes_df
    )
    assert collect_sorted_tuples(
        rejected.manifest.select("is_published").distinct()
    ) == [(False,)]
    monkeypatch.setattr(dashboard.front_page, "filing_volume", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dashboard.rebuild_dashboard(workspace, lake(spark, trade()), closes_df)

    release = dashboard.get_current_release(workspace)
    assert release == published.release
    page = release.page("issuer_history", 1).collect()
    assert [row.accession_number for row in page] == ["second", "first"]
