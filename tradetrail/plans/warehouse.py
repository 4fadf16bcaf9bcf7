"""Build the warehouse: two staging views, two materialized marts, and data tests on all four."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import run_concurrently, local_frame
from tradetrail.functions.trades import is_implausible
from tradetrail.operators import checks, marts, staging
from tradetrail.schemas import GRAIN_KEY
from tradetrail.storage.folders import (
    PARQUET_OPTIONS,
    Folder,
    Record,
    generate_unique_name,
)
from tradetrail.storage.keyed import KeyedTable, TableVersion
from tradetrail.storage.scratch import ScratchSpace, skip_partition_sort
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)

# (column, check name). The column is '' for model-level tests.
TestName = tuple[str, str]


class NodeResult(NamedTuple):
    """A model's row count or a data test's violation count."""

    object_name: str
    check_name: str
    row_count: int
    passed: bool


@dataclass(frozen=True)
class ModelTestSuite:
    """A model's tests. `row_rules` flag invalid rows in one pass; `queries` return violations."""

    row_rules: Mapping[TestName, Column]
    queries: Mapping[TestName, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )


@dataclass(frozen=True)
class BuildResult:
    """A snapshot of the models, unaffected by later builds, and their test results."""

    models: Mapping[str, DataFrame]
    marts: Mapping[str, TableVersion]
    findings: list[NodeResult]
    evidence: Folder

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.findings)

    def report(self) -> DataFrame:
        schema = (
            "object_name string, check_name string, row_count bigint, passed boolean"
        )
        return local_frame(self.evidence.spark, self.findings, schema)

    def violations(self, object_name: str, check_name: str) -> DataFrame:
        """Return the rows that failed the given test."""
        return self.evidence.spark.read.parquet(
            (self.evidence / object_name / check_name).path
        )

    def raise_on_failure(self) -> None:
        failed = [
            f"{f.object_name} {f.check_name}" for f in self.findings if not f.passed
        ]
        if failed:
            raise checks.DataTestFailure(
                f"{', '.join(failed)}; see {self.evidence.path}"
            )


def _not_null_rules(*columns: str) -> dict[TestName, Column]:
    return {(column, "not_null"): F.col(column).isNull() for column in columns}


def _build_test_suites() -> dict[str, ModelTestSuite]:
    return {
        "staged_transactions": ModelTestSuite(
            _not_null_rules("accession_number", "issuer_cik", "transaction_date"),
            {
                ("acquired_disposed", "accepted_values"): partial(
                    checks.unaccepted_values,
                    column="acquired_disposed",
                    accepted=checks.SIDES,
                ),
                ("", "supersession"): partial(
                    checks.repeated_values, columns=GRAIN_KEY
                ),
            },
        ),
        "insider_flows": ModelTestSuite(_not_null_rules("issuer_cik", "net_flow")),
        "owner_transactions": ModelTestSuite(
            _not_null_rules("issuer_cik", "owner_cik", "is_first_buy")
            | {("", "plausible"): is_implausible()},
            {("", "first_buy"): checks.first_buy_violations},
        ),
        "market_returns": ModelTestSuite(
            _not_null_rules("observation_date", "close_level"),
            {
                ("observation_date", "unique"): partial(
                    checks.repeated_values, columns=["observation_date"]
                )
            },
        ),
    }


def run_tests(models: Mapping[str, DataFrame], evidence: Folder) -> list[NodeResult]:
    """Run all tests for the given models, writing failing rows to the `evidence` folder."""

    def record_violations(
        model: str, test: TestName, violations: DataFrame | None
    ) -> NodeResult:
        column, check = test
        name = f"{model}.{column}" if column else model
        count = 0
        if violations is not None:
            path = (evidence / name / check).path
            violations.write.parquet(path)
            count = evidence.spark.read.schema(violations.schema).parquet(path).count()
        return NodeResult(name, check, count, count == 0)

    def run_query(model: str, test: TestName, query: Callable) -> list[NodeResult]:
        return [record_violations(model, test, query(models[model]))]

    def run_row_rules(model: str, rules: Mapping[TestName, Column]) -> list[NodeResult]:
        row_count, *violation_counts = (
            models[model].agg(F.count("*"), *map(F.count_if, rules.values())).first()
        )
        return [NodeResult(model, "model", row_count, True)] + [
            record_violations(
                model, test, models[model].filter(rule) if count else None
            )
            for (test, rule), count in zip(rules.items(), violation_counts, strict=True)
        ]

    suites, actions = _build_test_suites(), []
    for model in models:
        actions.append(partial(run_row_rules, model, suites[model].row_rules))
        actions += [
            partial(run_query, model, *test) for test in suites[model].queries.items()
        ]
    return list(chain.from_iterable(run_concurrently(evidence.spark, *actions)))


def _materialize(
    table: KeyedTable, rows: DataFrame, lake_state: Record | None
) -> TableVersion:
    table.replace(rows, lake_state)
    return table.version()


def build_warehouse(
    workspace: Workspace,
    lake: DataFrame,
    closes: DataFrame,
    lake_state: Record | None = None,
) -> BuildResult:
    """Build the models and test the resulting versions. All tests run even if some fail.

    The lake is read and resolved once. When using the workspace's own lake, pass its `lake_state`
    so that the marts can later be synced incrementally from that state.
    """
    with skip_partition_sort(workspace.spark):
        resolved = staging.staged_transactions(lake)
        staged = ScratchSpace(workspace.spark).save_bucketed(
            resolved, GRAIN_KEY, **PARQUET_OPTIONS
        )
    views = {
        "staged_transactions": staged,
        "market_returns": staging.market_returns(closes),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)

    clean = staging.plausible(staged)
    violations_dir = workspace.folder / "violations" / generate_unique_name()
    view_results, *versions = run_concurrently(
        workspace.spark,
        partial(run_tests, views, violations_dir),
        partial(
            _materialize,
            workspace.insider_flows,
            marts.insider_flows(clean),
            lake_state,
        ),
        partial(
            _materialize,
            workspace.owner_transactions,
            marts.owner_transactions(clean),
            lake_state,
        ),
    )
    mart_versions = dict(
        zip(("insider_flows", "owner_transactions"), versions, strict=True)
    )
    tables = {name: version.read() for name, version in mart_versions.items()}
    build = BuildResult(
        views | tables,
        mart_versions,
        view_results + run_tests(tables, violations_dir),
        violations_dir,
    )
    for result in build.findings:
        if not result.passed:
            log.error("data test failed: %s %s, %d violations", *result[:3])
    return build
