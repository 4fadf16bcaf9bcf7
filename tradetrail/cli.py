"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import datetime as dt
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.models import queries as models
from tradetrail.models.training import ModelStore
from tradetrail.operators.staging import clean_transactions
from tradetrail.plans.backfill import backfill
from tradetrail.plans.backup import Backups, copy_lake
from tradetrail.plans.catch_up import sync_marts
from tradetrail.plans.dashboard import (
    FILER_PAGES,
    get_current_release,
    rebuild_dashboard,
    list_unused_releases,
)
from tradetrail.plans.export import export_notable_trades
from tradetrail.plans.ingest import ingest
from tradetrail.plans.lake import inventory, load_history
from tradetrail.plans.market_refresh import refresh_market
from tradetrail.plans.nightly import run_nightly, read_stored_closes
from tradetrail.plans.open_lake import publish_lake
from tradetrail.plans.redo import reprocess_drifted_days
from tradetrail.plans.trial import TRIAL_ENTRIES, trial_run
from tradetrail.plans.warehouse import build_warehouse
from tradetrail.session import get_spark_session
from tradetrail.sources import mirror
from tradetrail.sources.landing import Landing
from tradetrail.sources.tables import read_table, table_path
from tradetrail.storage.folders import Folder
from tradetrail.storage.scratch import cleanup_scratch_folders
from tradetrail.storage.workspace import Workspace
from tradetrail.streaming import live_views, parse_health
from tradetrail.streaming.arrivals import BATCH_BYTES, read_file_stream
from tradetrail.streaming.ingest import start_ingest

QUERY_PACKAGES = (
    "sources",
    "operators",
    "reports",
    "analytics",
    "models",
    "plans",
    "streaming",
)

MODELS = {
    "filer_errors": models.filer_error_model,
    "amendment_risk": models.amendment_risk_model,
    "buying_outlook": models.next_month_buying_model,
    "footnotes": models.price_footnote_classes,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tradetrail.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class Commands:
    """One public method per command. Returning False makes the process exit with status 1."""

    spark: SparkSession
    args: argparse.Namespace

    def load_history(self) -> None:
        """Load historical lake rows and the market snapshot from the input into the workspace."""
        workspace = self._workspace()
        load_history(
            workspace.lake, self._table("form4_lake"), self._table("lake_partitions")
        )
        workspace.market_closes.replace(self._table("market_closes"))

    def inventory(self) -> None:
        """Show a summary of each lake partition, newest first."""
        self._show(
            inventory(self._workspace().lake.snapshot()).orderBy(F.desc("filed_date"))
        )

    def status(self) -> None:
        """Show data freshness and the ingest status of the most recent days."""
        workspace = self._workspace()
        self._show(workspace.freshness.read())
        if workspace.ingest_status.exists():
            self._show(workspace.ingest_status.read().orderBy(F.desc("filed_date")))

    def ingest(self) -> bool:
        """Ingest days from the landing zone into the lake. Fails if a day could not be written."""
        return self._all_written(
            ingest(self._workspace(), self._landing(), self.args.day)
        )

    def redo(self) -> None:
        """Reprocess only the days with skipped filings that can be parsed with --date-format."""
        report_df = reprocess_drifted_days(self._workspace(), self._landing())
        self._show(report_df.filter("new_outcome != old_outcome").orderBy("line_id"))

    def backfill(self) -> bool:
        """Backfill missing weekdays between two dates. Fails if a failed day aborts the run."""
        report_df = backfill(
            self._workspace(), self._landing(), self.args.start, self.args.end
        )
        changed_df = report_df.filter(F.col("outcome") != "kept").orderBy("filed_date")
        return self._report(changed_df, F.col("outcome") == "failed")

    def trial(self) -> None:
        """Ingest a day's first filings into a temporary copy of the lake and show a summary."""
        trial_lake = Workspace.fresh(self.spark).lake
        copy_lake(self._workspace().lake.snapshot(), trial_lake)
        self._show(
            trial_run(trial_lake, self._landing(), self.args.date, self.args.limit)
        )

    def refresh_market(self) -> bool:
        """Replace the market snapshot with the latest valid download. Fails if there is none."""
        return refresh_market(self._workspace(), self._downloads()) is not None

    def build(self) -> bool:
        """Build the marts and run the data tests. Fails if any test fails."""
        lake = (workspace := self._workspace()).lake.snapshot()
        build = build_warehouse(
            workspace, lake.rows, read_stored_closes(workspace), lake.state()
        )
        return self._report(build.report(), ~F.col("passed"))

    def catch_up(self) -> None:
        """Incrementally update the marts for the lake partitions that changed."""
        sync_marts(self._workspace())

    def publish(self) -> bool:
        """Build, test and publish the dashboard's datasets. Fails if they weren't published."""
        lake = (workspace := self._workspace()).lake.snapshot()
        rebuild = rebuild_dashboard(
            workspace, lake.rows, read_stored_closes(workspace), lake.state()
        )
        return self._report(rebuild.manifest, ~F.col("is_published"))

    def publish_lake(self) -> None:
        """Publish the lake as plain Parquet folders, with status.json, for other tools to read."""
        published_days = publish_lake(
            self._workspace(), Folder(self.spark, self.args.place)
        )
        print(f"{len(published_days)} days published")

    def nightly(self) -> bool:
        """Ingest, refresh market data and publish. Fails at the end if ingest or publish failed."""
        result = run_nightly(
            self._workspace(), self._landing(), self._downloads(), self.args.day
        )
        all_written = self._all_written(result.ingest_status)
        return (
            self._report(result.rebuild.manifest, ~F.col("is_published"))
            and all_written
        )

    def page(self) -> bool:
        """Show the rows of a published dataset for one issuer or owner."""
        release = get_current_release(self._workspace())
        if release is None:
            print("nothing has been published yet")
            return False
        self._show(release.page(self.args.dataset, self.args.cik))
        return True

    def export(self) -> None:
        """Export each filing day's largest trades as CSV and print the output paths."""
        workspace = self._workspace()
        table = export_notable_trades(
            workspace, clean_transactions(workspace.lake.read()), self.args.day
        )
        for day, metadata in table.days().items():
            if self.args.day is None or day in self.args.day:
                print(table.folder_of(day, metadata).path)

    def backup(self) -> bool:
        """Back up all stored data and verify it with a test restore. Fails on any mismatch."""
        backups = self._backups()
        verification = backups.take(
            self._workspace(), rehearsal=Workspace.fresh(self.spark)
        )
        self._show(
            verification.partitions(self.spark).orderBy("is_intact", "filed_date")
        )
        for path in backups.released():
            print(f"no longer retained: {path}")
        return not verification.damaged()

    def restore(self) -> None:
        """Restore the workspace from a backup, discarding newer data. Fails on any mismatch."""
        self._show(self._backups().restore(self.args.date, self._workspace()))

    def unused(self) -> None:
        """List superseded folders. They can be removed while no job or reader is running."""
        workspace = self._workspace()
        for path in workspace.unused() + list_unused_releases(workspace):
            print(path)

    def stream(self) -> None:
        """Run a streaming job on the files that land in the input folder."""
        workspace = self._workspace()
        job = self.args.job
        interval = self.args.every
        if job == "parse_health":
            parse_health.monitor_documents(
                workspace, self._arrivals("filing_documents"), interval
            )
        elif job == "ingest":
            fetches_df = self._arrivals("index_fetches")
            query = start_ingest(
                workspace, fetches_df, self.args.input, interval, self.args.date_format
            )
            query.awaitTermination()
        else:
            stream_df = self._arrivals("form4_lake")
            live_views.VIEWS[job].start(
                workspace, stream_df, interval
            ).awaitTermination()

    def score(self) -> None:
        """Train a model, save it in the workspace, and overwrite its stored scores."""
        workspace = self._workspace()
        folder = f"models/{self.args.model}"
        store = ModelStore(workspace.folder / folder, self.args.reuse)
        scores_df = MODELS[self.args.model](self.spark, self.args.input, store)
        workspace.table(f"{folder}/scores").replace(scores_df)
        print(json.dumps(store.report(), indent=2))

    def query(self) -> None:
        """Run a named query on the input tables, and show the result or write it as Parquet."""
        result_df = discover_queries()[self.args.name](self.spark, self.args.input)
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            self._show(result_df)

    def _workspace(self) -> Workspace:
        return Workspace(self.spark, self.args.workspace)

    def _backups(self) -> Backups:
        return Backups(Folder(self.spark, self.args.backups))

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.input, name)

    def _arrivals(self, name: str) -> DataFrame:
        folder = table_path(self.args.input, name)
        return read_file_stream(self.spark, folder, name, self.args.batch_bytes)

    def _landing(self) -> Landing:
        reader = mirror.read_mirror if self.args.mirror else Landing.read
        return replace(
            reader(self.spark, self.args.input), date_format=self.args.date_format
        )

    def _downloads(self) -> DataFrame:
        if self.args.mirror:
            return mirror.read_market_files(self.spark, self.args.input)
        return self._table("market_fetches")

    def _show(self, df: DataFrame) -> None:
        df.show(self.args.rows, truncate=False)

    def _report(self, df: DataFrame, is_failure: Column) -> bool:
        self._show(df)
        return df.filter(is_failure).isEmpty()

    def _all_written(self, status_df: DataFrame) -> bool:
        none_failed = self._report(
            status_df.orderBy("filed_date"), F.col("outcome") != "written"
        )
        return none_failed and status_df.count() >= len(set(self.args.day or ()))


_DATE_ARGUMENT = {"type": dt.date.fromisoformat, "help": "as YYYY-MM-DD"}
_LANDING_OPTIONS = ("--workspace", "--input", "--mirror", "--date-format")

# The arguments that each command takes.
_COMMAND_OPTIONS = {
    Commands.load_history: ("--workspace", "--input"),
    Commands.inventory: ("--workspace",),
    Commands.status: ("--workspace",),
    Commands.ingest: (*_LANDING_OPTIONS, "--day"),
    Commands.redo: _LANDING_OPTIONS,
    Commands.backfill: (*_LANDING_OPTIONS, "start", "end"),
    Commands.trial: (*_LANDING_OPTIONS, "date", "--limit"),
    Commands.refresh_market: ("--workspace", "--input", "--mirror"),
    Commands.build: ("--workspace",),
    Commands.catch_up: ("--workspace",),
    Commands.publish: ("--workspace",),
    Commands.publish_lake: ("--workspace", "place"),
    Commands.nightly: (*_LANDING_OPTIONS, "--day"),
    Commands.page: ("--workspace", "dataset", "cik"),
    Commands.export: ("--workspace", "--day"),
    Commands.backup: ("--workspace", "--backups"),
    Commands.restore: ("--workspace", "--backups", "date"),
    Commands.unused: ("--workspace",),
    Commands.stream: (
        "--workspace",
        "--input",
        "job",
        "--every",
        "--batch-bytes",
        "--date-format",
    ),
    Commands.score: ("--workspace", "--input", "model", "--reuse"),
    Commands.query: ("--input", "name", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    queries = discover_queries()
    arguments = {
        "--workspace": {
            "required": True,
            "help": "the folder in which the jobs keep their tables",
        },
        "--input": {"required": True, "help": "the folder of input tables"},
        "--mirror": {
            "action": "store_true",
            "help": "the input is a copy of the archive's files",
        },
        "--day": _DATE_ARGUMENT
        | {"action": "append", "help": "only this filed date; may be repeated"},
        "--limit": {
            "type": int,
            "default": TRIAL_ENTRIES,
            "help": "index entries to take",
        },
        "--backups": {"required": True, "help": "the folder of backups"},
        "--every": {
            "help": "keep running and poll at this interval, such as '1 minute'"
        },
        "--batch-bytes": {
            "type": int,
            "default": BATCH_BYTES,
            "help": "the most input per batch",
        },
        "--date-format": {
            "help": "a further format of dates in documents, such as MM/dd/yyyy"
        },
        "place": {"help": "an empty folder, or that of an earlier publication"},
        "--output": {"help": "a new folder to write the result to"},
        "--reuse": {
            "action": "store_true",
            "help": "score with the saved model; don't train",
        },
        "start": _DATE_ARGUMENT,
        "end": _DATE_ARGUMENT,
        "date": _DATE_ARGUMENT,
        "dataset": {"choices": list(FILER_PAGES)},
        "cik": {"type": int},
        "job": {"choices": ["ingest", "parse_health", *live_views.VIEWS]},
        "model": {"choices": list(MODELS)},
        "name": {
            "choices": list(queries),
            "metavar": "NAME",
            "help": "one of the queries below",
        },
    }
    parser = argparse.ArgumentParser(prog="tradetrail", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for method, argument_names in _COMMAND_OPTIONS.items():
        name, summary = method.__name__.replace("_", "-"), method.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(method=method)
        for argument in argument_names:
            subparser.add_argument(argument, **arguments[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:32}{query.__doc__}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradetrail").setLevel(logging.INFO)
    spark = get_spark_session()
    try:
        return 1 if args.method(Commands(spark, args)) is False else 0
    finally:
        cleanup_scratch_folders(spark)
