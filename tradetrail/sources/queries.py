"""Run each ingestion step, from landed responses to typed rows, on the tables in `data_dir`.

All writes go to a fresh workspace; the input tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.sources import filings, form_index, listings, market, ownership
from tradetrail.sources.intake import IngestBatch
from tradetrail.sources.landing import HTTP_OK, Landing
from tradetrail.sources.tables import read_documents, read_table
from tradetrail.storage.scratch import ScratchSpace, materialize
from tradetrail.storage.workspace import Workspace


def _load_ingest_batch(spark: SparkSession, data_dir: str) -> IngestBatch:
    return IngestBatch.of(Landing.read(spark, data_dir), ScratchSpace(spark))


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _load_ingest_batch(spark, data_dir)
    return batch.resolve(batch.current_entries())


def parse_form_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every fetched index into typed entries, for all form types."""
    return form_index.parse_entries(read_table(spark, data_dir, "index_lines"))


def index_file_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate index fetches, flag the current one for each day, and upsert the rejected files."""
    validated_df = _load_ingest_batch(spark, data_dir).judged
    Workspace.fresh(spark).rejected_indexes.upsert(
        form_index.get_rejected_files(validated_df)
    )
    return validated_df.select(
        "fetch_id", "index_date", "verdict", "entry_count", "is_current"
    )


def rejected_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected index fetches, each with the reason and the file's leading text."""
    return form_index.get_rejected_files(_load_ingest_batch(spark, data_dir).judged)


def form4_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's Form 4 and 4/A entries, with their accession numbers and folders."""
    return _load_ingest_batch(spark, data_dir).current_entries().drop("fetch_id")


def pick_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ownership XML file in each filing folder."""
    return listings.select_documents(read_table(spark, data_dir, "filing_listings"))


def resolve_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry to its document and outcome, and upsert the skipped filings."""
    resolved_df = materialize(_resolved(spark, data_dir).drop("fetch_id", "filing"))
    Workspace.fresh(spark).skipped_filings.upsert(filings.skipped_filings(resolved_df))
    return resolved_df


def skipped_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries skipped by ingestion, each with the reason and the document to inspect."""
    return filings.skipped_filings(_resolved(spark, data_dir))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's index row count with the number of filings in the lake."""
    return filings.compute_index_coverage(_resolved(spark, data_dir))


def skip_drift_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly skip rates per filing agent to detect format changes."""
    return filings.detect_skip_drift(_resolved(spark, data_dir))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed document and quarantine the invalid ones with their bodies."""
    fetched_df = read_documents(spark, data_dir).filter(F.col("http_status") == HTTP_OK)
    validated_df = materialize(ownership.build_validation_report(fetched_df))
    Workspace.fresh(spark).quarantine.upsert(
        validated_df.filter(F.col("verdict") != "valid")
    )
    return validated_df.select("document_id", "filing_dir", "file_name", "verdict")


def parse_ownership_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed header of each valid document."""
    return ownership.filing_headers(read_documents(spark, data_dir))


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-derivative transactions of each valid document."""
    return ownership.transactions(read_documents(spark, data_dir))


def derivative_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derivative transactions of each valid document, which the lake excludes."""
    return ownership.derivative_transactions(read_documents(spark, data_dir))


def reporting_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all owners of each valid document, including joint filers."""
    return ownership.reporting_owners(read_documents(spark, data_dir))


def footnoted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each footnoted price with its footnote text."""
    return ownership.footnoted_prices(read_documents(spark, data_dir))


def market_fetch_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each market download is eligible to replace the snapshot."""
    return market.validate_downloads(
        read_table(spark, data_dir, "market_fetches")
    ).drop("fetched_at")
