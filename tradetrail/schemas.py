"""Explicit schemas for the stored and landing tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per non-derivative transaction and per index line that listed its filing.
LAKE_SCHEMA = _build_schema(
    accession_number=_STRING,
    is_amendment=_BOOLEAN,
    period_of_report=_DATE,
    issuer_cik=_LONG,
    issuer_name=_STRING,
    issuer_symbol=_STRING,
    owner_cik=_LONG,
    owner_name=_STRING,
    is_director=_BOOLEAN,
    is_officer=_BOOLEAN,
    is_ten_percent_owner=_BOOLEAN,
    officer_title=_STRING,
    transaction_seq=_INT,
    security_title=_STRING,
    transaction_date=_DATE,
    transaction_code=_STRING,
    shares=_DOUBLE,
    price_per_share=_DOUBLE,
    acquired_disposed=_STRING,
    shares_owned_after=_DOUBLE,
    ownership_form=_STRING,
    filed_date=_DATE,
)

TABLE_SCHEMAS = {
    "form4_lake": LAKE_SCHEMA,
    "lake_partitions": _build_schema(filed_date=_DATE, written_at=_TIMESTAMP),
    "market_closes": _build_schema(observation_date=_DATE, close_level=_DOUBLE),
    "price_reviews": _build_schema(
        review_id=_LONG,
        accession_number=_STRING,
        transaction_seq=_INT,
        is_error=_BOOLEAN,
        reviewed_at=_TIMESTAMP,
    ),
    "index_fetches": _build_schema(
        fetch_id=_LONG, index_date=_DATE, fetched_at=_TIMESTAMP, http_status=_INT
    ),
    "index_lines": _build_schema(line_id=_LONG, fetch_id=_LONG, line_text=_STRING),
    "filing_listings": _build_schema(
        listing_id=_LONG,
        filing_dir=_STRING,
        fetched_at=_TIMESTAMP,
        http_status=_INT,
        body=_STRING,
    ),
    "filing_documents": _build_schema(
        document_id=_LONG,
        filing_dir=_STRING,
        file_name=_STRING,
        fetched_at=_TIMESTAMP,
        http_status=_INT,
        body=_STRING,
    ),
    "market_fetches": _build_schema(
        download_id=_LONG, fetched_at=_TIMESTAMP, http_status=_INT, body=_STRING
    ),
}

# Natural key of a transaction. Excludes the accession number because an amendment doesn't
# reference its original filing.
GRAIN_KEY = [
    "issuer_cik",
    "owner_cik",
    "period_of_report",
    "transaction_seq",
    "transaction_date",
    "transaction_code",
]

# Identifies a filing line on a given filed date. Lake rows that share this key are duplicates.
LINE_KEY = ["accession_number", "filed_date", "transaction_seq"]

# Identifies an insider at an issuer.
OWNER_ISSUER_KEY = ["owner_cik", "issuer_cik"]

# Identifies an issuer's trading day.
ISSUER_DAY_KEY = ["issuer_cik", "transaction_date"]
