"""Builders for test input rows and documents. All names, numbers and text are synthetic."""

import datetime as dt
import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tradetrail.schemas import TABLE_SCHEMAS
from tradetrail.sources.landing import Landing


def day(text):
    return dt.date.fromisoformat(text)


def hour(offset):
    return dt.datetime(2026, 7, 1, tzinfo=dt.UTC) + dt.timedelta(hours=offset)


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet, empty unless provided, and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def deliver(source_dir, name, rows):
    """Write rows as a new Parquet file in a streaming source directory."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    file_index = len(list(Path(source_dir).iterdir()))
    pq.write_table(
        arrow_table(name, rows), f"{source_dir}/delivery-{file_index}.parquet"
    )


def trade(accession="A-1", on="2026-03-02", filed=None, **changes):
    """Build a lake row. By default, a director buys 100 shares at 10 and files on the same day."""
    return {
        "accession_number": accession,
        "is_amendment": False,
        "period_of_report": day(on),
        "issuer_cik": 1,
        "issuer_name": "Quorn Mills Co",
        "issuer_symbol": "QRN",
        "owner_cik": 100,
        "owner_name": "Vexley Ardo",
        "is_director": True,
        "is_officer": False,
        "is_ten_percent_owner": False,
        "officer_title": None,
        "transaction_seq": 0,
        "security_title": "Common Stock",
        "transaction_date": day(on),
        "transaction_code": "P",
        "shares": 100.0,
        "price_per_share": 10.0,
        "acquired_disposed": "A",
        "shares_owned_after": 1000.0,
        "ownership_form": "D",
        "filed_date": day(filed or on),
    } | changes


def lake(spark, *rows):
    return make_dataframe(spark, "form4_lake", rows)


def xml_element(name, *content):
    return f"<{name}>{''.join(content)}</{name}>"


def _value_element(name, text):
    return "" if text is None else xml_element(name, xml_element("value", text))


def transaction_xml(
    date="2026-06-01",
    code="S",
    shares="300",
    price="12.5",
    after="700",
    kind="nonDerivative",
):
    return xml_element(
        f"{kind}Transaction",
        _value_element("securityTitle", "Common Stock"),
        _value_element("transactionDate", date),
        xml_element("transactionCoding", xml_element("transactionCode", code)),
        xml_element(
            "transactionAmounts",
            _value_element("transactionShares", shares),
            _value_element("transactionPricePerShare", price),
            _value_element("transactionAcquiredDisposedCode", "D"),
        ),
        xml_element(
            "postTransactionAmounts",
            _value_element("sharesOwnedFollowingTransaction", after),
        ),
        xml_element(
            "ownershipNature", _value_element("directOrIndirectOwnership", "D")
        ),
    )


def owner_xml(cik="0000000100", name="Vexley Ardo", director="1"):
    return xml_element(
        "reportingOwner",
        xml_element(
            "reportingOwnerId",
            xml_element("rptOwnerCik", cik),
            xml_element("rptOwnerName", name),
        ),
        xml_element("reportingOwnerRelationship", xml_element("isDirector", director)),
    )


def document_xml(
    transactions=None, owners=None, form="4", period="2026-06-01", cik="1", extra=""
):
    transaction_elements = [transaction_xml()] if transactions is None else transactions
    return xml_element(
        "ownershipDocument",
        xml_element("documentType", form),
        xml_element("periodOfReport", period),
        xml_element(
            "issuer",
            xml_element("issuerCik", cik),
            xml_element("issuerName", "Quorn Mills Co"),
        ),
        *([owner_xml()] if owners is None else owners),
        xml_element("nonDerivativeTable", *transaction_elements),
        extra,
    )


def listing_json(*file_names):
    return json.dumps({"directory": {"item": [{"name": name} for name in file_names]}})


def responses(id_column, bodies, **common_fields):
    """Build one HTTP 200 response row per body, each with a distinct filing directory."""
    return [
        {
            id_column: i,
            "filing_dir": f"/folder/{i}",
            "fetched_at": hour(i),
            "http_status": 200,
            "body": body,
        }
        | common_fields
        for i, body in enumerate(bodies)
    ]


def documents(spark, *bodies):
    return make_dataframe(
        spark, "filing_documents", responses("document_id", bodies, file_name="f.xml")
    )


def entry_line(accession, form="4", name="VEXLEY ARDO", cik=100, date="20260601"):
    return f"{form:12}{name:40}  {cik:<10}  {date}    archive/data/1/{accession}.txt"


def market_csv(close_count, level=100, first="2020-01-01"):
    lines = [f"{day(first) + dt.timedelta(n)},{level + n}" for n in range(close_count)]
    return "\n".join(["observation_date,SP500", *lines, ""])


class LandingZoneBuilder:
    """Fluent builder that populates landing zone tables one response at a time."""

    def __init__(self):
        self.tables = defaultdict(list)

    def _add(self, table, id_column, at, **row):
        row_id = len(self.tables[table]) + 1
        fetched_at = hour(row_id if at is None else at)
        self.tables[table].append({id_column: row_id, "fetched_at": fetched_at, **row})
        return row_id

    def index(self, date, *lines, status=200, at=None):
        fetch_id = self._add(
            "index_fetches", "fetch_id", at, index_date=day(date), http_status=status
        )
        for text in lines:
            self._add("index_lines", "line_id", at, fetch_id=fetch_id, line_text=text)
        return self

    def listing(self, accession, body, status=200, at=None):
        row = {
            "filing_dir": self._folder(accession),
            "http_status": status,
            "body": body,
        }
        self._add("filing_listings", "listing_id", at, **row)
        return self

    def document(self, accession, body, status=200, name="form.xml", at=None):
        row = {
            "filing_dir": self._folder(accession),
            "http_status": status,
            "body": body,
        }
        self._add("filing_documents", "document_id", at, file_name=name, **row)
        return self

    def filing(self, accession, body=None, status=200):
        self.listing(accession, listing_json("form.xml"))
        return self.document(
            accession, document_xml() if body is None else body, status
        )

    def good_day(self, date, *accessions, at=None):
        """Add a daily index and its valid filings, each with one transaction."""
        for accession in accessions:
            self.filing(accession)
        return self.index(date, *map(entry_line, accessions), at=at)

    def failing_day(self, date, accession, at=None):
        return self.filing(accession, status=503).index(
            date, entry_line(accession), at=at
        )

    def landing(self, spark):
        table_names = (
            "index_fetches",
            "index_lines",
            "filing_listings",
            "filing_documents",
        )
        return Landing(
            *(make_dataframe(spark, name, self.tables[name]) for name in table_names)
        )

    @staticmethod
    def _folder(accession):
        return f"/archive/data/1/{accession.replace('-', '')}"
