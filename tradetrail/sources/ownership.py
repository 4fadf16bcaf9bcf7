"""Parse ownership documents, the XML filings in which insiders report transactions.

Each document is parsed once into a nested struct of raw strings. Casts, defaults and validation
are all Spark expressions over that struct, and no step here shuffles a document body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions import xml
from tradetrail.functions.text import (
    null_to_empty,
    to_flag,
    to_integer,
    to_leading_date,
    to_finite_number,
    normalize_date_format,
)
from tradetrail.sources.landing import HTTP_NOT_FOUND, HTTP_OK

ROOT_TAG = "ownershipDocument"
AMENDMENT_FORM = "4/A"

# Verdicts for documents that were fetched successfully but failed validation.
INVALID_VERDICTS = ("malformed", "wrong_root", "missing_party", "invalid_field")


def _leaf_field(path: str) -> xml.Field:
    """Define a field whose text is either in the element itself or in a `value` child."""
    return xml.first(path, xml.text("value"))


_PRICE_PATH = "transactionAmounts/transactionPricePerShare"

# Fields shared by derivative and non-derivative transactions.
_TRADE_FIELDS = {
    "title": _leaf_field("securityTitle"),
    "date": _leaf_field("transactionDate"),
    "code": _leaf_field("transactionCoding/transactionCode"),
    "shares": _leaf_field("transactionAmounts/transactionShares"),
    "side": _leaf_field("transactionAmounts/transactionAcquiredDisposedCode"),
}

# Fields required for validation and the lake. Other sections are parsed only on request.
_FILING_FIELDS = {
    "root": xml.tag(),
    "form": _leaf_field("documentType"),
    "period": _leaf_field("periodOfReport"),
    "issuer": xml.first(
        "issuer",
        xml.record(
            cik=_leaf_field("issuerCik"),
            name=_leaf_field("issuerName"),
            symbol=_leaf_field("issuerTradingSymbol"),
        ),
    ),
    "owners": xml.children(
        "reportingOwner",
        xml.record(
            cik=_leaf_field("reportingOwnerId/rptOwnerCik"),
            name=_leaf_field("reportingOwnerId/rptOwnerName"),
            is_director=_leaf_field("reportingOwnerRelationship/isDirector"),
            is_officer=_leaf_field("reportingOwnerRelationship/isOfficer"),
            is_ten_percent_owner=_leaf_field(
                "reportingOwnerRelationship/isTenPercentOwner"
            ),
            title=_leaf_field("reportingOwnerRelationship/officerTitle"),
        ),
    ),
    "transactions": xml.descendants(
        "nonDerivativeTransaction",
        xml.record(
            **_TRADE_FIELDS,
            price=_leaf_field(_PRICE_PATH),
            owned_after=_leaf_field(
                "postTransactionAmounts/sharesOwnedFollowingTransaction"
            ),
            ownership=_leaf_field("ownershipNature/directOrIndirectOwnership"),
        ),
    ),
    "derivatives": xml.descendants(
        "derivativeTransaction", xml.record(code=_TRADE_FIELDS["code"])
    ),
}

_DERIVATIVE_FIELDS = {
    "derivatives": xml.descendants(
        "derivativeTransaction",
        xml.record(
            **_TRADE_FIELDS,
            strike=_leaf_field("conversionOrExercisePrice"),
            expiry=_leaf_field("expirationDate"),
        ),
    ),
}

_FOOTNOTE_FIELDS = {
    "price_notes": xml.descendants(
        "nonDerivativeTransaction",
        xml.first(_PRICE_PATH, xml.children("footnoteId", xml.attribute("id"))),
    ),
    "footnotes": xml.descendants(
        "footnote", xml.record(id=xml.attribute("id"), text=xml.text_content())
    ),
}


def _is_invalid_number(text: Column) -> Column:
    return text.isNotNull() & to_finite_number(text).isNull()


def _is_invalid_date(text: Column) -> Column:
    return text.isNotNull() & to_leading_date(text).isNull()


def _is_invalid_cik(text: Column) -> Column:
    return text.isNotNull() & to_integer(text).isNull()


def _cik(text: Column) -> Column:
    return F.coalesce(to_integer(text), F.lit(0))


def _is_invalid_transaction(transaction: Column) -> Column:
    return (
        to_leading_date(transaction["date"]).isNull()
        | _is_invalid_number(transaction["shares"])
        | _is_invalid_number(transaction["price"])
        | _is_invalid_number(transaction["owned_after"])
    )


def _classify_document(status: Column, filing: Column) -> Column:
    owner = F.get(filing["owners"], 0)
    has_invalid_field = (
        to_leading_date(filing["period"]).isNull()
        | _is_invalid_cik(filing["issuer"]["cik"])
        | _is_invalid_cik(owner["cik"])
        | F.exists(filing["transactions"], _is_invalid_transaction)
    )
    return (
        F.when(status == HTTP_NOT_FOUND, "not_found")
        .when(status != HTTP_OK, "http_error")
        .when(filing["root"].isNull(), "malformed")
        .when(filing["root"] != ROOT_TAG, "wrong_root")
        .when(filing["issuer"].isNull() | owner.isNull(), "missing_party")
        .when(has_invalid_field, "invalid_field")
        .otherwise("valid")
    )


def _with_iso_dates(filing: Column, date_format: str) -> Column:
    def normalize_field(record: Column, name: str) -> Column:
        return record.withField(name, normalize_date_format(record[name], date_format))

    transactions = F.transform(
        filing["transactions"], lambda txn: normalize_field(txn, "date")
    )
    return normalize_field(filing, "period").withField("transactions", transactions)


def validate_documents(
    documents: DataFrame, date_format: str | None = None, **sections: xml.Field
) -> DataFrame:
    """Add a `filing` struct of raw strings and a validation `verdict` to each response.

    One invalid date or number invalidates the whole filing, since keeping its other transactions
    would silently understate the trade. Derivatives, holdings and joint filers never invalidate
    it. `date_format` is an additional accepted format for the period and transaction dates.
    """
    status = F.col("http_status")
    body = F.when(status == HTTP_OK, F.col("body"))
    parsed_df = documents.withColumn(
        "filing", xml.extract(body, xml.record(**_FILING_FIELDS | sections))
    )
    if date_format:
        parsed_df = parsed_df.withColumn(
            "filing", _with_iso_dates(F.col("filing"), date_format)
        )
    return parsed_df.withColumn("verdict", _classify_document(status, F.col("filing")))


def get_valid_filings(documents: DataFrame, **sections: xml.Field) -> DataFrame:
    fetched_df = documents.filter(F.col("http_status") == HTTP_OK)
    return validate_documents(fetched_df, **sections).filter(
        F.col("verdict") == "valid"
    )


def build_validation_report(documents: DataFrame) -> DataFrame:
    """Return each response with its `verdict`, retaining `body` only for invalid documents."""
    invalid_body = F.when(F.col("verdict").isin(*INVALID_VERDICTS), F.col("body"))
    return validate_documents(documents).withColumn("body", invalid_body).drop("filing")


def _owner_columns(owner: Column) -> list[Column]:
    relationship_flags = ("is_director", "is_officer", "is_ten_percent_owner")
    return [
        _cik(owner["cik"]).alias("owner_cik"),
        null_to_empty(owner["name"]).alias("owner_name"),
        *(to_flag(owner[flag]).alias(flag) for flag in relationship_flags),
    ]


def header_columns(filing: Column) -> list[Column]:
    """Return the filing-level columns of a valid filing, using its first reporting owner."""
    issuer = filing["issuer"]
    owner = F.get(filing["owners"], 0)
    return [
        filing["form"].eqNullSafe(AMENDMENT_FORM).alias("is_amendment"),
        to_leading_date(filing["period"]).alias("period_of_report"),
        _cik(issuer["cik"]).alias("issuer_cik"),
        null_to_empty(issuer["name"]).alias("issuer_name"),
        issuer["symbol"].alias("issuer_symbol"),
        *_owner_columns(owner),
        owner["title"].alias("officer_title"),
    ]


def _trade_columns(trade: Column) -> list[Column]:
    return [
        null_to_empty(trade["title"]).alias("security_title"),
        to_leading_date(trade["date"]).alias("transaction_date"),
        null_to_empty(trade["code"]).alias("transaction_code"),
    ]


def flatten(filings: DataFrame, *filing_columns: Column | str) -> DataFrame:
    """Return one typed row per non-derivative transaction, with `filing_columns` first.

    A missing number, such as a price given only in a footnote, is null and never 0.
    """
    exploded_trades = F.posexplode("filing.transactions").alias(
        "transaction_seq", "trade"
    )
    trades_df = filings.select(*filing_columns, exploded_trades)
    trade = F.col("trade")
    return trades_df.select(
        *trades_df.columns[:-1],
        *_trade_columns(trade),
        to_finite_number(trade["shares"]).alias("shares"),
        to_finite_number(trade["price"]).alias("price_per_share"),
        null_to_empty(trade["side"]).alias("acquired_disposed"),
        to_finite_number(trade["owned_after"]).alias("shares_owned_after"),
        trade["ownership"].alias("ownership_form"),
    )


def filing_headers(documents: DataFrame) -> DataFrame:
    """Return one typed header row per valid document."""
    return get_valid_filings(documents).select(
        "document_id",
        "filing_dir",
        *header_columns(F.col("filing")),
        F.size("filing.transactions").alias("transaction_count"),
    )


def transactions(documents: DataFrame) -> DataFrame:
    """Return the non-derivative transactions of valid documents, numbered in document order."""
    return flatten(get_valid_filings(documents), "document_id")


def derivative_transactions(documents: DataFrame) -> DataFrame:
    """Return option, warrant and unit transactions. Rows with bad fields are flagged and kept."""
    exploded_trades = F.posexplode("filing.derivatives").alias(
        "derivative_seq", "trade"
    )
    trade = F.col("trade")
    has_bad_field = (
        _is_invalid_date(trade["date"])
        | _is_invalid_date(trade["expiry"])
        | _is_invalid_number(trade["shares"])
        | _is_invalid_number(trade["strike"])
    )
    return (
        get_valid_filings(documents, **_DERIVATIVE_FIELDS)
        .select("document_id", exploded_trades)
        .select(
            "document_id",
            "derivative_seq",
            *_trade_columns(trade),
            null_to_empty(trade["side"]).alias("acquired_disposed"),
            to_finite_number(trade["shares"]).alias("shares"),
            to_finite_number(trade["strike"]).alias("exercise_price"),
            to_leading_date(trade["expiry"]).alias("expiration_date"),
            has_bad_field.alias("has_bad_field"),
        )
    )


def reporting_owners(documents: DataFrame) -> DataFrame:
    """Return all owners of each valid document, including joint filers omitted from the lake."""
    filing_columns = {
        "owner_count": F.size("filing.owners"),
        "issuer_cik": _cik(F.col("filing.issuer.cik")),
    }
    return (
        get_valid_filings(documents)
        .withColumns(filing_columns)
        .select("*", F.posexplode("filing.owners").alias("owner_seq", "owner"))
        .select(
            "document_id", "owner_seq", *filing_columns, *_owner_columns(F.col("owner"))
        )
    )


def owner_rosters(documents: DataFrame) -> DataFrame:
    """Return each valid document's sorted, distinct, non-missing owner CIKs as `owners`."""
    ciks = F.transform("filing.owners", lambda owner: _cik(owner["cik"]))
    distinct_ciks = F.sort_array(F.array_distinct(F.filter(ciks, lambda cik: cik != 0)))
    return get_valid_filings(documents).select(
        "document_id", distinct_ciks.alias("owners")
    )


def footnoted_prices(documents: DataFrame) -> DataFrame:
    """Return each footnote referenced by a transaction price, with its text. Requires no join."""
    trades_df = flatten(
        get_valid_filings(documents, **_FOOTNOTE_FIELDS),
        "document_id",
        "filing.price_notes",
        "filing.footnotes",
    )
    footnote_refs = F.posexplode(F.get("price_notes", "transaction_seq")).alias(
        "note_seq", "footnote_id"
    )
    matches = F.filter(
        "footnotes", lambda footnote: footnote["id"] == F.col("footnote_id")
    )
    return trades_df.select("*", footnote_refs).select(
        "document_id",
        "transaction_seq",
        "note_seq",
        "transaction_code",
        "price_per_share",
        "footnote_id",
        F.get(matches, 0)["text"].alias("footnote_text"),
    )
