"""Tests for ownership document parsing. All inputs are synthetic; many are deliberately malformed."""

from pyspark.sql import functions as F

from tests.support.builders import (
    day,
    document_xml,
    documents,
    owner_xml,
    transaction_xml,
)
from tests.support.compare import (
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tradetrail.sources import ownership

VALID_DOCUMENT = document_xml()


def _assert_verdict(spark, expected, *bodies):
    verdicts = collect_sorted_tuples(
        ownership.validate_documents(documents(spark, *bodies)),
        "document_id",
        "verdict",
    )
    assert [(bodies[n], actual) for n, actual in verdicts if actual != expected] == []
    assert len(verdicts) == len(bodies)


def _document_with_transaction(**fields):
    return document_xml([transaction_xml(), transaction_xml(**fields)])


def test_rejects_malformed_documents(spark):
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(12))
    _assert_verdict(
        spark,
        "malformed",
        None,
        "",
        "not xml",
        VALID_DOCUMENT[:-1],
        VALID_DOCUMENT + "junk",
        VALID_DOCUMENT + VALID_DOCUMENT,
        ' <?xml version="1.0"?>' + VALID_DOCUMENT,
        VALID_DOCUMENT.replace("Mills", "& Sons"),
        VALID_DOCUMENT.replace("Mills", "&nbsp;"),
        VALID_DOCUMENT.replace("Mills", "\x01"),
        f'<!DOCTYPE a [<!ENTITY e0 "x">{entities}]><a>&e12;</a>',
        '<!DOCTYPE a [<!ENTITY outside SYSTEM "other.xml">]><a>&outside;</a>',
    )


def test_invalid_utf8_invalidates_only_affected_document(spark):
    corrupt_body = F.when(
        F.col("document_id") == 0, F.lit(b"<a>\xff</a>").cast("string")
    )
    documents_df = documents(spark, VALID_DOCUMENT, VALID_DOCUMENT).withColumn(
        "body", F.coalesce(corrupt_body, "body")
    )
    validated_df = ownership.validate_documents(documents_df)
    assert collect_sorted_tuples(validated_df, "document_id", "verdict") == [
        (0, "malformed"),
        (1, "valid"),
    ]


def test_rejects_wrong_root_element(spark):
    _assert_verdict(
        spark,
        "wrong_root",
        "<html/>",
        f"<wrapper>{VALID_DOCUMENT}</wrapper>",
        VALID_DOCUMENT.replace("ownershipDocument", "OwnershipDocument"),
        VALID_DOCUMENT.replace(
            "<ownershipDocument>", '<ownershipDocument xmlns="urn:made-up">'
        ),
    )


def test_rejects_missing_owner_or_issuer(spark):
    no_issuer = VALID_DOCUMENT.replace("issuer>", "company>")
    _assert_verdict(
        spark, "missing_party", document_xml(owners=[], period="x"), no_issuer
    )


def test_single_invalid_field_invalidates_filing(spark):
    invalid_numbers = [
        "1,000",
        "12d",
        "1f",
        "NaN",
        "Infinity",
        "0x10",
        "1_0",
        "1e",
        ".",
        "1 0",
        "$5",
        "١",
    ]
    invalid_dates = [
        "",
        "06/01/2026",
        "2026-02-30",
        "2026-6-1",
        "2026",
        "20260601",
        "0000-01-01",
    ]
    invalid_bodies = [
        *(_document_with_transaction(shares=text) for text in invalid_numbers),
        _document_with_transaction(price="n/a"),
        _document_with_transaction(after="7d"),
        _document_with_transaction(date=None),
        *(_document_with_transaction(date=text) for text in invalid_dates),
        *(document_xml(period=text) for text in invalid_dates),
        *(document_xml(cik=text) for text in ("1.5", "1e3", "x", str(2**63))),
        document_xml(owners=[owner_xml("1.0"), owner_xml()]),
    ]
    _assert_verdict(spark, "invalid_field", *invalid_bodies)
    assert ownership.transactions(documents(spark, *invalid_bodies)).isEmpty()


def test_accepts_valid_edge_cases(spark):
    _assert_verdict(
        spark,
        "valid",
        "﻿" + VALID_DOCUMENT,
        f'<?xml version="1.0" encoding="UTF-16"?><!-- note -->{VALID_DOCUMENT}<!-- end -->\n',
        VALID_DOCUMENT.replace(
            "<ownershipDocument>", '<ownershipDocument xmlns:x="urn:made-up">'
        ),
        document_xml([]),
        document_xml(cik=str(2**63 - 1)),
        document_xml(cik="0" * 30 + "7"),
        document_xml(owners=[owner_xml(), owner_xml("x")]),
        document_xml(
            extra=transaction_xml(kind="derivative", date="soon", shares="many")
        ),
        document_xml(extra="<a>" * 5000 + "</a>" * 5000),
    )


def test_minimal_filing_uses_defaults(spark):
    minimal_xml = (
        "<ownershipDocument><periodOfReport>2026-06-02-04:00</periodOfReport><issuer/>"
        "<reportingOwner/><nonDerivativeTransaction><transactionDate>2026-06-02T23:00:00Z"
        "</transactionDate></nonDerivativeTransaction></ownershipDocument>"
    )
    date = day("2026-06-02")
    assert collect_sorted_tuples(
        ownership.filing_headers(documents(spark, minimal_xml)).drop("filing_dir")
    ) == [(0, False, date, 0, "", None, 0, "", False, False, False, None, 1)]
    assert collect_sorted_tuples(
        ownership.transactions(documents(spark, minimal_xml))
    ) == [(0, 0, "", date, "", None, None, "", None, None)]


def test_extracts_field_text(spark):
    cases = {
        "\r\n\t Two  Words ": "Two  Words",
        "A &amp; B &#8211; <![CDATA[<C>]]> É": "A & B – <C> É",
        "own<value>wrapped</value><value>second</value>": "wrapped",
        "own<value/>": "",
        "split<!-- by a comment --> text": "split text",
        "first</rptOwnerName><rptOwnerName>second": "first",
    }
    filing = document_xml(owners=[owner_xml(name=text) for text in cases])
    owners = collect_sorted_tuples(
        ownership.reporting_owners(documents(spark, filing)), "owner_seq", "owner_name"
    )
    assert owners == list(enumerate(cases.values()))


def test_header_uses_first_owner_and_document_form_type(spark):
    owners = [
        owner_xml("0000000042", director="TRUE"),
        owner_xml("7.5", director="yes"),
    ]
    documents_df = documents(
        spark, document_xml(owners=owners, form=" 4/A "), document_xml(form="4/a")
    )
    headers_df = ownership.filing_headers(documents_df)
    assert collect_sorted_tuples(
        headers_df, "document_id", "is_amendment", "owner_cik"
    ) == [
        (0, True, 42),
        (1, False, 100),
    ]
    joint_owners_df = ownership.reporting_owners(documents_df).filter("document_id = 0")
    assert collect_sorted_tuples(
        joint_owners_df, "owner_seq", "owner_count", "owner_cik", "is_director"
    ) == [
        (0, 2, 42, True),
        (1, 2, 0, False),
    ]


def test_missing_price_is_null_and_explicit_zero_is_preserved(spark):
    prices = {
        None: None,
        " ": None,
        "0": 0.0,
        " +1.25E3\n": 1250.0,
        ".5": 0.5,
        "-3.": -3.0,
    }
    filing = document_xml([transaction_xml(price=text) for text in prices])
    transactions_df = ownership.transactions(documents(spark, filing))
    assert collect_sorted_tuples(
        transactions_df, "transaction_seq", "price_per_share"
    ) == list(enumerate(prices.values()))


def test_transactions_are_numbered_in_document_order_at_any_depth(spark):
    fragments = [
        f"<!-- {transaction_xml(code='X')} -->",
        "<nonDerivativeHolding/>",
        f"<group>{transaction_xml(code='P')}</group>",
        transaction_xml(code="M", kind="derivative"),
        transaction_xml(code="s"),
    ]
    filing = document_xml(fragments, extra=transaction_xml(code="G"))
    transactions_df = ownership.transactions(documents(spark, filing))
    assert collect_sorted_tuples(
        transactions_df, "transaction_seq", "transaction_code"
    ) == [(0, "P"), (1, "s"), (2, "G")]


def test_double_overflow_invalidates_document(spark):
    bodies = [
        document_xml([transaction_xml(shares=text)])
        for text in ("1e308", "1e999", "-2e308")
    ]
    validated_df = ownership.validate_documents(documents(spark, *bodies))
    assert [
        row[1] for row in collect_sorted_tuples(validated_df, "document_id", "verdict")
    ] == [
        "valid",
        *["invalid_field"] * 2,
    ]


def test_additional_date_format_is_parsed_strictly(spark):
    valid_dates = ["07/13/2026", "07/13/2026 late", "2026-07-13"]
    invalid_dates = ["7/13/2026", "02/30/2026", "07-13-2026"]
    bodies = [
        document_xml([transaction_xml(date)], period="06/01/2026")
        for date in valid_dates + invalid_dates
    ]
    validated_df = ownership.validate_documents(documents(spark, *bodies), "MM/dd/yyyy")
    transactions_df = ownership.flatten(
        validated_df.filter("verdict = 'valid'"), "document_id"
    )
    assert [
        (n, str(date))
        for n, date in collect_sorted_tuples(
            transactions_df, "document_id", "transaction_date"
        )
    ] == [(n, "2026-07-13") for n in range(3)]


def test_derivative_with_invalid_field_is_flagged_and_kept(spark):
    fragments = [
        transaction_xml(kind="derivative", shares=text) for text in ("5", "5,0", None)
    ]
    derivatives_df = ownership.derivative_transactions(
        documents(spark, document_xml(fragments))
    )
    assert collect_sorted_tuples(
        derivatives_df, "derivative_seq", "shares", "has_bad_field"
    ) == [
        (0, 5.0, False),
        (1, None, True),
        (2, None, False),
    ]


def test_resolves_price_footnote_references(spark):
    footnote_refs = (
        '<footnoteId id="F1"/><footnoteId id="f1"/><footnoteId/><footnoteId id="F2"/>'
    )
    footnoted_price = transaction_xml(price="?").replace(
        "<value>?</value>", footnote_refs
    )
    footnoted_shares = transaction_xml().replace(
        "</transactionShares>", f"{footnote_refs}</transactionShares>"
    )
    footnotes = (
        '<footnotes><footnote id="F1"> From <b>$1</b> &amp; up </footnote>'
        '<footnote id="F1">again</footnote><footnote id="F2"> </footnote>'
        "<footnote>nameless</footnote></footnotes>"
    )
    filing = document_xml(
        [footnoted_shares, transaction_xml(price=None), footnoted_price],
        extra=footnotes,
    )
    prices_df = ownership.footnoted_prices(documents(spark, filing))
    assert collect_sorted_tuples(
        prices_df, "transaction_seq", "note_seq", "footnote_id", "footnote_text"
    ) == [
        (2, 0, "F1", "From $1 & up"),
        (2, 1, "f1", None),
        (2, 2, None, None),
        (2, 3, "F2", None),
    ]
    assert {row["price_per_share"] for row in collect_dicts(prices_df)} == {None}


def test_only_invalid_documents_keep_their_body(spark):
    report_df = ownership.build_validation_report(
        documents(spark, VALID_DOCUMENT, "<html/>")
    )
    assert collect_sorted_tuples(report_df, "verdict", "body") == [
        ("valid", None),
        ("wrong_root", "<html/>"),
    ]


def test_documents_are_parsed_once_and_never_shuffled(spark):
    plan = get_executed_plan(
        ownership.footnoted_prices(documents(spark, VALID_DOCUMENT))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
