"""Tests for filing directory listings. All inputs are synthetic; some are deliberately malformed."""

from tests.support.builders import (
    LandingZoneBuilder,
    make_dataframe,
    listing_json,
    responses,
)
from tests.support.compare import collect_sorted_tuples
from tradetrail.sources.listings import select_documents


def _assert_selected_documents(spark, expected):
    listings_df = make_dataframe(
        spark, "filing_listings", responses("listing_id", expected)
    )
    selected = collect_sorted_tuples(
        select_documents(listings_df), "listing_id", "outcome", "file_name"
    )
    assert (
        dict(zip(expected, (name or outcome for _, outcome, name in selected)))
        == expected
    )


def test_prefers_filer_xml_over_primary_doc(spark):
    _assert_selected_documents(
        spark,
        {
            listing_json("a.txt", "primary_doc.xml", "Own.XML", "later.xml"): "Own.XML",
            listing_json("PRIMARY_DOC_2.xml", "primary_doc.xml"): "PRIMARY_DOC_2.xml",
            listing_json("primary_doc.xml", " primary_doc.xml"): " primary_doc.xml",
            listing_json(*(f"{n}.htm" for n in range(5000)), "é.xml"): "é.xml",
            listing_json("a.xml ", "xml"): "no_document",
        },
    )


def test_ignores_missing_and_malformed_json_fields(spark):
    _assert_selected_documents(
        spark,
        {
            "{}": "no_document",
            ' {"directory": null}\n': "no_document",
            '{"directory": 5}': "no_document",
            '{"directory": {"item": "a.xml"}}': "no_document",
            '{"directory": {"item": [{"size": 1}, null, 7, {"name": "a.xml"}]}}': "a.xml",
            '{"directory": {"item": [{"size": 1, "size": 2, "name": "b.xml"}]}}': "b.xml",
        },
    )


def test_body_that_is_not_a_json_object_is_fetch_error(spark):
    valid_body = listing_json("a.xml")
    bodies = [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body + "x",
        valid_body * 2,
    ]
    bodies += [f'{valid_body},"end"', f'{valid_body},"end"]']
    _assert_selected_documents(
        spark, dict.fromkeys([*bodies, valid_body.replace('"', "'")], "fetch_error")
    )


def test_uses_latest_listing_even_if_its_fetch_failed(spark):
    valid_body = listing_json("a.xml")
    zone = (
        LandingZoneBuilder()
        .listing("1", None, 404, at=2)
        .listing("1", valid_body, at=1)
    )
    zone.listing("2", valid_body, at=1).listing("2", valid_body, 429, at=1)
    selected_df = select_documents(zone.landing(spark).listings)
    assert collect_sorted_tuples(selected_df, "listing_id", "outcome", "file_name") == [
        (1, "missing_dir", None),
        (4, "fetch_error", None),
    ]
