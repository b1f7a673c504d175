import pytest
from pyspark.sql.functions import concat, lit

from priceloom.operators.decoding import decode_catalog_items, decode_price_items
from priceloom.operators.pages import assess_pages, filter_by_runs, parse_pages
from priceloom.sources.tables import SourceTables
from tests.support import body, entry, frame, make_page, get_physical_plan, values

VALID_BODY = body("prices", [{"marketSku": 1}], "next")


def test_parse_pages_classifies_outcomes(spark):
    # The malformed bodies are synthetic test data.
    cases = [
        (VALID_BODY, {}, "ok"),
        (VALID_BODY.replace("OK", "error"), {"http_status": 399}, "ok"),
        (VALID_BODY.replace("1", '"1"'), {}, "ok"),
        (
            VALID_BODY,
            {"transport_error": "reset", "http_status": 500},
            "transport_error",
        ),
        (VALID_BODY, {"http_status": None}, "transport_error"),
        ("<html>", {"http_status": 400}, "http_error"),
        ('{"status":"ERROR"}', {}, "api_error"),
        ('{"status":"ERROR"', {}, "malformed_body"),
        (VALID_BODY.replace("1", '"1", "a": 1, "a": 2'), {}, "ok"),
        (VALID_BODY + ',"x":1', {}, "malformed_body"),
        (f"{VALID_BODY},{VALID_BODY}", {}, "malformed_body"),
        (VALID_BODY + " and more", {}, "malformed_body"),
        (VALID_BODY.replace("1", "1x"), {}, "malformed_body"),
        (VALID_BODY.replace('"', "'"), {}, "malformed_body"),
        (f"[{VALID_BODY}]", {}, "malformed_body"),
        ('{"status":"OK","result":{"offers":[]}}', {}, "malformed_body"),
        ('{"result":{"offers":[],"paging":{}}}', {}, "malformed_body"),
        ("", {}, "malformed_body"),
        (None, {}, "malformed_body"),
    ]
    pages = [
        make_page("prices", page_no, text, **overrides)
        for page_no, (text, overrides, _) in enumerate(cases)
    ]
    parsed_df = parse_pages(frame(spark, "api_pages", pages))
    assert values(parsed_df, "page_no", "outcome", "records", "next_token") == [
        (page_no, outcome, *((1, "next") if outcome == "ok" else (None, None)))
        for page_no, (_, _, outcome) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("feed", "middle", "usable"),
    [
        ("prices", VALID_BODY, [0, 5, 9]),
        ("prices", "", [0]),
        ("prices", body("prices", [], ""), [0, 5]),
        ("suggestions", "", [0, 9]),
    ],
)
def test_scan_stops_at_failed_or_final_page_but_lookup_continues(
    spark, feed, middle, usable
):
    pages = [
        make_page(feed, 0, VALID_BODY),
        make_page(feed, 5, middle),
        make_page(feed, 9, VALID_BODY),
    ] * 2
    assessed_df = assess_pages(frame(spark, "api_pages", pages))
    assert values(assessed_df.filter("usable"), "page_no") == usable


def test_catalog_positions_do_not_depend_on_page_size(spark):
    entries = [
        entry("a", 1),
        entry("b", "2"),
        None,
        {"offer": {"shopSku": ""}},
        entry("", 0),
    ]
    pages = [
        make_page(
            "catalog",
            100 * start,
            body("catalog", entries[start : start + page_size], "on"),
            run_id=run_id,
        )
        for run_id, page_size in (("small", 1), ("large", 3))
        for start in range(0, len(entries), page_size)
    ]
    items_df = decode_catalog_items(frame(spark, "api_pages", pages))
    expected = [
        (0, 1, "a", True),
        (1, None, "b", False),
        (2, None, None, False),
        (3, None, "", False),
        (4, 0, "", True),
    ]
    assert values(items_df, "position", "product_id", "offer_id", "valid") == sorted(
        expected * 2
    )


def test_decoded_prices_preserve_full_precision(spark):
    amounts = [0.1 + 0.2, 1e-300, 2**53 - 1, 1.7976931348623157e308, 2e23, 5e-324]
    offers = [{"marketSku": 1, "price": {"value": amount}} for amount in amounts]
    items_df = decode_price_items(
        frame(spark, "api_pages", [make_page("prices", 0, body("prices", offers))])
    )
    assert values(items_df, "price") == sorted(amounts)


@pytest.mark.parametrize(("unknown_runs", "joined"), [(3, False), (1000, True)])
def test_filter_by_runs_uses_join_only_for_many_runs(
    spark, awkward_dir, unknown_runs, joined
):
    pages_df = SourceTables(spark, awkward_dir).pages
    runs_df = spark.range(unknown_runs + 1).select(
        concat(lit("r"), "id").alias("run_id")
    )
    filtered_df = filter_by_runs(pages_df, runs_df)
    assert ("Join" in get_physical_plan(filtered_df)) == joined
    assert values(filtered_df) == values(pages_df.filter("run_id = 'r1'"))
