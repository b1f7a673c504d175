import re
from datetime import date, datetime

import pytest

from priceloom.marketplace import FEE_MAPPING, SnapshotRules
from priceloom.operators.accounts import get_account_campaigns
from priceloom.operators.snapshot import build_snapshot_from_pages
from priceloom.queries.snapshots import (
    price_snapshot,
    price_snapshot_from_records,
    price_snapshot_strict,
)
from priceloom.schemas import VALUE_COLUMNS
from priceloom.sources.tables import SourceTables
from tests.support import (
    NOON,
    make_account_tables,
    body,
    entry,
    make_manifest,
    make_page,
    get_physical_plan,
    make_priced_pages,
    recorded_plans,
    values,
    write_tables,
)


def price(product_id, **fields):
    return {"marketSku": product_id, "price": fields}


def make_suggestion(product_id, *items):
    return {
        "marketSku": product_id,
        "priceSuggestion": [dict(zip(("type", "price"), item)) for item in items],
    }


def make_tariff(offer_id, product_id, *items):
    fees = [dict(zip(("type", "percent", "amount"), item)) for item in items]
    return {"shopSku": offer_id, "marketSku": product_id, "tariffs": fees}


SECOND_PAGE_ENTRIES = [
    entry("A2", 101),
    entry("C", 103),
    entry("D", 104),
    entry("E", 105),
    entry("Z", 0),
]
FIRST_PAGE_PRICES = [
    price(102, value=0, vat=2),
    price(101, value=100, discountBase=120, vat=7),
]
SECOND_PAGE_PRICES = [
    price(101, value=90),
    price(103),
    price(104, value=None),
    price(999, value=5, vat=7),
    price(0, value=1),
]
SUGGESTIONS = [
    make_suggestion(101, ("BUYBOX", 92), ("BUYBOX", 93), ("OTHER", 1), ("BUYBOX",)),
    make_suggestion(102, ("OTHER", 7)),
    make_suggestion(103),
    make_suggestion(105, ("BUYBOX", 55)),
]
TARIFFS = [
    make_tariff(
        "A", 101, ("FEE", 8, 4.5), ("FULFILLMENT", 9, 30), ("AGENCY_COMMISSION", 1.5, 2)
    ),
    make_tariff("A", 101, ("FEE", 6), ("FEE",)),
    make_tariff("A2", 101, ("FEE", 99)),
    make_tariff("B", 103, ("FEE", 77)),
    make_tariff("B", 102, ("FEE", 0), ("OTHER", 3)),
]
PAGES = [
    make_page("catalog", 0, body("catalog", [entry("A", 101), entry("B", 102)], "p1")),
    make_page("catalog", 1, body("catalog", SECOND_PAGE_ENTRIES, "p2")),
    make_page("catalog", 2, '{"status":"ERROR"}'),
    make_page("catalog", 3, body("catalog", [entry("F", 106)])),
    make_page("prices", 0, body("prices", FIRST_PAGE_PRICES, "p1")),
    make_page("prices", 1, body("prices", SECOND_PAGE_PRICES)),
    make_page("suggestions", 0, body("suggestions", SUGGESTIONS)),
    make_page("tariffs", 0, body("tariffs", TARIFFS)),
    make_page("prices", 0, body("prices", [price(105, value=1)]), account_id=2),
]


def sellers(count):
    """Build account tables for `count` active accounts with synthetic credentials."""
    return make_account_tables(
        *((n, n, "Active", "t", f"app-{n}", f"900{n}") for n in range(1, count + 1))
    )


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    run = make_manifest(run_ts=datetime(2024, 1, 1, 21, 30))
    input_dir = tmp_path_factory.mktemp("example")
    return write_tables(input_dir, api_pages=PAGES, refresh_runs=[run], **sellers(2))


def test_snapshot_matches_hand_calculated_values(spark, worked_example):
    snapshot_df = price_snapshot(spark, worked_example)
    assert values(snapshot_df, "product_id", *VALUE_COLUMNS) == [
        (0, "Z", None, None, None, None, None, None, None),
        (101, "A", 90, 120, 0.0, 93, 6, 30, 1.5),
        (102, "B", 0, None, 0.1, None, 0, None, None),
        (103, "C", None, None, None, None, None, None, None),
        (104, "D", None, None, 0.0, None, None, None, None),
        (105, "E", None, None, None, 55, None, None, None),
    ]
    assert set(values(snapshot_df, "api_id", "shop_id", "date")) == {
        ("9001", 2, date(2024, 1, 2))
    }


def test_snapshot_rules_can_be_overridden(spark, worked_example):
    rules = SnapshotRules(
        vat_without_code=0.22,
        recommended_type="OTHER",
        fees=FEE_MAPPING | {"equering_cost": ("AGENCY_COMMISSION", "amount")},
        shop_id=5,
        time_zone="UTC",
    )
    tables = SourceTables(spark, worked_example)
    snapshot_df = build_snapshot_from_pages(
        tables.pages, tables.runs, get_account_campaigns(tables.attributes), rules
    )
    changed_columns = ("vat", "recommended_price", "equering_cost", "shop_id", "date")
    assert values(snapshot_df.filter("product_id = 101"), *changed_columns) == [
        (0.22, 1, 2, 5, date(2024, 1, 1))
    ]


def test_bodies_are_read_once_and_never_shuffled(spark, worked_example):
    with recorded_plans() as intermediate_plans:
        plan = get_physical_plan(price_snapshot(spark, worked_example))
    [parse_plan] = [step for step in (*intermediate_plans, plan) if "body#" in step]
    assert parse_plan.count("FileScan") == 1 and not re.search(
        "Join|Aggregate|Exchange", parse_plan
    )
    assert plan.count("Exchange hashpartitioning(run_id") == 2
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_strict_snapshot_drops_only_accounts_with_invalid_data(
    spark, tmp_path, output_dir
):
    # The malformed bodies are synthetic test data.
    pages = [
        *make_priced_pages({1: 10}, account_id=1),
        make_page("tariffs", 0, "<html>", account_id=1),
        *make_priced_pages({1: 10}, account_id=2),
        make_page("tariffs", 0, '{"status":"OK"}', account_id=2),
        make_page(
            "catalog",
            0,
            body("catalog", [entry("a", 1), entry("b", None)]),
            account_id=3,
        ),
        make_page("catalog", 0, body("catalog", [entry("a", 1)]), account_id=4),
        make_page("prices", 0, body("prices", [price(999, vat=9)]), account_id=4),
    ]
    input_dir = write_tables(
        tmp_path, api_pages=pages, refresh_runs=[make_manifest()], **sellers(4)
    )
    assert values(
        price_snapshot_strict(spark, input_dir, output_dir), "account_id"
    ) == [1]
    assert values(
        spark.read.parquet(f"{output_dir}/dropped_accounts"), "account_id", "reason"
    ) == [
        (2, "malformed_body"),
        (3, "bad_catalog_entry"),
        (4, "unknown_vat"),
    ]


def test_invalid_typed_records_are_reported_without_dropping_valid_data(
    spark, tmp_path, output_dir
):
    metadata = {"run_id": "r1", "account_id": 1, "fetched_at": NOON}
    input_dir = write_tables(
        tmp_path,
        catalog_entries=[
            metadata | {"seq": 0, "status": "READY", "market_sku": 1},
            metadata | {"seq": 1, "status": "HIDDEN", "market_sku": 1},
            metadata | {"seq": 2, "status": "READY", "market_sku": 1, "shop_sku": "a"},
        ],
        price_records=[
            metadata | {"seq": 7, "market_sku": 1, "price": {"value": 3.0, "vat": 9}}
        ]
        * 2,
        refresh_runs=[make_manifest()],
        **sellers(1),
    )
    snapshot_df = price_snapshot_from_records(spark, input_dir, output_dir)
    assert values(snapshot_df, "offer_id", "price", "vat") == [("a", 3.0, None)]
    invalid_df = spark.read.parquet(f"{output_dir}/faulty_records")
    assert values(invalid_df, "seq", "reason") == [
        (0, "bad_catalog_entry"),
        (7, "unknown_vat"),
    ]
