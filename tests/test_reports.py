"""Boundary tests for each report, with hand-calculated expected results."""

from datetime import timedelta

import pytest

from priceloom.queries import discover_queries
from tests.support import (
    MONDAY,
    NOON,
    make_account_tables,
    make_manifest,
    make_page,
    stored_rows,
    values,
    write_tables,
)

pytestmark = pytest.mark.together

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    def run_report(name, **tables):
        return discover_queries()[name](
            spark, write_tables(tmp_path_factory.mktemp(name), **tables)
        )

    return run_report


def day(offset):
    return MONDAY + timedelta(offset)


def record(seq, fetched_at=NOON, run_id="r1", product=1, **fields):
    metadata = {"run_id": run_id, "account_id": 1, "seq": seq, "fetched_at": fetched_at}
    return metadata | {"market_sku": product} | fields


def listed(seq, product, offer_id, run_id="r1"):
    return record(
        seq, run_id=run_id, product=product, status="READY", shop_sku=offer_id
    )


def quote(seq, fetched_at, price):
    return record(
        seq, fetched_at, price_suggestion=[{"type": "BUYBOX", "price": price}]
    )


def test_price_index_chains_geometric_means_of_matched_products(report):
    rows = [("a", 1, 0, 10.0), ("a", 2, 0, 10.0), ("a", 1, 3, 80.0), ("a", 2, 3, 5.0)]
    rows += [("a", 3, 3, 7.0), ("a", 1, 4, 0.0), ("a", 3, 4, 3.5), ("a", 9, 5, 1.0)]
    actual = values(report("campaign_price_index", price_history=stored_rows(rows)))
    expected = [(0, 1, 100), (2, 2, 200), (1, 0.5, 100), (0, 1, 100)]
    assert [row[2:] for row in actual] == [pytest.approx(row) for row in expected]


def test_price_levels_split_fourfold_ratio_symmetrically(report):
    rows = [("a", 1, 0, 1.0), ("b", 1, 0, 4.0), ("a", 2, 0, 5.0), ("b", 2, 0, 20.0)]
    result_df = report(
        "campaign_price_levels", price_history=stored_rows([*rows, ("a", 3, 0, 9.0)])
    )
    assert values(result_df) == [
        ("a", 2, pytest.approx(0.5)),
        ("b", 2, pytest.approx(2)),
    ]


def test_missing_snapshot_day_does_not_delist_products(report):
    rows = [("a", 1, 0, 1.0), ("a", 1, 2, None), ("a", 2, 3, 1.0), ("a", 1, 5, 1.0)]
    result_df = report(
        "assortment_changes", price_history=stored_rows([*rows, ("a", 2, 5, 1.0)])
    )
    assert values(result_df.drop("api_id")) == [
        (day(3), 1, "delisted", day(2), day(2)),
        (day(3), 2, "listed", day(2), None),
        (day(5), 1, "relisted", day(3), day(2)),
    ]


def test_price_is_forward_filled_for_at_most_seven_days(report):
    rows = stored_rows([("a", 1, 0, 0.0), ("a", 1, 8, None)])
    result_df = report("daily_price_fill", price_history=rows)
    assert values(result_df, "date", "observed", "price") == [
        *((day(offset), offset == 0, 0.0) for offset in range(8)),
        (day(8), True, None),
    ]


def test_discount_audit_uses_fourteen_day_lookback(report):
    rows = stored_rows(
        [("a", 1, 0, 100.0), *(("a", 1, offset, 75.0) for offset in (14, 15, 30))]
    )
    result_df = report(
        "discount_audit", price_history=[row | {"old_price": 100.0} for row in rows]
    )
    assert values(
        result_df, "date", "discount", "prior_days", "prior_high", "verdict"
    ) == [
        (day(14), 0.25, 1, 100.0, "supported"),
        (day(15), 0.25, 1, 75.0, "inflated"),
        (day(30), 0.25, 0, None, "unknown"),
    ]


def test_net_proceeds_deduct_vat_from_price(report):
    fees = {"sales_percent": 8.0, "equering_cost": 2.0, "fbo_fulfillment_amount": 30.0}
    first, second = stored_rows([("a", 1, 0, 120.0), ("a", 2, 0, 50.0)])
    rows = [first | fees | {"vat": 0.2, "recommended_price": 60.0}, second]
    assert [row[3:] for row in values(report("net_proceeds", price_history=rows))] == [
        pytest.approx((120, 20, 42, 58, 14, False)),
        (50, 0, 0, 50, None, True),
    ]


def test_backtest_moves_price_toward_previous_recommendation_by_at_most_five_percent(
    report,
):
    rows = stored_rows([("a", 1, offset, 100.0) for offset in (0, 1, 5, 6)])
    rows = [
        row | {"recommended_price": target}
        for row, target in zip(rows, (50.0, 96.0, None, 200.0))
    ]
    [actual] = values(report("backtest_repricing", price_history=rows))
    assert actual[2:] == pytest.approx(
        (4, 3, 1, 2, 100, (100 + 95 + 96 + 96) / 4, 100.8)
    )


def test_schema_drift_detects_added_removed_and_retyped_fields(report):
    # All bodies, including the malformed ones, are synthetic test data.
    bodies = [
        '{"a":[1,2.5,null],"b":1,"b":true}',
        '{"a":["1"]}',
        '{"c":NaN}',
        "[{}]",
        '{"c":1',
    ]
    pages = [
        make_page("prices", n, bodies[n], fetched_at=NOON + timedelta(n))
        for n in range(5)
    ]
    result_df = report("feed_schema_drift", api_pages=pages * 2)
    assert values(
        result_df, "path", "kind", "occurrences", "appeared", "vanished", "usual_kind"
    ) == [
        ("$", "object", 2, False, False, "object"),
        ("$.a", "array", 2, False, False, "array"),
        ("$.a[]", "null", 1, False, True, "number"),
        ("$.a[]", "number", 2, False, True, "number"),
        ("$.a[]", "string", 1, True, False, "number"),
        ("$.b", "boolean", 1, False, True, "boolean"),
    ]


def test_quote_is_valid_from_fetch_time_through_48_hours(report):
    timestamps = [
        NOON - MICROSECOND,
        NOON,
        NOON + 48 * HOUR,
        NOON + 48 * HOUR + MICROSECOND,
    ]
    prices = [
        record(seq, ts, price={"value": 1.0}) for seq, ts in enumerate(timestamps)
    ]
    quotes = [quote(9, NOON, 0.0), quote(8, NOON, 5.0)]
    result_df = report(
        "buybox_as_of_price", price_records=prices, suggestion_records=quotes
    )
    assert values(result_df, "seq", "recommended_price") == list(
        enumerate([None, 0.0, 0.0, None])
    )


def test_lookup_leaves_quota_window_after_3600_seconds(report):
    timestamps = [NOON, NOON, NOON + HOUR - MICROSECOND, NOON + HOUR, NOON + HOUR]
    lookups = [record(seq, ts) for seq, ts in enumerate(timestamps)] * 2
    result_df = report("suggestion_quota_usage", suggestion_records=lookups)
    assert values(result_df, "records", "peak_load", "peak_at") == [
        (5, 3, NOON + HOUR - MICROSECOND)
    ]


def test_fetch_overlap_includes_interval_boundaries(report):
    intervals = {
        "a": (0 * HOUR, HOUR),
        "b": (HOUR, 2 * HOUR),
        "c": (2 * HOUR + MICROSECOND, 3 * HOUR),
    }
    rows = [
        record(n, NOON + offset, run)
        for run, bounds in intervals.items()
        for n, offset in enumerate(bounds)
    ]
    result_df = report("overlapping_fetches", price_records=rows)
    assert values(result_df) == [(1, "a", "b", NOON + HOUR, NOON + HOUR)]


def test_detects_inserts_updates_and_deletes_between_runs(report):
    catalog = [listed(n, n, "same") for n in (1, 2, 3)]
    catalog += [
        listed(1, 1, "same", "r2"),
        listed(2, 2, "other", "r2"),
        listed(4, 4, "new", "r2"),
    ]
    result_df = report(
        "run_to_run_changes",
        catalog_entries=catalog,
        price_records=[record(0, product=2, price={"value": 0.0})],
        refresh_runs=[make_manifest("r1"), make_manifest("r2")],
        **make_account_tables((1, 1, "Active", None, None, "7")),
    )
    assert values(
        result_df.filter("run_id = 'r2'"), "product_id", "change", "changed_columns"
    ) == [
        (2, "update", ["offer_id", "price", "vat"]),
        (3, "delete", []),
        (4, "insert", []),
    ]


def test_enrichment_neither_adds_nor_drops_products(report):
    fees = [{"type": "FEE", "percent": 5.0}]
    feeds = {
        "catalog_entries": [
            listed(0, 1, "a"),
            listed(1, 2, "b"),
            listed(2, 2, "second"),
        ],
        "price_records": [record(n, product=n, price={"value": 3.0}) for n in (1, 9)],
        "suggestion_records": [quote(0, NOON, 2.0), quote(1, NOON, 4.0)],
        "tariff_records": [
            record(0, shop_sku="a", tariffs=fees),
            record(1, product=2, shop_sku="second", tariffs=fees),
        ],
    }
    for name, column, expected in [
        ("enrich_prices", "vat", 0.0),
        ("enrich_suggestions", "recommended_price", 4.0),
        ("enrich_tariffs", "sales_percent", 5.0),
    ]:
        assert values(report(name, **feeds), "product_id", column) == [
            (1, expected),
            (2, None),
        ]


def test_latency_of_served_unserved_and_refused_requests(report):
    bodies = ['{"client_id":1}', '{"client_id":1}', "{}"]
    requests = [
        {"request_id": n, "received_at": NOON, "body": text}
        for n, text in enumerate(bodies)
    ]
    run = make_manifest("r1", NOON + 5 * SECOND, request_id=0) | {
        "landed_at": NOON + HOUR
    }
    result_df = report(
        "refresh_request_latency", refresh_requests=requests, refresh_runs=[run]
    )
    assert values(result_df.drop("received_at")) == [
        (0, "served", 1, 5, 3600),
        (1, "unserved", 0, None, None),
        (2, "refused", 0, None, None),
    ]


def test_freshness_reports_accounts_without_snapshots(report):
    # The credentials are synthetic test data.
    accounts = make_account_tables(
        *((n, 1, "Active", "tok", f"app-{n}", str(n)) for n in (1, 2, 3))
    )
    history = stored_rows([("1", 1, 4, 1.0), ("2", 1, 1, 1.0)])
    result_df = report("snapshot_freshness", price_history=history, **accounts)
    assert values(result_df, "account_id", "days_behind", "state") == [
        (1, 0, "current"),
        (2, 3, "stale"),
        (3, None, "never"),
    ]
