"""One small test case per report, with input tables and the full hand-computed expected output."""

from datetime import timedelta

import pytest

from priceloom.queries import discover_queries
from tests.support import (
    NOON,
    make_account_tables,
    body,
    entry,
    make_manifest,
    make_page,
    stored_rows,
    values,
    write_tables,
)
from tests.test_reports import day, listed, record

TODAY = NOON.date()
LATER = NOON + timedelta(minutes=1)


def history(*rows):
    """Build price_history from (campaign, product, day, price[, column overrides dict]) tuples."""
    base_rows = stored_rows(row[:4] for row in rows)
    return {
        "price_history": [
            base_row | dict(*row[4:]) for base_row, row in zip(base_rows, rows)
        ]
    }


def make_tariff_record(seq, product, offer_id, *percents):
    fees = [{"type": "FEE", "percent": percent} for percent in percents]
    return record(seq, product=product, shop_sku=offer_id, tariffs=fees)


def make_recommended_price(price):
    return {"recommended_price": price}


def make_price_entry(product, **price_fields):
    return {"marketSku": product, "price": price_fields}


FEEDS = {
    "catalog_entries": [
        listed(0, 1, "a"),
        listed(1, 1, "A"),
        listed(2, 1, "a"),
        listed(3, 2, "b"),
    ],
    "suggestion_records": [record(0, product=2, price_suggestion=[])],
    "tariff_records": [
        *(
            make_tariff_record(0, 1, "a", 5.0),
            make_tariff_record(1, 1, "A", 6.0, 7.0, None),
        )
        * 2,
        make_tariff_record(2, 9, "z", 1.0),
        make_tariff_record(3, 2, "", 1.0),
    ],
}
PRICE_SUGGESTIONS = [{"type": "BUYBOX", "price": price} for price in (8, 9, None)]

# The credentials and failed responses are synthetic test data.
CASES = {
    "feed_health": (
        {
            "api_pages": [
                *[make_page("catalog", 0, body("catalog", [entry("a", 1)] * 2))] * 2,
                make_page("catalog", 1, "<html>"),
                make_page("prices", 0, "", http_status=500),
                make_page("prices", 0, body("prices", []), account_id=2),
            ]
        },
        [
            (None, None, 4, 0, 1, 0, 1, 1, 2, 2, 1, 0.5),
            (TODAY, None, 4, 0, 1, 0, 1, 1, 2, 2, 1, 0.5),
            (TODAY, "catalog", 2, 0, 0, 0, 1, 1, 2, 1, 1, 0.5),
            (TODAY, "prices", 2, 0, 1, 0, 0, 0, 0, 2, 1, 0.5),
        ],
    ),
    "trace_snapshot_values": (
        {
            "api_pages": [
                make_page("catalog", 0, body("catalog", [entry("a", 1)])),
                *[
                    make_page(
                        "prices",
                        0,
                        body(
                            "prices",
                            [make_price_entry(1), make_price_entry(1, value=0)],
                            "next",
                        ),
                    )
                ]
                * 2,
                make_page(
                    "prices",
                    1,
                    body("prices", [make_price_entry(1, vat=99)]),
                    fetched_at=LATER,
                ),
                make_page("suggestions", 0, "", http_status=500),
                make_page(
                    "suggestions",
                    3,
                    body(
                        "suggestions",
                        [{"marketSku": 1, "priceSuggestion": PRICE_SUGGESTIONS}],
                    ),
                ),
            ],
            "refresh_runs": [make_manifest()],
            **make_account_tables((1, 1, "Active", "secret", "app", "a")),
        },
        [
            ("r1", 1, 1, *row)
            for row in [
                ("equering_cost", None, "tariffs", "feed_incomplete", 0, *[None] * 4),
                (
                    "fbo_fulfillment_amount",
                    None,
                    "tariffs",
                    "feed_incomplete",
                    0,
                    *[None] * 4,
                ),
                ("old_price", None, "prices", "not_given", 0, *[None] * 4),
                ("price", 0.0, "prices", "set", 1, 0, 1, None, NOON),
                ("recommended_price", 9.0, "suggestions", "set", 2, 3, 0, 1, NOON),
                ("sales_percent", None, "tariffs", "feed_incomplete", 0, *[None] * 4),
                ("vat", None, "prices", "unknown_vat", 2, 1, 0, None, LATER),
            ]
        ],
    ),
    "dropped_offers": (FEEDS, [("r1", 1, 1, "A", "a", 7.0, 5.0)]),
    "orphan_feed_records": (
        FEEDS,
        [("r1", 1, "suggestions", 1, 1, 0, 0, 0), ("r1", 1, "tariffs", 4, 1, 1, 1, 1)],
    ),
    "retry_unanswered_lookups": (
        FEEDS,
        [("r1", 1, "suggestions", 1, "a", 0, 0), ("r1", 1, "tariffs", 2, "b", 0, 0)],
    ),
    "snapshot_completeness": (
        history(
            ("a", 1, 0, 1.0), ("a", 2, 0, 0.0), ("a", 1, 2, 1.0), ("a", 1, 3, None)
        ),
        [
            ("a", day(0), 2, 2, 0, 0, 0, 0, 0, 0, None, False),
            ("a", day(2), 1, 1, 0, 0, 0, 0, 0, 0, day(0), False),
            ("a", day(3), 1, 0, 0, 0, 0, 0, 0, 0, day(2), True),
        ],
    ),
    "missing_snapshot_days": (
        history(
            *[("a", 1, 0, 1.0), ("a", 2, 0, 1.0)] * 2,
            ("a", 1, 3, None),
            ("b", 1, 4, 1.0),
        ),
        [("a", day(1), day(2), 2, False, 2), ("a", day(4), day(4), 1, True, 1)],
    ),
    "buybox_gap": (
        history(
            *(
                ("a", n, 0, price, make_recommended_price(2.0))
                for n, price in enumerate([0, 1, 2, 4, 9])
            ),
            ("b", 1, 0, 1.0, make_recommended_price(0.0)),
        ),
        [
            ("a", day(0), 5, 4, 2, 1, 1, 2.0, 1.5),
            ("b", day(0), 1, 0, 0, 0, 0, None, None),
        ],
    ),
    "top_overpriced_products": (
        history(
            *(
                ("a", n, 0, 3.0 + (n == 12), make_recommended_price(2.0))
                for n in range(2, 13)
            ),
            ("b", 1, 0, 9.0, make_recommended_price(1.0)),
            ("b", 1, 1, 1.0, make_recommended_price(1.0)),
        ),
        [
            ("a", 1, day(0), 12, "offer-12", 4.0, 2.0, 2.0),
            *(("a", n, day(0), n, f"offer-{n}", 3.0, 2.0, 1.5) for n in range(2, 11)),
        ],
    ),
    "tenant_price_report": (
        history(
            ("a", 1, 0, 2.0, {"old_price": 3.0, "sales_percent": 4.0}),
            ("b", 1, 6, 2.0, {"recommended_price": 1.0, "sales_percent": 8.0}),
            ("b", 1, 7, 0.0, {"old_price": 3.0}),
            ("unowned", 1, 0, 1.0),
        )
        | make_account_tables(
            *(
                (n, 7, "Paused", None, None, campaign)
                for n, campaign in enumerate("aab")
            )
        ),
        [(7, day(0), 2, 1, 2, 1, 1, 6.0), (7, day(7), 1, 1, 1, 0, 0, None)],
    ),
    "price_changes": (
        history(
            *(("a", 1, n, price) for n, price in enumerate([4.0, None, 4.0, 0.0, 2.0]))
        ),
        [
            ("a", 1, day(3), 0.0, day(2), 4.0, 0.0),
            ("a", 1, day(4), 2.0, day(3), 0.0, None),
        ],
    ),
    "price_validity_periods": (
        history(
            *(("a", 1, 2 * n, price) for n, price in enumerate([1.0, None, None, 1.0]))
        ),
        [
            ("a", 1, day(0), day(2), day(0), 1.0, None, None, 1),
            ("a", 1, day(2), day(6), day(4), None, None, None, 2),
            ("a", 1, day(6), None, day(6), 1.0, None, None, 1),
        ],
    ),
    "weekly_price_summary": (
        history(
            *(
                ("a", 1, n, price, {"old_price": 4.0})
                for n, price in enumerate([0, 4, 9, 2, 5], 3)
            )
        ),
        [("a", 1, day(0), 3, 4, 2, 2, 9, 5, 1), ("a", 1, day(7), 1, 5, 5, 5, 5, 5, 0)],
    ),
    "fee_changes": (
        history(
            *(
                ("a", product, n, 1.0, {"sales_percent": fee, "equering_cost": 1.0})
                for product in (1, 2)
                for n, fee in enumerate([5.0, None, 0.0])
            )
        ),
        [(day(2), "sales_percent", 5.0, 0.0, 2, 1)],
    ),
    "product_price_spread": (
        history(
            *(
                (campaign, n, 0, price)
                for campaign, price in zip("aBcde", [2, 2, 4, 9, 0])
                for n in (0, 1)
            ),
            ("a", 2, 0, 1.0),
        ),
        [(1, day(0), 4, 2.0, 3.0, 9.0, "B", 2.0)],
    ),
    "price_outliers": (
        history(
            *(("a", 1, n, price) for n, price in enumerate([1, 2, 10, 50, 51])),
            *(("a", 2, n, price) for n, price in enumerate([0, 1, 1, 1, 99])),
        ),
        [
            ("a", 1, day(0), 1.0, 10.0, "too_low"),
            ("a", 1, day(4), 51.0, 10.0, "too_high"),
            ("a", 2, day(0), 0.0, None, "not_positive"),
        ],
    ),
    "compact_price_history": (
        history(
            ("07", 1, 0, 1.0), ("07", 1, 0, None), ("7", 1, 0, None), ("7", 1, 0, None)
        ),
        [
            (1, 1, "offer-1", *[None] * 7, "07", 2, day(0), 2, True),
            (3, 1, "offer-1", *[None] * 7, "7", 2, day(0), 2, False),
        ],
    ),
    "linked_account_groups": (
        make_account_tables(
            (1, 10, "Active", "secret", "x", ""),
            (2, None, "Paused", "secret", "app", None),
            (3, 30, "Active", None, "app", None),
            (4, 10, "Active", "x", None, ""),
        ),
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)],
    ),
    "product_identity_groups": (
        history(
            *(
                (campaign, product, 0, 1.0, {"offer_id": "moved"})
                for campaign, product in zip("aabbcac", [1, 2, 2, 3, 4, 0, 0])
            )
        ),
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)],
    ),
}


@pytest.mark.together
@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_output(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert (
        values(discover_queries()[name](spark, write_tables(tmp_path, **tables)))
        == expected
    )
