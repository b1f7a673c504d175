"""Property-based tests for snapshot invariants over arbitrary feeds."""

from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.operators.pages import usable_records
from priceloom.operators.snapshot import aggregate_products
from priceloom.schemas import VALUE_COLUMNS
from tests.support import body, entry, frame, make_page, values

products = st.sampled_from([None, 0, 1, 2])
offers = st.sampled_from([None, "", "a", "b"])
amounts = st.none() | st.floats(allow_nan=False, allow_infinity=False)


def lists_of(**fields):
    return st.lists(st.fixed_dictionaries(fields), min_size=2, max_size=6)


price = st.fixed_dictionaries(
    {}, optional={"value": amounts, "discountBase": amounts, "vat": st.integers(1, 8)}
)
fees = lists_of(
    type=st.sampled_from(["FEE", "FULFILLMENT"]), percent=amounts, amount=amounts
)
feeds = st.fixed_dictionaries(
    {
        "catalog": st.lists(st.builds(entry, offers, products), min_size=4, max_size=8),
        "prices": lists_of(marketSku=products, price=price),
        "suggestions": lists_of(
            marketSku=products,
            priceSuggestion=lists_of(type=st.just("BUYBOX"), price=amounts),
        ),
        "tariffs": lists_of(shopSku=offers, marketSku=products, tariffs=fees),
    }
)


def paginate(records_by_feed, page_size, **metadata):
    return [
        make_page(
            feed,
            start,
            body(feed, records[start : start + page_size], "more"),
            **metadata
        )
        for feed, records in records_by_feed.items()
        for start in range(0, len(records), page_size)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(own=feeds, neighbour=feeds, size=st.integers(1, 3))
def test_snapshot_is_unaffected_by_pagination_duplicates_and_other_accounts(
    spark, own, neighbour, size
):
    pages = [
        *paginate(own, 100, run_id="plain"),
        *reversed(paginate(own, size, run_id="noisy") * 2),
        *paginate(neighbour, size, run_id="noisy", account_id=2),
    ]
    aggregated_df = aggregate_products(usable_records(frame(spark, "api_pages", pages)))
    rows = values(
        aggregated_df.filter("account_id = 1"), "run_id", "product_id", *VALUE_COLUMNS
    )
    baseline_rows, noisy_rows = (
        [row[1:] for row in rows if row[0] == run_id] for run_id in ("plain", "noisy")
    )
    assert noisy_rows == baseline_rows

    keys = [
        (item["mapping"]["marketSku"], item["offer"]["shopSku"])
        for item in own["catalog"]
    ]
    first_offers = dict(key for key in reversed(keys) if None not in key)
    assert [row[:2] for row in baseline_rows] == sorted(first_offers.items())
