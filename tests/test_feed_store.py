from datetime import timedelta

import pytest

from priceloom.marketplace import CATALOG, PRICES, TARIFFS
from priceloom.sinks.feed_store import FeedStore
from tests.support import NOON, frame, make_manifest, get_physical_plan, values

DAY = timedelta(days=1)


def record(run_id, seq, **fields):
    return {"run_id": run_id, "account_id": 1, "seq": seq, "market_sku": 7} | fields


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write two days of feeds without suggestions, then overwrite the second day's prices."""
    store = FeedStore(
        spark, str(tmp_path_factory.mktemp("feeds") / "it's stored"), buckets=3
    )
    runs = frame(
        spark, "refresh_runs", [make_manifest("a"), make_manifest("b", NOON + DAY)]
    )
    campaigns = spark.range(1, 2).selectExpr("id AS account_id", "'007' AS campaign_id")

    def write_feed(feed, table, rows, run_filter="true"):
        store.put(feed, frame(spark, table, rows), runs.filter(run_filter), campaigns)

    fees = [{"type": "FEE", "percent": 5.0}]
    write_feed(
        PRICES, "price_records", [record(run, 0, price={"value": 1.0}) for run in "ab"]
    )
    write_feed(
        CATALOG,
        "catalog_entries",
        [record(run, 0, status="READY", shop_sku=run) for run in "ab"],
    )
    write_feed(
        TARIFFS,
        "tariff_records",
        [record(run, 0, shop_sku="a", tariffs=fees) for run in "ab"],
    )
    write_feed(
        PRICES, "price_records", [record("b", 1, price={"value": 2.0})], "run_id = 'b'"
    )
    return store.folder


def test_feed_overwrites_only_its_dates_and_fees_require_matching_offer(spark, folder):
    snapshots = FeedStore(spark, folder).snapshots()
    assert values(
        snapshots, "run_id", "api_id", "price", "recommended_price", "sales_percent"
    ) == [
        ("a", "007", 1.0, None, 5.0),
        ("b", "007", 2.0, None, None),
    ]


def test_reopened_store_joins_single_date_without_shuffle(spark, folder):
    for table in spark.sql("SHOW TABLES LIKE 'priceloom_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    store = FeedStore(spark, folder, buckets=64)
    snapshots = store.snapshots(NOON.date())
    assert [row.price for row in snapshots.collect()] == [1.0]
    plan = get_physical_plan(snapshots)
    assert store.buckets == 3 and "SortMergeJoin" in plan and "Exchange" not in plan
