"""Tests for column pruning, predicate pushdown and partition pruning."""

import re

import pytest

from priceloom.queries import discover_queries
from priceloom.sinks.tables import PartitionedTable
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("price_changes", {"row_id", "api_id", "product_id", "date", "price"}),
        ("vat_conflicts", {"row_id", "api_id", "product_id", "date", "vat"}),
        ("assortment_changes", {"api_id", "product_id", "date"}),
        ("overlapping_fetches", {"run_id", "account_id", "fetched_at"}),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, monkeypatch, name, columns):
    monkeypatch.setattr("priceloom.analytics.fetching.checkpoint", lambda df: df)
    plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("resolve_accounts", "EqualTo(status_1,Active)"),
        ("resolve_accounts", "In(attribute_id, [3,4,5])"),
        ("dedup_products", "EqualNullSafe(status,READY)"),
        ("decode_tariff_pages", "EqualTo(feed,tariffs)"),
    ],
)
def test_filters_are_pushed_down(spark, awkward_dir, name, pushed):
    assert pushed in get_physical_plan(discover_queries()[name](spark, awkward_dir))


def test_upsert_does_not_read_unaffected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path),
        "day INT, key INT",
        partition_by=["day"],
        bucket_by=["key"],
    )
    df = spark.createDataFrame([(1, 1), (2, 1)], "day INT, key INT")
    table.append(df)
    # Deliberately corrupt the day=1 partition so that any read of it fails.
    [file] = tmp_path.glob("day=1/*/*.parquet")
    file.write_bytes(b"damaged")
    table.upsert(df.filter("day = 2"), ["day", "key"])
    assert table.read().filter("day = 2").count() == 1
