"""Streaming job that maintains the last known prices as price records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from priceloom.functions import records as record
from priceloom.marketplace import DEFAULT_RULES, SnapshotRules
from priceloom.schemas import RECORD_KEY
from priceloom.sinks.tables import MergeOnReadTable
from priceloom.sources.tables import SourceTables
from priceloom.streaming.runner import for_each_batch

_LATEST_PRICES_SCHEMA = (
    "account_id BIGINT, product_id BIGINT, price DOUBLE, old_price DOUBLE, vat DOUBLE, "
    "updated_at TIMESTAMP_NTZ, run_id STRING, version BIGINT"
)
_KEY_COLUMNS = ("account_id", "product_id")


def track_latest_prices(
    tables: SourceTables, output_dir: str, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain the last known price and VAT per account and product, and return the table.

    The streaming state tracks when each value was fetched, so a late record only fills values that
    no newer record has set. Each micro-batch appends its changed rows with a higher version.
    """
    path = f"{output_dir}/latest_prices"
    table = MergeOnReadTable(
        tables.spark,
        path,
        _LATEST_PRICES_SCHEMA,
        _get_latest_versions,
        bucket_by=["account_id"],
    )
    fetch_order = struct("fetched_at", "run_id", "seq")
    latest_df = (
        tables.stream("price_records")
        .filter(record.is_valid_price())
        .select(
            *RECORD_KEY, "fetched_at", record.product_id(), *record.price_columns(rules)
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            record.last_non_null("price", fetch_order),
            record.last_non_null("old_price", fetch_order),
            max_by("vat", fetch_order).alias("vat"),
            F.max(fetch_order)["fetched_at"].alias("updated_at"),
            F.max(fetch_order)["run_id"].alias("run_id"),
            count("*").alias("version"),
        )
    )
    for_each_batch(latest_df, table.append, f"{output_dir}/progress/latest_prices")
    return table.read().drop("version")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*rows.drop(*_KEY_COLUMNS).columns), "version").alias(
        "last"
    )
    return rows.groupBy(*_KEY_COLUMNS).agg(latest_row).select(*_KEY_COLUMNS, "last.*")
