"""Deduplicated views of the append-only price history, so that reruns are not double-counted.

For each listing and day, the row with the highest ``row_id`` supersedes the others. After
deduplication a listing has at most one row per day, so a window partitioned by listing is
bounded by the number of days, regardless of campaign size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from priceloom.operators.ordering import preceding_rows_window
from priceloom.schemas import SNAPSHOT_COLUMNS, VALUE_COLUMNS

_STORED_VALUE_COLUMNS = (*VALUE_COLUMNS, "shop_id")

# Spark's sort is fastest when its first key decides most comparisons, so the product comes first.
_LISTING_PARTITION_KEY = ("product_id", "api_id")


def listing_days(date_col: Column | str = "date") -> WindowSpec:
    """Return a window partitioned by listing and ordered by date."""
    return Window.partitionBy(*_LISTING_PARTITION_KEY).orderBy(date_col)


def preceding_listing_days_window() -> WindowSpec:
    """Return a window over a listing's earlier rows, excluding the current row."""
    return preceding_rows_window(_LISTING_PARTITION_KEY, ["date"])


def campaign_days_window() -> WindowSpec:
    """Return a date-ordered window per campaign. Use on daily summaries, not product-level rows."""
    return Window.partitionBy("api_id").orderBy("date")


def _last_written_aggregates() -> list[Column]:
    """Build a separate ``max_by`` aggregate per column so that Spark can prune unused columns."""
    return [max_by(name, "row_id").alias(name) for name in _STORED_VALUE_COLUMNS]


def current_rows(
    history: DataFrame, keys: Sequence[str] = (*_LISTING_PARTITION_KEY, "date")
) -> DataFrame:
    """Return the last-written row for each listing and day.

    ``keys`` may reorder the key columns and add columns that are functionally dependent on them.
    """
    return history.groupBy(*keys).agg(*_last_written_aggregates())


def priced_rows(history: DataFrame) -> DataFrame:
    """Return the current rows that have a positive price."""
    return current_rows(history).filter(col("price") > 0)


def latest_prices(history: DataFrame) -> DataFrame:
    """Return each listing's most recent row with a positive price."""
    latest_values = (max_by(name, "date").alias(name) for name in VALUE_COLUMNS)
    return (
        priced_rows(history)
        .groupBy(*_LISTING_PARTITION_KEY)
        .agg(F.max("date").alias("date"), *latest_values)
    )


def compact(history: DataFrame) -> DataFrame:
    """Return the current rows with a ``versions`` count and a ``conflicting`` flag."""
    value_struct = struct(*_STORED_VALUE_COLUMNS)
    return (
        history.groupBy(*_LISTING_PARTITION_KEY, "date")
        .agg(
            F.max("row_id").alias("row_id"),
            *_last_written_aggregates(),
            count("*").alias("versions"),
            (F.min(value_struct) != F.max(value_struct)).alias("conflicting"),
        )
        .select("row_id", *SNAPSHOT_COLUMNS, "versions", "conflicting")
    )
