"""Alerts on large changes in a product's fetched price, corrected for late-arriving records.

Each micro-batch only appends to three tables: ``price_log`` holds every price with its
predecessor, ``last_fetched`` the latest price per account and product, and ``price_alerts`` the
output. In-order records are compared against ``last_fetched`` alone. For a late record, the log is
read only from that record's date onward, since the next logged row stores the preceding price.

A late record can only replace a price's predecessor with a later one, so comparisons of the same
record are deduplicated by keeping the latest predecessor. This makes batch replays idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from priceloom.functions.dates import date_range, to_local_date
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.ordering import add_previous_value
from priceloom.operators.reductions import get_price_events
from priceloom.schemas import RECORD_KEY
from priceloom.sinks.tables import MergeOnReadTable, PartitionedTable
from priceloom.sources.tables import SourceTables
from priceloom.streaming.runner import for_each_batch
from priceloom.workspace import materialize

_KEY_COLUMNS = ["account_id", "product_id"]

# A fetched price, with fields ordered so that the struct sorts in fetch order.
_PRICE_STRUCT = (
    "STRUCT<fetched_at: TIMESTAMP_NTZ, run_id: STRING, seq: BIGINT, price: DOUBLE>"
)
_PRICES_SCHEMA = f"account_id BIGINT, product_id BIGINT, fetched {_PRICE_STRUCT}"
_COMPARISONS_SCHEMA = f"{_PRICES_SCHEMA}, previous {_PRICE_STRUCT}, date DATE"


def raise_alerts(
    tables: SourceTables, output_dir: str, threshold_divisor: int = 10
) -> DataFrame:
    """Alert on relative price changes of at least ``1 / threshold_divisor`` (10% by default).

    Returns the alerts that remain valid after corrections for late records.
    """
    spark = tables.spark
    partition_spec = {"partition_by": ["date"], "bucket_by": ["account_id"]}
    price_log = PartitionedTable(
        spark, f"{output_dir}/price_log", _COMPARISONS_SCHEMA, **partition_spec
    )
    last_fetched = MergeOnReadTable(
        spark,
        f"{output_dir}/last_fetched",
        _PRICES_SCHEMA,
        _get_latest_prices,
        bucket_by=["account_id"],
    )
    alerts = MergeOnReadTable(
        spark,
        f"{output_dir}/price_alerts",
        _COMPARISONS_SCHEMA,
        _deduplicate_comparisons,
        **partition_spec,
    )
    price = col("fetched.price")
    previous_price = col("previous.price")
    meets_threshold = (
        threshold_divisor * F.abs(price - previous_price) >= previous_price
    )

    def process_batch(batch_df: DataFrame) -> None:
        prices = materialize(batch_df.distinct())
        last_known_df = materialize(_lookup_last_known_prices(prices, last_fetched))
        late_df = last_known_df.filter(col("fetched") >= col("earliest"))
        logged_df = materialize(_filter_logged_since(late_df, price_log))
        comparisons = materialize(_compare(prices, last_known_df, logged_df))
        revised_df = comparisons.join(
            logged_df.filter(meets_threshold), [*_KEY_COLUMNS, "fetched"], "left_semi"
        )
        alerts.append(union_all(comparisons.filter(meets_threshold), revised_df))
        price_log.append(comparisons.subtract(logged_df.select(*comparisons.columns)))
        last_fetched.append(_get_latest_prices(prices))

    price_struct = struct("fetched_at", "run_id", "seq", "price").alias("fetched")
    stream_df = get_price_events(tables.stream("price_records")).filter(
        col("price") > 0
    )
    for_each_batch(
        stream_df.select(*_KEY_COLUMNS, price_struct),
        process_batch,
        f"{output_dir}/progress/price_alerts",
    )
    return _to_alerts(
        alerts.read().filter(meets_threshold),
        when(price > previous_price, "up").otherwise("down"),
    )


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*_KEY_COLUMNS).agg(F.max("fetched").alias("fetched"))


def _deduplicate_comparisons(comparisons: DataFrame) -> DataFrame:
    return comparisons.groupBy(*_KEY_COLUMNS, "fetched", "date").agg(
        F.max("previous").alias("previous")
    )


def _lookup_last_known_prices(
    prices: DataFrame, last_fetched: MergeOnReadTable
) -> DataFrame:
    """Return each known product's latest stored price (``fetched``) and ``earliest`` new price."""
    earliest_df = prices.groupBy(*_KEY_COLUMNS).agg(F.min("fetched").alias("earliest"))
    existing_df = last_fetched.read_around(prices).join(earliest_df, _KEY_COLUMNS)
    return existing_df.groupBy(*_KEY_COLUMNS, "earliest").agg(
        F.max("fetched").alias("fetched")
    )


def _filter_logged_since(late_df: DataFrame, price_log: PartitionedTable) -> DataFrame:
    dates = date_range(
        to_local_date("earliest.fetched_at"), to_local_date("fetched.fetched_at")
    )
    logged_df = price_log.read_around(
        late_df.select("account_id", explode(dates).alias("date"))
    )
    matched_df = join_skewed(logged_df, late_df.drop("fetched"), _KEY_COLUMNS)
    return matched_df.filter(col("fetched") >= col("earliest"))


def _compare(
    prices: DataFrame, last_known_df: DataFrame, logged_df: DataFrame
) -> DataFrame:
    """Pair each new price, and each later logged price, with its previous price."""
    prior_df = union_all(
        last_known_df, logged_df.withColumn("fetched", col("previous"))
    )
    prior_df = prior_df.filter(col("fetched") < col("earliest")).select(*prices.columns)
    pending_df = union_all(prices, logged_df.select(*prices.columns)).withColumn(
        "open", lit(True)
    )
    combined_df = union_all(pending_df, prior_df).distinct()
    return (
        add_previous_value(
            combined_df,
            "previous",
            col("fetched"),
            keys=_KEY_COLUMNS,
            order=["fetched"],
        )
        .filter("open")
        .select(
            *prices.columns,
            "previous",
            to_local_date("fetched.fetched_at").alias("date"),
        )
    )


def _to_alerts(comparisons: DataFrame, direction: Column) -> DataFrame:
    change_cols = (
        col("previous.price").alias("previous_price"),
        direction.alias("direction"),
    )
    return comparisons.select(*_KEY_COLUMNS, "fetched.*", *change_cols).select(
        *RECORD_KEY, "product_id", "fetched_at", "price", "previous_price", "direction"
    )
