"""Join the price and recommended-price streams, regardless of which record arrives first.

Without a watermark, a stream-stream join would keep both feeds in state indefinitely, and it could
not split a skewed product key. Records are buffered in a Parquet log instead. Each micro-batch
reads only the date partitions near its own records and emits only pairs that include a new record.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from priceloom.functions.dates import date_range, to_local_date, time_bucket
from priceloom.functions.prices import is_above_recommended, price_ratio
from priceloom.marketplace import DEFAULT_RULES, SnapshotRules
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.reductions import get_price_events, get_recommendation_events
from priceloom.schemas import PRODUCT_KEY
from priceloom.sinks.tables import MergeOnReadTable, PartitionedTable
from priceloom.sources.tables import SourceTables
from priceloom.streaming.runner import for_each_batch
from priceloom.workspace import materialize

_EVENTS_SCHEMA = (
    "run_id STRING, account_id BIGINT, product_id BIGINT, seq BIGINT, fetched_at TIMESTAMP_NTZ, "
    "price DOUBLE, recommended_price DOUBLE, date DATE"
)
_MATCHES_SCHEMA = (
    "run_id STRING, account_id BIGINT, price_seq BIGINT, suggestion_seq BIGINT, product_id BIGINT, "
    "price DOUBLE, recommended_price DOUBLE, ratio DOUBLE, date DATE"
)


def match_recommendations(
    tables: SourceTables,
    output_dir: str,
    max_gap: timedelta = timedelta(hours=2),
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Store and return prices above a recommendation from the same run, within ``max_gap``."""
    partition_spec = {"partition_by": ["date"], "bucket_by": ["account_id"]}
    event_log = PartitionedTable(
        tables.spark,
        f"{output_dir}/price_and_quote_log",
        _EVENTS_SCHEMA,
        **partition_spec,
    )
    path = f"{output_dir}/above_recommended"
    matches = MergeOnReadTable(
        tables.spark, path, _MATCHES_SCHEMA, lambda df: df.distinct(), **partition_spec
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_df = materialize(
            batch_df.distinct().withColumn("date", to_local_date("fetched_at"))
        )
        logged_df = event_log.read_around(_get_dates_in_window(new_df, max_gap))
        existing_df = join_skewed(
            logged_df, new_df.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_semi"
        )
        existing_df = materialize(existing_df.distinct())
        pair_dfs = (
            find_matching_pairs(new_df, union_all(new_df, existing_df), max_gap),
            find_matching_pairs(existing_df, new_df, max_gap),
        )
        matches.append(union_all(*pair_dfs))
        event_log.append(new_df)

    events_df = union_all(
        get_price_events(tables.stream("price_records")).filter("price > 0"),
        get_recommendation_events(tables.stream("suggestion_records"), rules).filter(
            "recommended_price > 0"
        ),
    )
    for_each_batch(events_df, process_batch, f"{output_dir}/progress/above_recommended")
    return matches.read().drop("date")


def _get_dates_in_window(events_df: DataFrame, max_gap: timedelta) -> DataFrame:
    start, end = (
        to_local_date(col("fetched_at") + offset) for offset in (-max_gap, max_gap)
    )
    return events_df.select("account_id", explode(date_range(start, end)).alias("date"))


def find_matching_pairs(
    prices_df: DataFrame, recommendations_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return prices above a recommendation fetched within ``max_gap``, keeping the price's date.

    The range join is binned: each recommendation is joined only to prices in its own time bucket
    and the two adjacent buckets.
    """
    bucket = time_bucket(col("fetched_at"), max_gap + timedelta(seconds=1))
    prices_df = (
        prices_df.filter(col("price").isNotNull())
        .withColumn("slot", bucket)
        .drop("recommended_price")
        .withColumnsRenamed({"seq": "price_seq", "fetched_at": "priced_at"})
    )
    recommendations_df = (
        recommendations_df.filter(col("recommended_price").isNotNull())
        .withColumn("slot", explode(array(bucket - 1, bucket, bucket + 1)))
        .drop("price", "date")
        .withColumnsRenamed({"seq": "suggestion_seq", "fetched_at": "quoted_at"})
    )
    is_within_gap = F.abs(col("priced_at") - col("quoted_at")) <= max_gap
    pairs_df = join_skewed(
        prices_df, recommendations_df, [*PRODUCT_KEY, "slot"]
    ).filter(is_within_gap & is_above_recommended())
    return pairs_df.withColumn("ratio", price_ratio())
