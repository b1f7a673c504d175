"""Streaming jobs for on-demand refresh requests: account queueing and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lit

from priceloom.functions.dates import to_local_date, time_bucket
from priceloom.operators.refresh_requests import parse_requests
from priceloom.plans.queue import RefreshQueue
from priceloom.plans.refresh import RefreshStore
from priceloom.sinks.tables import PartitionedTable
from priceloom.sources.tables import SourceTables
from priceloom.streaming.runner import for_each_batch

BURST_GAP = timedelta(seconds=300)

_SLOTS_SCHEMA = (
    "client_id BIGINT, date DATE, slot BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, "
    "requests BIGINT"
)


def enqueue_accounts(tables: SourceTables, output_dir: str) -> DataFrame:
    """Add new requests to the ``RefreshQueue`` and return the entries that are ready to process."""
    queue = RefreshQueue(RefreshStore(tables.spark, output_dir))
    for_each_batch(
        tables.stream("refresh_requests"),
        lambda requests_df: queue.add(requests_df, tables.accounts, tables.attributes),
        f"{output_dir}/progress/refresh_queue",
    )
    return queue.read().filter("complete").drop("complete")


def track_bursts(
    tables: SourceTables, output_dir: str, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Sessionize each tenant's requests into bursts, splitting on inactivity longer than ``gap``.

    The stream aggregates requests into time slots of width ``gap``, since all requests in a slot
    belong to the same burst. Bursts are derived from the stored slots, so a late request can merge
    two of them, and a tenant's slot count is bounded by elapsed time rather than request volume.
    """
    slots_table = PartitionedTable(
        tables.spark,
        f"{output_dir}/request_slots",
        _SLOTS_SCHEMA,
        partition_by=["date"],
        bucket_by=["client_id"],
    )
    received_at = col("received_at")
    slots_df = (
        parse_requests(tables.stream("refresh_requests").dropDuplicates(["request_id"]))
        .select(explode("client_ids").alias("client_id"), received_at)
        .groupBy(
            "client_id",
            to_local_date(received_at).alias("date"),
            time_bucket(received_at, gap).alias("slot"),
        )
        .agg(
            F.min(received_at).alias("first_at"),
            F.max(received_at).alias("last_at"),
            count("*").alias("requests"),
        )
    )
    for_each_batch(
        slots_df,
        lambda updates_df: slots_table.upsert(
            updates_df, ["client_id", "date", "slot"]
        ),
        f"{output_dir}/progress/request_slots",
    )
    return _merge_slots_into_bursts(slots_table.read(), gap)


def _merge_slots_into_bursts(slots_df: DataFrame, gap: timedelta) -> DataFrame:
    client_window = Window.partitionBy("client_id").orderBy("first_at")
    idle_time = col("first_at") - lag("last_at").over(client_window)
    return (
        slots_df.withColumn("after_pause", idle_time > lit(gap))
        .withColumn("burst", count_if("after_pause").over(client_window))
        .groupBy("client_id", "burst")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("requests").alias("requests"),
        )
        .drop("burst")
    )
