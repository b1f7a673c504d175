"""Streaming jobs that land raw API responses and monitor their failure rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when, window

from priceloom.operators.pages import OK, parse_pages
from priceloom.schemas import PAGE_KEY
from priceloom.sinks.tables import PartitionedTable
from priceloom.sources.tables import SourceTables
from priceloom.streaming.runner import append_to_table, for_each_batch

_FAILURE_WINDOWS_SCHEMA = (
    "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, feed STRING, responses BIGINT, "
    "failed BIGINT, date DATE"
)


def land_pages(tables: SourceTables, output_dir: str) -> DataFrame:
    """Deduplicate and store raw responses, routing successes by feed and failures to quarantine.

    The streaming state holds only the deduplication keys. Returns the full landed table.
    """
    pages_df = tables.stream("api_pages")
    destination = when(col("outcome") == OK, col("feed")).otherwise("quarantine")
    routed_df = parse_pages(pages_df.dropDuplicates(list(PAGE_KEY))).select(
        *pages_df.columns, "outcome", destination.alias("destination")
    )
    return append_to_table(
        routed_df,
        f"{output_dir}/landed_pages",
        f"{output_dir}/progress/landed_pages",
        ["destination"],
    )


def monitor_failures(
    tables: SourceTables,
    output_dir: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count each feed's responses and failures in sliding windows, and return all windows.

    Each micro-batch upserts only the windows that it changes, regardless of their age.
    """
    table = PartitionedTable(
        tables.spark,
        f"{output_dir}/feed_failures",
        _FAILURE_WINDOWS_SCHEMA,
        partition_by=["date"],
        bucket_by=["feed"],
    )
    outcomes_df = parse_pages(tables.stream("api_pages")).select(
        *PAGE_KEY, "fetched_at", "outcome"
    )
    window_counts_df = (
        outcomes_df.dropDuplicates(list(PAGE_KEY))
        .groupBy(window("fetched_at", window_duration, slide_duration), "feed")
        .agg(
            count("*").alias("responses"),
            count_if(col("outcome") != OK).alias("failed"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .withColumn("date", col("window_start").cast("date"))
    )
    for_each_batch(
        window_counts_df,
        lambda batch_df: table.upsert(batch_df, ["window_start", "feed"]),
        f"{output_dir}/progress/feed_failures",
    )
    failure_rate = col("failed") / col("responses")
    return table.read().drop("date").withColumn("failure_share", failure_rate)
