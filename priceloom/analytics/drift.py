"""Detect schema drift by profiling raw response fields and types, ignoring declared schemas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from priceloom.functions.dates import to_local_date
from priceloom.marketplace import FEEDS
from priceloom.operators.joins import join_skewed
from priceloom.operators.json_paths import ROOT_PATH, count_paths
from priceloom.operators.pages import filter_by_feeds
from priceloom.schemas import PAGE_KEY
from priceloom.workspace import ScratchScope


def schema_drift(pages: DataFrame) -> DataFrame:
    """Report occurrence counts and date ranges per feed, JSON path and value type.

    ``usual_kind`` is the path's most frequent non-null type. ``appeared`` and ``vanished`` indicate
    that the feed has responses before the type was first seen or after it was last seen.

    Duplicate responses count once. To avoid shuffling response bodies for deduplication, each
    response's counts are divided by its number of copies.
    """
    dated_pages = filter_by_feeds(pages, FEEDS).select(
        *PAGE_KEY, to_local_date("fetched_at").alias("date"), "body"
    )
    is_root = col("path") == ROOT_PATH
    num_copies = F.max(when(is_root, col("values"))).over(Window.partitionBy(*PAGE_KEY))
    with ScratchScope(pages.sparkSession) as scope:
        path_stats = scope.keep(
            count_paths(dated_pages, "body")
            .withColumn("values", (col("values") / num_copies).cast("bigint"))
            .groupBy("feed", "path", "kind")
            .agg(
                F.sum("values").alias("occurrences"),
                count("*").alias("responses"),
                F.min("date").alias("first_seen"),
                F.max("date").alias("last_seen"),
            )
        )
    feed_date_ranges = path_stats.filter(is_root).select(
        "feed", "first_seen", "last_seen"
    )
    type_sort_key = when(col("kind") != "null", struct(-col("occurrences"), "kind"))
    return join_skewed(
        path_stats, feed_date_ranges.toDF("feed", "first", "last"), ["feed"]
    ).select(
        *path_stats.columns,
        (col("first") < col("first_seen")).alias("appeared"),
        (col("last") > col("last_seen")).alias("vanished"),
        F.min(type_sort_key)
        .over(Window.partitionBy("feed", "path"))["kind"]
        .alias("usual_kind"),
    )
