"""Ingestion reports: failures by feed and run, incomplete scans, overlaps and quota usage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from priceloom.functions.dates import to_local_date, time_bucket
from priceloom.marketplace import (
    CATALOG,
    PAGED_FEEDS,
    SUGGESTION_QUOTA,
    SUGGESTIONS,
    TARIFFS,
    Feed,
    Quota,
)
from priceloom.operators import pages
from priceloom.operators.joins import union_all
from priceloom.operators.ordering import add_prefix_sum
from priceloom.schemas import FETCH_KEY, RECORD_KEY, SCAN_KEY
from priceloom.workspace import checkpoint

_OUTCOME_COUNTS = {
    "transport_errors": pages.TRANSPORT_ERROR,
    "http_errors": pages.HTTP_ERROR,
    "api_errors": pages.API_ERROR,
    "malformed_bodies": pages.MALFORMED_BODY,
}

# Maps each lookup feed to its (lookup key, result) record fields.
_LOOKUP_FIELDS_BY_FEED = {
    SUGGESTIONS: ("market_sku", "price_suggestion"),
    TARIFFS: ("shop_sku", "tariffs"),
}

# Ratio between consecutive time bucket sizes in the interval overlap join.
_GRID_FACTOR = 16


def feed_health(assessed_pages: DataFrame) -> DataFrame:
    """Count API calls and failures by date and feed, with per-date subtotals and a grand total."""
    outcome = col("outcome")
    count_exprs = {
        "responses": count("*"),
        **{
            name: count_if(outcome == error_type)
            for name, error_type in _OUTCOME_COUNTS.items()
        },
        "leftovers": count_if(~col("reached")),
        "usable_records": F.sum(when(col("usable"), col("records")).otherwise(0)),
    }
    date = to_local_date("fetched_at").alias("date")
    account_stats = assessed_pages.groupBy(date, "feed", "account_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        count_if(outcome != pages.OK).alias("failed"),
    )
    return account_stats.rollup("date", "feed").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        count_distinct("account_id").alias("accounts"),
        count_distinct(when(col("failed") > 0, col("account_id"))).alias(
            "accounts_hit"
        ),
        (F.sum("failed") / F.sum("responses")).alias("failure_share"),
    )


def run_summary(assessed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each run's fetches and final state; a run without a manifest is ``stopped``."""
    is_usable_catalog_page = col("usable") & (col("feed") == CATALOG.name)
    fetch_stats = assessed_pages.groupBy(*FETCH_KEY).agg(
        count("*").alias("responses"),
        bool_or(pages.is_failure()).alias("failed"),
        F.sum(when(is_usable_catalog_page, col("records")).otherwise(0)).alias(
            "catalog_records"
        ),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    run_totals = fetch_stats.groupBy("run_id").agg(
        count("*").alias("accounts"),
        F.sum("responses").alias("responses"),
        count_if("failed").alias("failed_accounts"),
        F.sum("catalog_records").alias("catalog_records"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
    started_by = when(col("request_id").isNull(), "scheduled").otherwise("request")
    state = (
        when(col("started_by").isNull(), "stopped")
        .when(col("failed_accounts") == 0, "clean")
        .when(col("catalog_records") == 0, "failed")
        .otherwise("degraded")
    )
    manifests = runs.select("run_id", started_by.alias("started_by"))
    return run_totals.join(manifests, "run_id", "left").select(
        "run_id", "started_by", *run_totals.columns[1:], state.alias("state")
    )


def unfinished_scans(assessed_pages: DataFrame) -> DataFrame:
    """Return incomplete paginated scans, with the reason and the page and token to resume from."""
    reached_pages = pages.filter_by_feeds(assessed_pages, PAGED_FEEDS).filter("reached")
    last_page = F.max(struct("page_no", "outcome", "page_token", "next_token"))
    scans = (
        reached_pages.groupBy(*SCAN_KEY)
        .agg(
            last_page.alias("last"),
            count_if("usable").alias("pages_kept"),
            zeroifnull(F.sum("records")).alias("records_kept"),
        )
        .select("*", "last.*")
    )
    sent_tokens = reached_pages.groupBy(
        *SCAN_KEY, col("page_token").alias("next_token")
    ).agg(count("*").alias("times_sent"))
    is_failed = col("outcome") != pages.OK
    is_cursor_loop = col("times_sent").isNotNull()
    reason = (
        when(is_failed, col("outcome"))
        .when(is_cursor_loop, "cursor_loop")
        .otherwise("unfinished")
    )
    resume_page_no = when(is_failed, col("page_no")).when(
        ~is_cursor_loop, col("page_no") + 1
    )
    resume_token = when(is_failed, col("page_token")).when(
        ~is_cursor_loop, col("next_token")
    )
    return (
        scans.filter(is_failed | col("next_token").isNotNull())
        .join(sent_tokens, [*SCAN_KEY, "next_token"], "left")
        .select(
            *SCAN_KEY,
            reason.alias("reason"),
            resume_page_no.alias("resume_page_no"),
            resume_token.alias("resume_token"),
            "pages_kept",
            "records_kept",
        )
    )


def lookup_yield(requests: DataFrame, responses: DataFrame, feed: Feed) -> DataFrame:
    """Report each lookup's outcome, keys requested, and records, keys and list items returned."""
    key_field, items_field = _LOOKUP_FIELDS_BY_FEED[feed]
    entries = col("entries")
    count_exprs = {
        "returned": col("records"),
        "answered": array_size(array_distinct(array_compact(entries[key_field]))),
        "items": array_size(flatten(array_compact(entries[items_field]))),
    }
    batch_key = [*FETCH_KEY, "batch_no"]
    response_stats = (
        pages.parse_pages(responses, [feed], with_entries=True)
        .withColumnRenamed("page_no", "batch_no")
        .select(
            *batch_key,
            "outcome",
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    count_cols = (zeroifnull(name).cast("bigint").alias(name) for name in count_exprs)
    outcome = coalesce("outcome", lit("unanswered")).alias("outcome")
    return requests.join(response_stats, batch_key, "left").select(
        *batch_key, outcome, "asked", *count_cols
    )


def payload_summary(
    delivered: DataFrame, receipts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize each delivered payload: delivery time, lookup calls and field completeness."""
    payload_stats = delivered.groupBy(*FETCH_KEY, "api_id", "date").agg(
        count("*").alias("products"),
        count("price").alias("with_price"),
        count("recommended_price").alias("with_recommended"),
        count("sales_percent").alias("with_sales_percent"),
        F.sum("price").alias("price_sum"),
        F.sum("recommended_price").alias("recommended_sum"),
    )
    delivery_times = receipts.groupBy(*FETCH_KEY).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    call_counts = responses.groupBy(*FETCH_KEY).agg(
        count_if(col("feed") == SUGGESTIONS.name).alias("suggestion_calls"),
        count_if(col("feed") == TARIFFS.name).alias("tariff_calls"),
    )
    leading_cols = (
        *FETCH_KEY,
        "api_id",
        "date",
        "delivered_at",
        "suggestion_calls",
        "tariff_calls",
    )
    summary = payload_stats.join(delivery_times, list(FETCH_KEY)).join(
        call_counts, list(FETCH_KEY)
    )
    return summary.select(*leading_cols, *payload_stats.drop(*leading_cols).columns)


def overlapping_fetches(*landing_tables: DataFrame) -> DataFrame:
    """Find pairs of runs that fetched the same account concurrently.

    Two fetches overlap when one starts during the other. This is a bucketed range join: each fetch
    spans a few time buckets sized to its duration and is joined only to fetches that start in those
    buckets. The cost scales with the number of overlaps, not quadratically with an account's runs.
    """
    start, end = col("start"), col("end")
    duration_seconds = greatest((end - start).cast("bigint"), lit(1))
    bucket_size = F.pow(
        _GRID_FACTOR, floor(log(float(_GRID_FACTOR), duration_seconds))
    ).cast("bigint")
    fetches = checkpoint(
        union_all(*(table.select(*FETCH_KEY, "fetched_at") for table in landing_tables))
        .groupBy(*FETCH_KEY)
        .agg(F.min("fetched_at").alias("start"), F.max("fetched_at").alias("end"))
        .withColumn("grid", bucket_size)
    )
    # Safe to collect: ten bucket sizes cover the entire timestamp range.
    bucket_sizes = [row.grid for row in fetches.select("grid").distinct().collect()]

    fetch_interval = struct(start, "run_id", end)
    first_bucket = time_bucket(start, col("grid"))
    last_bucket = time_bucket(end, col("grid"))
    covered_bucket = explode(sequence(first_bucket, last_bucket))
    active_fetches = fetches.select(
        "account_id", "grid", covered_bucket.alias("slot"), fetch_interval.alias("a")
    )
    fetch_starts = fetches.withColumn(
        "grid", explode(lit(bucket_sizes).cast("array<bigint>"))
    ).select(
        "account_id", "grid", first_bucket.alias("slot"), fetch_interval.alias("b")
    )
    return (
        active_fetches.join(fetch_starts, ["account_id", "grid", "slot"])
        .filter((col("a") < col("b")) & (col("b.start") <= col("a.end")))
        .select(
            "account_id",
            least("a.run_id", "b.run_id").alias("run_a"),
            greatest("a.run_id", "b.run_id").alias("run_b"),
            col("b.start").alias("overlap_start"),
            least("a.end", "b.end").alias("overlap_end"),
        )
    )


def quota_usage(suggestions: DataFrame, quota: Quota = SUGGESTION_QUOTA) -> DataFrame:
    """Report peak suggestion lookups per rolling quota period, by account and date across all runs.

    A record is added to the load when it is fetched and subtracted one period later. The load is
    then a prefix sum, which avoids a window over an entire account.
    """
    fetched_at = col("fetched_at")
    records = col("records")
    account_day_key = ["account_id", to_local_date(fetched_at).alias("date")]
    fetch_events = checkpoint(
        suggestions.select(*RECORD_KEY, fetched_at)
        .distinct()
        .groupBy(*FETCH_KEY, fetched_at)
        .agg(count("*").alias("records"))
    )
    expiry_events = fetch_events.withColumns(
        {"fetched_at": fetched_at + quota.period, "records": -records}
    )
    load_deltas = (
        fetch_events.unionByName(expiry_events)
        .groupBy("account_id", fetched_at)
        .agg(F.sum(records).alias("change"), bool_or(records > 0).alias("entered"))
    )
    rolling_load = add_prefix_sum(
        load_deltas,
        "earlier",
        col("change"),
        keys=["account_id"],
        order=["fetched_at"],
        block=time_bucket(fetched_at, timedelta(minutes=1)),
    ).withColumn("load", col("earlier") + col("change"))
    daily_peaks = (
        rolling_load.filter("entered")
        .groupBy(*account_day_key)
        .agg(
            F.max("load").alias("peak_load"),
            min_by(fetched_at, struct(-col("load"), fetched_at)).alias("peak_at"),
        )
    )
    daily_totals = fetch_events.groupBy(*account_day_key).agg(
        F.sum(records).alias("records"), count_distinct("run_id").alias("runs")
    )
    usage = daily_totals.join(daily_peaks, ["account_id", "date"])
    return usage.withColumn("over_quota", col("peak_load") > quota.products)
