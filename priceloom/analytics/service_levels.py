"""Service-level metrics for tenant refreshes: request latency and snapshot freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when, zeroifnull

from priceloom.operators.joins import join_skewed
from priceloom.operators.refresh_requests import INVALID_MODE


def request_latency(validated_requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Report whether each on-demand request was served, with its time to start and to finish."""

    def seconds_until(timestamp_col: str) -> Column:
        return (col(timestamp_col) - col("received_at")).cast("bigint")

    run_stats = runs.groupBy("request_id").agg(
        count("*").alias("runs"),
        F.min("run_ts").alias("started_at"),
        F.min("landed_at").alias("landed_at"),
    )
    state = (
        when(col("mode") == INVALID_MODE, "refused")
        .when(col("runs").isNull(), "unserved")
        .otherwise("served")
    )
    return validated_requests.join(run_stats, "request_id", "left").select(
        "request_id",
        "received_at",
        state.alias("state"),
        zeroifnull("runs").alias("runs"),
        seconds_until("started_at").alias("seconds_to_start"),
        seconds_until("landed_at").alias("seconds_to_finish"),
    )


def snapshot_freshness(selected_accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Report how many days each refreshable account's campaign lags behind the latest snapshot.

    Unlike gap detection on the history, this also finds accounts that never had a snapshot.
    """
    latest_date = history.agg(F.max("date")).scalar()
    last_snapshots = history.groupBy(col("api_id").alias("campaign_id")).agg(
        F.max("date").alias("last_date")
    )
    days_behind = col("days_behind")
    state = (
        when(days_behind.isNull(), "never")
        .when(days_behind > 0, "stale")
        .otherwise("current")
    )
    accounts = selected_accounts.filter("complete").select(
        "account_id", "client_id", "campaign_id"
    )
    return (
        join_skewed(accounts, last_snapshots, ["campaign_id"], "left")
        .withColumn("days_behind", datediff(latest_date, "last_date"))
        .withColumn("state", state)
    )
