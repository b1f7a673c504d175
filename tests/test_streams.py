"""Streaming results match batch results regardless of ordering, batching, restarts and replays."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from priceloom.queries import discover_queries, load_sql
from priceloom.sources.tables import SourceTables
from priceloom.streaming.alerts import raise_alerts
from priceloom.streaming.pages import land_pages
from priceloom.streaming.recommendations import (
    match_recommendations,
    find_matching_pairs,
)
from priceloom.streaming.refresh_requests import track_bursts
from priceloom.streaming.runner import for_each_batch
from priceloom.workspace import get_shared_dir
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    run_sql,
    values,
    write_tables,
)

STREAMED_TABLES = {
    "stream_incremental_snapshots": ["refresh_runs"],
    "stream_refresh_requests": ["refresh_requests"],
    "stream_price_alerts": ["price_records"],
    "stream_above_buybox": ["price_records", "suggestion_records"],
    "stream_request_bursts": ["refresh_requests"],
    "stream_land_pages": ["api_pages"],
    "stream_feed_errors": ["api_pages"],
    "stream_latest_prices": ["price_records"],
}


def delete_last_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits = Path(output_dir).glob("progress/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each stream on out-of-order input in three increments, replaying one micro-batch."""
    tables = generate_edge_case_tables(seed=1)

    @inheritable_thread_target(spark)
    def run_with_restarts(name, run_dir):
        streamed_tables = STREAMED_TABLES[name]
        data_dir = write_tables(
            run_dir / "input", **tables | dict.fromkeys(streamed_tables, ())
        )
        for chunk_index in range(3):
            write_tables(
                data_dir,
                **{table: tables[table][chunk_index::3] for table in streamed_tables},
            )
            result_df = discover_queries()[name](spark, data_dir, str(run_dir))
            if chunk_index == 1:
                delete_last_commit(run_dir)
        return result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_despite_reordering_and_restarts(
    interrupted_runs, awkward_dir, name
):
    expected = run_sql(load_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(interrupted_runs[name].result(), expected)


def test_stateful_micro_batches_use_adaptive_query_execution(
    spark, awkward_dir, output_dir
):
    plans = []

    def capture_plan(batch_df):
        totals_df = batch_df.groupBy("count").agg({"*": "count"})
        totals_df.collect()
        plans.append(get_physical_plan(totals_df))

    counts_df = (
        SourceTables(spark, awkward_dir)
        .stream("refresh_runs")
        .groupBy("request_id")
        .count()
    )
    for_each_batch(counts_df, capture_plan, output_dir)
    assert len(plans) == 1 and plans[0].startswith("AdaptiveSparkPlan")


@pytest.mark.parametrize("name", ["stream_latest_prices", "stream_price_alerts"])
def test_micro_batch_only_adds_files_and_cleans_up_scratch(
    spark, tmp_path, output_dir, name
):
    records = generate_edge_case_tables(seed=1)["price_records"]
    scratch_files = list_data_files(get_shared_dir(spark).removeprefix("file:"))
    output_files = set()
    for batch in (records[::2], records[1::2]):
        discover_queries()[name](
            spark, write_tables(tmp_path, price_records=batch), output_dir
        )
        assert output_files < (output_files := list_data_files(output_dir))
    assert list_data_files(get_shared_dir(spark).removeprefix("file:")) == scratch_files


def test_land_pages_deduplicates_without_python_udfs(
    spark, awkward_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(
        "priceloom.streaming.pages.append_to_table", lambda stream_df, *_: stream_df
    )
    stream_df = land_pages(SourceTables(spark, awkward_dir), output_dir)
    plan = stream_df._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and not re.search("Arrow|Pandas|Python", plan)


def test_skewed_product_is_joined_only_within_time_window(spark):
    """Joining every price to every suggestion for this product would produce ten billion pairs."""
    events_df = spark.range(100_000).selectExpr(
        "'r' AS run_id",
        "1 AS account_id",
        "id div 100000 AS product_id",
        "id AS seq",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 2 HOURS AS fetched_at",
        "3.0D AS price",
        "2.0D AS recommended_price",
    )
    assert (
        find_matching_pairs(events_df, events_df, timedelta(hours=2)).count()
        == 3 * 100_000 - 2
    )


def test_late_arriving_price_retracts_alert(spark, tmp_path, output_dir):
    def process_prices(*prices):
        records = [
            {
                "run_id": "r",
                "account_id": 1,
                "market_sku": 1,
                "seq": hour,
                "price": {"value": value},
            }
            | {"fetched_at": NOON.replace(hour=hour)}
            for hour, value in prices
        ]
        tables = SourceTables(spark, write_tables(tmp_path, price_records=records))
        return values(
            raise_alerts(tables, output_dir), "seq", "previous_price", "direction"
        )

    assert process_prices((1, 100.0)) == []
    assert process_prices((3, 110.0)) == [(3, 100.0, "up")]
    assert process_prices((2, 105.0)) == []


def test_suggestion_matches_price_across_moscow_midnight(spark, tmp_path, output_dir):
    key_fields = {"run_id": "r", "account_id": 1, "market_sku": 1}
    price = key_fields | {
        "seq": 0,
        "fetched_at": NOON.replace(hour=20),
        "price": {"value": 3.0},
    }
    suggestion = key_fields | {"price_suggestion": [{"type": "BUYBOX", "price": 2.0}]}
    suggestions = [
        suggestion | {"seq": hour, "fetched_at": NOON.replace(hour=hour)}
        for hour in (22, 23)
    ]

    tables = SourceTables(spark, write_tables(tmp_path, price_records=[price]))
    assert match_recommendations(tables, output_dir).isEmpty()
    write_tables(tmp_path, suggestion_records=suggestions)
    matches_df = match_recommendations(tables, output_dir)
    assert values(matches_df, "suggestion_seq", "ratio") == [(22, 1.5)]


def test_late_arriving_request_merges_two_bursts(spark, tmp_path, output_dir):
    for minute in (0, 10, 16, 5):
        request = {"request_id": minute, "received_at": NOON.replace(minute=minute)}
        write_tables(tmp_path, refresh_requests=[request | {"body": '{"client_id":7}'}])
    bursts_df = track_bursts(
        SourceTables(spark, str(tmp_path), bytes_per_batch=1), output_dir
    )
    assert len(list(Path(output_dir).glob("progress/*/commits/[0-9]*"))) == 4
    assert values(bursts_df, "burst_end", "requests") == [
        (NOON.replace(minute=10), 3),
        (NOON.replace(minute=16), 1),
    ]
