import tempfile
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from priceloom.plans.archive import archive_inactive
from priceloom.plans.maintenance import CurrentPrices, MergedHistory
from priceloom.queries import load_sql
from priceloom.sinks.tables import (
    BUCKETS_CONF,
    MergeOnReadTable,
    PartitionedTable,
    write_table,
)
from priceloom.sources.tables import SourceTables
from tests.support import (
    MONDAY,
    make_account_tables,
    assert_same_rows,
    list_data_files,
    frame,
    make_snapshot_df,
    run_sql,
    settings,
    shuffle_sizes,
    stored_rows,
    values,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*arguments):
    raise SimulatedCrash


def make_notes_table(spark, path):
    schema = "day INT, key STRING, note STRING"
    return PartitionedTable(
        spark, path, schema, partition_by=["day"], bucket_by=["key"]
    )


def make_notes_df(spark, days, keys, note):
    rows = [(day, key, note) for day in days for key in keys]
    return spark.createDataFrame(rows, "day INT, key STRING, note STRING")


@pytest.fixture(params=[10_000, 0], ids=["listed", "joined"])
def either_partition_lookup(request, monkeypatch):
    monkeypatch.setattr(
        "priceloom.sinks.tables._MOST_PARTITIONS_IN_FILTER", request.param
    )


@pytest.mark.usefixtures("either_partition_lookup")
def test_upsert_rewrites_only_affected_bucket(spark, output_dir):
    make_notes_table(spark, output_dir).upsert(
        make_notes_df(spark, [1, 2], "abcdef", "old"), ["day", "key"]
    )
    files_before = list_data_files(output_dir)
    with settings(spark, {BUCKETS_CONF: "7"}):
        table = make_notes_table(spark, output_dir)
        table.upsert(make_notes_df(spark, [2], "c", "new"), ["day", "key"])

    assert len(files_before) == len(list_data_files(output_dir)) == 4
    assert len(files_before - list_data_files(output_dir)) == 1
    assert values(table.read().groupBy("note").count()) == [("new", 1), ("old", 11)]


@pytest.mark.usefixtures("either_partition_lookup")
def test_crash_during_partition_swap_loses_no_data(spark, output_dir, monkeypatch):
    table = make_notes_table(spark, output_dir)
    table.upsert(make_notes_df(spark, [1, 2], "abcdef", "old"), ["day", "key"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_swap_in", stop)
        table.upsert(make_notes_df(spark, [2], "abcde", "new"), ["day", "key"])
    # Simulate the worst case: the old files are deleted before the new ones are in place.
    for file in list_data_files(f"{output_dir}/day=2"):
        file.unlink()

    reopened_table = make_notes_table(spark, output_dir)
    assert values(reopened_table.read().groupBy("note").count()) == [
        ("new", 5),
        ("old", 7),
    ]
    reopened_table.upsert(make_notes_df(spark, [3], "a", "later"), ["day", "key"])
    on_disk_df = spark.read.parquet(output_dir)
    assert values(on_disk_df.groupBy("note").count()) == [
        ("later", 1),
        ("new", 5),
        ("old", 7),
    ]


def test_log_is_compacted_after_configured_number_of_appends(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("priceloom.sinks.tables.APPENDS_PER_COMPACTION", 3)
    log = MergeOnReadTable(
        spark, output_dir, "id BIGINT", lambda df: df.distinct(), bucket_by=["id"]
    )
    row_counts = []
    for _ in range(4):
        log.append(spark.range(5))
        row_counts.append((spark.read.parquet(output_dir).count(), log.read().count()))
    assert row_counts == [(5, 5), (10, 5), (5, 5), (10, 5)]


def test_log_compaction_skips_partitions_without_new_appends(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("priceloom.sinks.tables.APPENDS_PER_COMPACTION", 2)
    layout = {"partition_by": ["day"], "bucket_by": ["key"]}
    log = MergeOnReadTable(
        spark, output_dir, "day INT, key STRING", lambda df: df.distinct(), **layout
    )
    for day in (1, 1, 2):
        log.append(make_notes_df(spark, [day], "aa", ""))
    first_day_files = list_data_files(f"{output_dir}/day=1")
    log.append(make_notes_df(spark, [3], "aa", ""))
    assert first_day_files and first_day_files == list_data_files(f"{output_dir}/day=1")
    assert values(spark.read.parquet(output_dir), "day") == [1, 2, 3]


@pytest.mark.together
def test_backfill_merges_only_new_rows(spark, output_dir):
    rows = stored_rows(
        [("a", product, 0, 1.0) for product in range(20)] + [("a", 0, 1, 2.0)]
    )
    rows = [row | {"row_id": row["row_id"] * 100_000} for row in rows]
    table = CurrentPrices(spark, output_dir)
    table.backfill(frame(spark, "price_history", rows[:-1]))
    files_before = list_data_files(output_dir)
    table.backfill(frame(spark, "price_history", rows))
    assert (
        files_before < list_data_files(output_dir)
        and spark.read.parquet(output_dir).count() == 21
    )
    assert values(table.listings(), "price") == [1.0] * 19 + [2.0]


@pytest.mark.together
def test_merge_does_not_overwrite_existing_values_with_nulls(spark, output_dir):
    history_rows = [
        ("a", 1, 0, 1.0),
        ("a", 1, 1, 2.0),
        ("a", 2, 1, 3.0),
        ("a", 3, 1, 4.0),
    ]
    table = MergedHistory(spark, output_dir)
    table.import_history(frame(spark, "price_history", stored_rows(history_rows)))
    first_day_files = list_data_files(f"{output_dir}/date={MONDAY}")
    table.merge_snapshots(
        make_snapshot_df(
            spark, "r", 0, [("a", 1, 1, None), ("a", 2, 1, 0.0), ("a", 4, 1, 5.0)]
        )
    )

    assert first_day_files and first_day_files == list_data_files(
        f"{output_dir}/date={MONDAY}"
    )
    assert values(table.read(), "product_id", "price", "action") == [
        (1, 1.0, "kept"),
        (1, 2.0, "updated"),
        (2, 0.0, "updated"),
        (3, 4.0, "kept"),
        (4, 5.0, "inserted"),
    ]


def test_merge_shuffles_by_key_once_and_null_keys_never_match(spark, output_dir):
    table = MergedHistory(spark, output_dir)
    history_rows = stored_rows([("a", 0, 0, 1.0), (None, 0, 0, 1.0)])
    table.import_history(frame(spark, "price_history", history_rows))
    new_rows = [*(("a", n, 0, None) for n in range(99)), (None, 0, 0, 2.0)]
    with shuffle_sizes(spark) as sizes:
        table.merge_snapshots(make_snapshot_df(spark, "r", 0, new_rows * 2))
    table.merge_snapshots(make_snapshot_df(spark, "r", 0, []))

    assert Counter(values(table.read(), "api_id", "price", "action")) == {
        ("a", 1.0, "updated"): 1,
        ("a", None, "inserted"): 98,
        (None, 1.0, "kept"): 1,
        (None, 2.0, "inserted"): 1,
    }
    # Expect one shuffle by merge key and one for the partitioned write.
    assert len([size for size in sizes if size >= len(new_rows)]) == 2


def test_history_import_shuffles_once(spark, output_dir):
    history_rows = [
        ("a", n, day, price)
        for price in (1.0, 2.0)
        for day in range(3)
        for n in range(20)
    ]
    table = MergedHistory(spark, output_dir)
    with shuffle_sizes(spark) as sizes:
        table.import_history(frame(spark, "price_history", stored_rows(history_rows)))

    assert len([size for size in sizes if size]) == 1
    assert values(table.read(), "price") == [2.0] * 60
    assert len(list_data_files(output_dir)) == 3 * 2


def test_history_import_distributes_skewed_campaign_day_across_tasks(spark, output_dir):
    history_df = frame(
        spark, "price_history", stored_rows([("a", n, 0, 1.0) for n in range(4000)])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        MergedHistory(spark, output_dir).import_history(history_df)
    rows_per_file_df = (
        spark.read.parquet(output_dir).groupBy("_metadata.file_path").count()
    )
    assert (
        max(values(rows_per_file_df, "count")) < 1000
        and rows_per_file_df.count() <= 8 + 1
    )


@pytest.mark.together
def test_history_import_keeps_null_keys_and_inserts_only_missing_rows(
    spark, output_dir
):
    history_rows = [
        ("a", 1, 0, 1.0),
        ("a", 1, 0, None),
        (None, 2, 0, 2.0),
        (None, 2, 0, 3.0),
    ]
    rows = stored_rows([*history_rows, ("a", None, 0, 4.0), ("a", 3, 0, 5.0)])
    rows[-1]["date"] = None
    table = MergedHistory(spark, output_dir)
    table.import_history(frame(spark, "price_history", rows * 2))
    new_rows = stored_rows([("a", 1, 0, 6.0), ("a", 4, 0, 7.0), ("a", 4, 0, 8.0)])
    table.import_history(frame(spark, "price_history", new_rows))

    actual = table.read().select("api_id", "product_id", "date", "price").collect()
    assert Counter(map(tuple, actual)) == {
        ("a", 1, MONDAY, None): 1,
        (None, 2, MONDAY, 3.0): 1,
        ("a", None, MONDAY, 4.0): 1,
        ("a", 3, None, 5.0): 1,
        ("a", 4, MONDAY, 8.0): 1,
    }


@pytest.mark.together
def test_current_prices_do_not_depend_on_load_order(spark, awkward_dir, output_dir):
    history_df = SourceTables(spark, awkward_dir).history
    is_recent = col("date") > MONDAY + timedelta(10)
    table = CurrentPrices(spark, output_dir)
    for load_filter in (is_recent, ~is_recent, ~is_recent):
        table.merge_load(history_df.filter(load_filter))
    expected = run_sql(load_sql("merge_current_prices"), awkward_dir)
    assert_same_rows(table.listings().toArrow(), expected)


def test_interrupted_backfill_resumes_after_last_completed_load(
    spark, awkward_dir, output_dir, monkeypatch
):
    history_df = SourceTables(spark, awkward_dir).history
    table = CurrentPrices(spark, output_dir)
    merge_load = table.merge_load
    side_effects = iter([merge_load, stop, merge_load, merge_load])
    monkeypatch.setattr(table, "merge_load", lambda df: next(side_effects)(df))
    with pytest.raises(SimulatedCrash):
        table.backfill(history_df, loads=3)
    table.backfill(history_df, loads=3)
    expected = run_sql(load_sql("merge_current_prices"), awkward_dir)
    assert_same_rows(table.listings().toArrow(), expected)


def test_archiving_recovers_from_crash_and_restores_reactivated_accounts(
    spark, tmp_path, output_dir, monkeypatch
):
    def run_archive(status):
        accounts = make_account_tables(
            (1, 1, "Active", "", "", "a"), (2, 1, status, "", "", "b")
        )
        history_rows = stored_rows(
            [("a", 1, 0, 1.0), ("b", 1, 0, 1.0), ("b", 1, 1, 1.0)]
        )
        input_dir = write_tables(
            tempfile.mkdtemp(dir=tmp_path), price_history=history_rows, **accounts
        )
        result_df = archive_inactive(SourceTables(spark, input_dir), output_dir)
        return values(result_df.groupBy("owner", "place").sum("row_count"))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "delete", stop)
        run_archive("Paused")
    assert run_archive("Paused") == [("a", "live", 1), ("b", "archive", 2)]
    assert run_archive("Active") == [("a", "live", 1), ("b", "live", 2)]
