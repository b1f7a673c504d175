"""Test helpers for building small input tables and comparing results."""

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql.functions import lit
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloom.functions.dates import timestamp_literal
from priceloom.marketplace import FEED_BY_NAME
from priceloom.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 3, 5, 12)
MONDAY = date(2024, 2, 5)


def _make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_tables(folder, **tables):
    """Append a Parquet file to each given table in ``folder``; create missing tables as empty."""
    for name in TABLE_SCHEMAS:
        directory = Path(folder, f"{name}.parquet")
        if name in tables or not directory.exists():
            directory.mkdir(parents=True, exist_ok=True)
            arrow_table = _make_arrow_table(name, tables.get(name, ()))
            pq.write_table(arrow_table, directory / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def frame(spark, table, rows):
    """Create a DataFrame from dicts using an input table's schema; missing keys become null."""
    return spark.createDataFrame(_make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as scalars if exactly one column is given."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_null_safe_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _null_safe_sort_key(row):
    return [(value is not None, value) for value in row]


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            ([row[name] for name in columns] for row in table.to_pylist()),
            key=_null_safe_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def _values_match(one, other):
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


@contextmanager
def settings(spark, chosen):
    """Override Spark session configs for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_plans(watch):
    """Call ``watch`` with the physical plan of every write, checkpoint and ``toArrow`` call."""

    def wrap_action(action):
        def wrapper(df, *args):
            watch(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args)

        return wrapper

    actions = {
        name: wrap_action(getattr(DataFrame, name))
        for name in ("checkpoint", "toArrow")
    }
    with patch.multiple(
        DataFrame, write=property(wrap_action(DataFrame.write.fget)), **actions
    ):
        yield


@contextmanager
def recorded_plans():
    plans = []
    with watching_plans(plans.append):
        yield plans


@contextmanager
def shuffle_sizes(spark):
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield record_counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stage_ids = filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        record_counts.extend(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )


def run_concurrently(spark, **scenarios):
    """Run slow scenarios concurrently, as small inputs leave most cores idle; return futures by name."""
    with ThreadPoolExecutor(6) as pool:
        wrap_target = inheritable_thread_target(spark)
        return {
            name: pool.submit(wrap_target(scenario))
            for name, scenario in scenarios.items()
        }


def list_data_files(folder):
    return set(Path(folder).rglob("part-*.parquet"))


def body(feed, records, cursor=None):
    """Build the JSON body of a successful API response."""
    result = {FEED_BY_NAME[feed].list_field: records}
    if FEED_BY_NAME[feed].paged:
        result["paging"] = {} if cursor is None else {"nextPageToken": cursor}
    return json.dumps({"status": "OK", "result": result})


def make_page(feed, page_no, text, **other):
    defaults = {"run_id": "r1", "account_id": 1, "fetched_at": NOON, "http_status": 200}
    return defaults | {"feed": feed, "page_no": page_no, "body": text} | other


def entry(offer_id, product_id):
    return {"offer": {"shopSku": offer_id}, "mapping": {"marketSku": product_id}}


def make_priced_pages(prices, **other):
    """Build complete catalog and price feed pages from a mapping of product ID to price."""
    entries = [entry(f"offer-{product}", product) for product in prices]
    offers = [
        {"marketSku": product, "price": {"value": value}}
        for product, value in prices.items()
    ]
    return [
        make_page("catalog", 0, body("catalog", entries), **other),
        make_page("prices", 0, body("prices", offers), **other),
    ]


def make_manifest(run_id="r1", run_ts=NOON, request_id=None):
    return {
        "run_id": run_id,
        "run_ts": run_ts,
        "request_id": request_id,
        "landed_at": run_ts,
    }


def make_account_tables(*accounts):
    """Build both account tables from (id, tenant, status, token, OAuth client id, campaign) tuples."""
    return {
        "account_list": [
            dict(zip(("id", "client_id", "status_1"), row)) for row in accounts
        ],
        "account_service_data": [
            {
                "account_id": row[0],
                "attribute_id": attribute_id,
                "attribute_value": value,
            }
            for row in accounts
            for attribute_id, value in zip((3, 4, 5), row[3:])
            if value is not None
        ],
    }


def stored_rows(rows):
    """Build price history rows, in order, from (campaign, product, days after ``MONDAY``, price) tuples."""
    return [
        {
            "row_id": row_id,
            "api_id": api_id,
            "product_id": product_id,
            "offer_id": f"offer-{product_id}",
            "date": MONDAY + timedelta(day_offset),
            "price": price,
            "shop_id": 2,
        }
        for row_id, (api_id, product_id, day_offset, price) in enumerate(rows)
    ]


def make_snapshot_df(spark, run_id, hour, rows, account_id=1):
    """Build a snapshot DataFrame for one run and account from ``stored_rows``-style tuples."""
    lineage_columns = {
        "run_id": lit(run_id),
        "run_ts": timestamp_literal(NOON + timedelta(hours=hour)),
        "request_id": lit(None).cast("bigint"),
        "account_id": lit(account_id).cast("bigint"),
    }
    return frame(spark, "price_history", stored_rows(rows)).withColumns(lineage_columns)
