"""Jobs that merge new snapshots with the stored price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from priceloom.functions.numbers import hash_bucket, integer_divide
from priceloom.operators.accounts import get_account_campaigns
from priceloom.operators.history import current_rows
from priceloom.operators.joins import join_skewed
from priceloom.operators.pages import (
    decode_pages,
    is_failure,
    filter_by_runs,
    extract_page_records,
)
from priceloom.operators.snapshot import build_snapshot_from_records
from priceloom.schemas import (
    FETCH_KEY,
    LISTING_KEY,
    LISTING_DAY_KEY,
    SNAPSHOT_SCHEMA,
    VALUE_COLUMNS,
)
from priceloom.sinks.landing import LandingTable
from priceloom.sinks.price_table import PriceTable
from priceloom.sinks.tables import MergeOnReadTable, PartitionedTable
from priceloom.sources.tables import SourceTables
from priceloom.workspace import materialize

_STORED_VALUE_COLUMNS = (*VALUE_COLUMNS, "shop_id")
_STRETCH = 2**16
_LANES = 16


def replace_with_clean_runs(tables: SourceTables, price_table: PriceTable) -> None:
    """Overwrite stored campaign days, but only from runs with no failed calls for the campaign."""
    decoded_pages = decode_pages(filter_by_runs(tables.pages, tables.runs))
    campaigns = get_account_campaigns(tables.attributes)
    snapshot = build_snapshot_from_records(
        extract_page_records(decoded_pages), tables.runs, campaigns
    )
    failures = (
        decoded_pages.filter(is_failure())
        .select(*FETCH_KEY, lit(True).alias("failed"))
        .distinct()
    )
    flagged_snapshot = join_skewed(snapshot, failures, FETCH_KEY, "left")
    price_table.replace_days(
        materialize(flagged_snapshot), clean=col("failed").isNull()
    )


class MergedHistory(PartitionedTable):
    """Price history with one row per listing and day, supporting partial upserts.

    ``action`` records the last operation on a row: ``kept``, ``inserted`` or ``updated``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SNAPSHOT_SCHEMA}, action STRING"
        super().__init__(
            spark, path, schema, partition_by=["date"], bucket_by=LISTING_KEY
        )

    def import_history(self, history: DataFrame) -> None:
        """Insert the current rows of the append-only history for keys not yet in the table."""
        self.insert_missing(history, LISTING_DAY_KEY, _get_kept_rows)

    def merge_snapshots(self, snapshot: DataFrame) -> None:
        """Upsert the latest snapshot row for each key; nulls do not overwrite stored values.

        If two accounts report the same listing in one run, the lower account ID takes precedence.
        """
        self.merge(
            snapshot.select(
                *LISTING_DAY_KEY, *_STORED_VALUE_COLUMNS, *FETCH_KEY, "run_ts"
            ),
            _merge_snapshot,
        )


def _get_kept_rows(history: DataFrame, by: Sequence[str]) -> DataFrame:
    return current_rows(history, by).withColumn("action", lit("kept"))


def _merge_snapshot(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge the latest row per key, deduplicating here so the join reuses the shuffle."""
    precedence = struct("run_ts", "run_id", bitwise_not("account_id"))
    latest_rows = snapshot.groupBy(*LISTING_DAY_KEY).agg(
        max_by(struct(*_STORED_VALUE_COLUMNS), precedence).alias("new")
    )
    new_values = col("new")
    action = (
        when(new_values.isNull(), col("action"))
        .when(col("action").isNull(), "inserted")
        .otherwise("updated")
    )
    return stored.join(latest_rows, list(LISTING_DAY_KEY), "full").select(
        *LISTING_DAY_KEY,
        *(
            coalesce(new_values[name], name).alias(name)
            for name in _STORED_VALUE_COLUMNS
        ),
        action.alias("action"),
    )


class CurrentPrices(MergeOnReadTable):
    """Latest values for each listing. Loads are idempotent and may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SNAPSHOT_SCHEMA}, row_id BIGINT, first_date DATE"
        super().__init__(
            spark, path, schema, _get_latest_per_listing, bucket_by=["api_id"]
        )
        self._merged = LandingTable(
            spark, f"{path}_loads", "stretch BIGINT, lane INT, count BIGINT"
        )

    def merge_load(self, history: DataFrame) -> None:
        """Merge price history rows; an older row never overwrites a newer one."""
        self.append(
            _get_latest_per_listing(history.withColumn("first_date", col("date")))
        )

    def backfill(self, history: DataFrame, loads: int = 2) -> None:
        """Incrementally merge an append-only history in up to ``loads`` batches.

        Rows are assigned to chunks by ``row_id`` alone: a fixed ID range (``stretch``) and a hash
        bucket within it (``lane``). A chunk is merged again only if its row count has grown.
        """
        row_id = col("row_id")
        chunk_keys = ["stretch", "lane"]
        history = history.withColumns(
            {
                "stretch": integer_divide(row_id, _STRETCH),
                "lane": hash_bucket(_LANES, row_id),
            }
        )
        chunk_stats = history.groupBy(*chunk_keys).agg(
            count("*").alias("count"), F.min(row_id).alias("low")
        )
        pending_chunks = materialize(
            self._merged.missing(chunk_stats, [*chunk_keys, "count"])
        )
        for load_index in range(loads):
            chunks = pending_chunks.filter(col("lane") % loads == load_index)
            if (min_row_id := chunks.agg(F.min("low")).first()[0]) is not None:
                self.merge_load(
                    join_skewed(
                        history.filter(row_id >= min_row_id),
                        chunks,
                        chunk_keys,
                        "left_semi",
                    )
                )
                self._merged.add(chunks.drop("low"))

    def listings(self) -> DataFrame:
        """Return all listings, with ``listed`` true for those in the campaign's latest snapshot."""
        stored = self.read()
        latest_dates = stored.groupBy("api_id").agg(
            F.max("date").alias("campaign_date")
        )
        return join_skewed(stored, latest_dates, ["api_id"]).select(
            *LISTING_KEY,
            *VALUE_COLUMNS,
            "first_date",
            col("date").alias("last_date"),
            (col("date") == col("campaign_date")).alias("listed"),
        )


def _get_latest_per_listing(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*LISTING_KEY)
        .agg(
            F.max(struct("date", "row_id", *_STORED_VALUE_COLUMNS)).alias("newest"),
            F.min("first_date").alias("first_date"),
        )
        .select(*LISTING_KEY, "newest.*", "first_date")
    )
