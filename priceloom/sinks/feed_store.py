"""Store reduced feeds as bucketed tables that can be joined into snapshots without a shuffle.

A run's feeds arrive at different times; suggestions can lag the catalog by hours. Each feed is
reduced and shuffled once on arrival, using the same bucket spec for all four tables. Spark can then
join any of the feeds repeatedly with bucketed joins. Rows are reduced first and bucketed by
product, so neither large accounts nor duplicate records cause skew.
"""

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.marketplace import (
    CATALOG,
    DEFAULT_RULES,
    PRICES,
    SUGGESTIONS,
    TARIFFS,
    Feed,
    SnapshotRules,
)
from priceloom.operators.joins import join_skewed
from priceloom.operators.pages import filter_by_runs
from priceloom.operators.reductions import reduce_feed
from priceloom.operators.snapshot import add_run_dates, add_snapshot_metadata
from priceloom.schemas import PRICE_COLUMNS, PRODUCT_KEY
from priceloom.workspace import HadoopFileSystem


class FeedStore:
    """One date-partitioned table per feed under ``folder``. Each supports one writer at a time.

    The number of ``buckets`` is fixed at creation and defaults to the shuffle partition count.
    Tables are registered in the session catalog on use, so no metastore is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        rules: SnapshotRules = DEFAULT_RULES,
    ) -> None:
        fs = HadoopFileSystem(spark)
        self.spark = spark
        self.folder = fs.qualified(folder)
        self._rules = rules
        marker_path = f"{self.folder}/_buckets"
        if not fs.exists(marker_path):
            fs.claim(self.folder)
            default_buckets = spark.conf.get("spark.sql.shuffle.partitions")
            fs.publish_text(marker_path, str(buckets or default_buckets))
        self.buckets = int(fs.read_text(marker_path))

    def put(
        self,
        feed: Feed,
        records_df: DataFrame,
        runs_df: DataFrame,
        campaigns_df: DataFrame,
    ) -> None:
        """Reduce and write a feed's typed records for ``runs_df``, overwriting their dates.

        Whole date partitions are replaced, so ``runs_df`` should include every run on those dates.
        The catalog is stored with its campaign columns.
        """
        reduced_df = reduce_feed(feed, filter_by_runs(records_df, runs_df), self._rules)
        if feed == CATALOG:
            dated_df = add_snapshot_metadata(
                reduced_df, runs_df, campaigns_df, self._rules
            )
        else:
            dated_df = join_skewed(
                reduced_df, add_run_dates(runs_df, self._rules), ["run_id"]
            )
        table_name = self._table(feed)
        output_df = dated_df.select(*self.spark.table(table_name).columns).repartition(
            self.buckets, *PRODUCT_KEY
        )
        output_df.write.insertInto(table_name, overwrite=True)

    def read(self, feed: Feed, day: date | None = None) -> DataFrame:
        """Read a feed's rows (one per product or offer), optionally filtered to ``day``."""
        df = self.spark.table(self._table(feed))
        return df if day is None else df.filter(col("date") == day)

    def snapshots(
        self,
        day: date | None = None,
        feeds: Sequence[Feed] = (PRICES, SUGGESTIONS, TARIFFS),
    ) -> DataFrame:
        """Left join the stored catalogs to ``feeds``; values that are not stored are null."""
        snapshot_df = self.read(CATALOG, day)
        for feed in feeds:
            feed_df = self.read(feed, day).drop("date")
            right_aliases = {
                name: f"their_{name}"
                for name in feed_df.columns
                if name in snapshot_df.columns
            }
            join_conditions = [
                col(name) == col(right_aliases[name]) for name in PRODUCT_KEY
            ]
            if offer_alias := right_aliases.get("offer_id"):
                # Use BETWEEN: an equality would make offer_id a join key outside the bucket spec.
                join_conditions.append(
                    col("offer_id").between(col(offer_alias), col(offer_alias))
                )
            joined_df = snapshot_df.join(
                feed_df.withColumnsRenamed(right_aliases).hint("merge"),
                join_conditions,
                "left",
            )
            snapshot_df = joined_df.drop(*right_aliases.values())
        return snapshot_df

    def _table(self, feed: Feed) -> str:
        """Register a feed's table, recover partitions written by any session, return its name."""
        column_defs = {
            CATALOG: [
                "offer_id STRING",
                "first_seq BIGINT",
                "api_id STRING",
                "shop_id INT",
            ],
            PRICES: [f"{name} DOUBLE" for name in PRICE_COLUMNS],
            SUGGESTIONS: ["recommended_price DOUBLE"],
            TARIFFS: [
                "offer_id STRING",
                *(f"`{fee}` DOUBLE" for fee in self._rules.fees),
            ],
        }[feed]
        table_name = f"priceloom_{feed.name}_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        path = f"{self.folder}/{feed.name}"
        bucket_key = ", ".join(PRODUCT_KEY)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} (
                run_id STRING, account_id BIGINT, product_id BIGINT, {", ".join(column_defs)}, date DATE
            ) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (date)
            CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self.buckets} BUCKETS LOCATION {{path}}""",
            path=path,
        )
        if HadoopFileSystem(self.spark).exists(path):
            self.spark.catalog.recoverPartitions(table_name)
        return table_name
