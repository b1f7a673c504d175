"""Parquet tables that support full overwrites, appends and partition-level updates."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat_ws
from pyspark.sql.types import StructType

from priceloom.functions.numbers import hash_bucket
from priceloom.operators.joins import join_skewed
from priceloom.workspace import (
    HadoopFileSystem,
    ScratchScope,
    materialize,
    write_with_metrics,
)

BUCKETS_CONF = "spark.priceloom.buckets"
_SHUFFLE_PARTITIONS_PER_BUCKET = 64
_MOST_PARTITIONS_IN_FILTER = 10_000
APPENDS_PER_COMPACTION = 64

CombineFunction = Callable[[DataFrame, DataFrame], DataFrame]
ReduceFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table at ``path`` and return it read back from storage."""
    HadoopFileSystem(df.sparkSession).claim(path)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema."""
    nulls_df = spark.range(1).selectExpr(f"CAST(NULL AS STRUCT<{schema}>) AS nulls")
    return nulls_df.select("nulls.*").limit(0)


def _anti_join(exclude_df: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_skewed(df, exclude_df.select(*keys).distinct(), keys, "left_anti")


class PartitionedTable:
    """A table that is updated by rewriting only the partitions affected by incoming rows.

    Data is partitioned by ``partition_by`` and then by a hash bucket of ``bucket_by``. The bucket
    count is fixed when the table is created: ``spark.priceloom.buckets`` if set, otherwise one per
    64 shuffle partitions. Concurrent writers are not supported.

    Spark overwrites partitions one at a time, so a failure midway could lose existing rows. Merged
    partitions are therefore staged first. Until the overwrite completes, reads use the staged
    copy, and the next write finishes an interrupted overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, bucket INT"
        self._partition_by = [*partition_by, "bucket"]
        self._bucket_by = bucket_by
        self._files = HadoopFileSystem(spark)
        self._buckets_file = f"{path}/_buckets"
        self._pending_file = f"{path}/_pending"

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has never been written."""
        return self._scan().select(*self.columns)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, pruning on the partition columns it has."""
        if self._is_new():
            return create_empty_df(self.spark, self._schema).select(*self.columns)
        return self._by_partitions(self._scan(), df, "left_semi").select(*self.columns)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without reading existing rows. Not idempotent: a retry adds duplicates."""
        self._append_arranged(self._arranged(df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing any existing rows with the same ``keys``."""

        def replace_matching(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return _anti_join(new_df, existing_df, keys).unionByName(new_df)

        self._create_or_merge(df, replace_matching)

    def insert_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        reduce_fn: ReduceFunction | None = None,
    ) -> None:
        """Insert the rows whose ``keys`` are not in the table yet.

        If given, ``reduce_fn(df, group_cols)`` first aggregates to one row per key, grouping by
        the columns passed to it. ``keys`` must then be the table's ``partition_by`` and
        ``bucket_by`` columns. For a new table, aggregation and repartitioning share one shuffle,
        at the cost of reading the input twice.
        """

        def insert_unmatched(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(_anti_join(existing_df, new_df, keys))

        if reduce_fn is not None and not self._is_new():
            df = reduce_fn(df, keys)
        self._create_or_merge(df, insert_unmatched, reduce_fn)

    def delete(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows that match ``df`` on ``keys``. ``df`` must not read from this table."""
        self._finish_swap()
        remaining_df = _anti_join(df, self.read_around(df), keys)
        affected_df, non_empty_df = (
            self._partition_values(frame) for frame in (df, remaining_df)
        )
        emptied_partitions = affected_df.subtract(non_empty_df).collect()
        self.rewrite(remaining_df)
        for partition in emptied_partitions:
            subdir = "/".join(
                f"{name}={value}" for name, value in partition.asDict().items()
            )
            empty_df = create_empty_df(self.spark, self._schema).drop(
                *self._partition_by
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{subdir}")

    def merge(self, df: DataFrame, combine_fn: CombineFunction) -> None:
        """Overwrite the partitions that ``df`` maps to with ``combine_fn(existing_df, df)``.

        ``df`` is computed only once. A partition for which ``combine_fn`` returns no rows is left
        unchanged.
        """
        self._finish_swap()
        with ScratchScope(self.spark):
            df = materialize(df)
            self.rewrite(combine_fn(self.read_around(df), df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` maps to with its rows."""
        self._finish_swap()
        if self._is_new():
            self._swap_in(df)
            return
        with self._files.staging_folder(f"{self.path}/_staging") as staging_dir:
            df.select(*self.columns, self._bucket()).write.parquet(staging_dir)
            self._files.write_text(
                self._pending_file, staging_dir.removeprefix(self.path)
            )
            self._finish_swap()

    def _is_new(self) -> bool:
        return not self._files.read_text(self._buckets_file)

    def _create_or_merge(
        self,
        df: DataFrame,
        combine_fn: CombineFunction,
        reduce_fn: ReduceFunction | None = None,
    ) -> None:
        if self._is_new():
            self._swap_in(df, reduce_fn)
        else:
            self.merge(df.select(*self.columns), combine_fn)

    @cached_property
    def _buckets(self) -> int:
        """The persisted bucket count. Persisting it on first use is what creates the table."""
        if stored_count := self._files.read_text(self._buckets_file):
            return int(stored_count)
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        default_buckets = max(1, shuffle_partitions // _SHUFFLE_PARTITIONS_PER_BUCKET)
        num_buckets = int(self.spark.conf.get(BUCKETS_CONF, str(default_buckets)))
        self._files.claim(self.path)
        self._files.write_text(self._buckets_file, str(num_buckets))
        return num_buckets

    def _bucket(self) -> Column:
        return hash_bucket(self._buckets, *self._bucket_by).alias("bucket")

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(path)

    def _staged(self) -> DataFrame | None:
        staging_subdir = self._files.read_text(self._pending_file)
        return self._load(self.path + staging_subdir) if staging_subdir else None

    def _scan(self) -> DataFrame:
        if not self._files.exists(self.path):
            return create_empty_df(self.spark, self._schema)
        existing_df = self._load(self.path)
        staged_df = self._staged()
        if staged_df is None:
            return existing_df
        return self._by_partitions(existing_df, staged_df, "left_anti").unionByName(
            staged_df
        )

    def _by_partitions(
        self, existing_df: DataFrame, df: DataFrame, how: str
    ) -> DataFrame:
        """Semi-join or anti-join ``existing_df`` with the partitions that ``df`` maps to.

        A typical update uses a filter, which enables partition pruning. A backfill touches too
        many partitions to list in a filter, so it falls back to a join.
        """
        partitions_df = self._partition_values(df)
        partition_key = concat_ws("/", *partitions_df.columns)
        keys_df = partitions_df.select(partition_key.alias("_partition"))
        key_rows = keys_df.take(_MOST_PARTITIONS_IN_FILTER + 1)
        if len(key_rows) > _MOST_PARTITIONS_IN_FILTER:
            keyed_df = existing_df.withColumn("_partition", partition_key)
            return join_skewed(
                keyed_df, materialize(keys_df), ["_partition"], how
            ).drop("_partition")
        is_affected = partition_key.isin([row[0] for row in key_rows])
        return existing_df.filter(is_affected if how == "left_semi" else ~is_affected)

    def _partition_values(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", self._bucket())
        return bucketed_df.select(
            *(c for c in self._partition_by if c in bucketed_df.columns)
        ).distinct()

    def _arranged(
        self, df: DataFrame, reduce_fn: ReduceFunction | None = None
    ) -> DataFrame:
        """Repartition and sort ``df`` for writing.

        Rebalancing writes a small partition as one file and splits a skewed one as needed. Range
        partitioning on the sort columns does the same while co-locating each key's rows, so
        ``reduce_fn`` needs no additional shuffle.
        """
        sort_cols = [*self._partition_by, *self._bucket_by]
        if reduce_fn is None:
            bucketed_df = df.select(*self.columns, self._bucket())
            output_df = bucketed_df.hint("rebalance", *self._partition_by)
        else:
            repartitioned_df = df.withColumn(
                "bucket", self._bucket()
            ).repartitionByRange(*sort_cols)
            output_df = reduce_fn(repartitioned_df, sort_cols).select(
                *self.columns, "bucket"
            )
        return output_df.sortWithinPartitions(*sort_cols)

    def _append_arranged(self, df: DataFrame) -> None:
        self._finish_swap()
        df.write.partitionBy(*self._partition_by).mode("append").parquet(self.path)

    def _swap_in(self, df: DataFrame, reduce_fn: ReduceFunction | None = None) -> None:
        output_df = self._arranged(df, reduce_fn)
        writer = output_df.write.partitionBy(*self._partition_by).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _finish_swap(self) -> None:
        if (staged_df := self._staged()) is not None:
            self._swap_in(staged_df)
            self._files.write_text(self._pending_file, "")


class MergeOnReadTable(PartitionedTable):
    """A table that appends updates and resolves them to the current rows with ``merge_fn`` on read.

    ``merge_fn`` must tolerate duplicate rows and its own output as input. An update then writes
    only its own rows and is safe to retry. Every ``APPENDS_PER_COMPACTION`` appends, the affected
    partitions are compacted to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        **partition_spec: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema, **partition_spec)
        self._fold = merge_fn
        self._appends_file = f"{path}/_unfolded"

    def read(self) -> DataFrame:
        return self._fold(super().read())

    def append(self, df: DataFrame) -> None:
        partition_key = concat_ws("/", *self._partition_by[:-1])
        _, metrics = write_with_metrics(
            self._arranged(df), self._append_arranged, at=collect_set(partition_key)
        )
        appends = [
            *json.loads(self._files.read_text(self._appends_file) or "[]"),
            metrics["at"],
        ]
        if len(appends) >= APPENDS_PER_COMPACTION:
            affected_partitions = sorted(set().union(*appends))
            self.rewrite(
                self._fold(
                    super().read().filter(partition_key.isin(affected_partitions))
                )
            )
            appends = []
        self._files.write_text(self._appends_file, json.dumps(appends))
