"""Landing tables for API responses, which must be persisted so that no call is repeated.

The tables are append-only: each load is written to a staging directory and then renamed into
place, so any number of jobs can append to the same table concurrently.
"""

import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, split_part, struct
from pyspark.sql.types import StructType

from priceloom.operators.joins import join_skewed
from priceloom.schemas import RESPONSES_SCHEMA
from priceloom.sinks.tables import create_empty_df
from priceloom.workspace import HadoopFileSystem

_FEW_LOADS = 16


def generate_load_id() -> str:
    """Return a unique load ID that sorts after the IDs of earlier loads."""
    return f"n{time.time_ns():020d}-{uuid.uuid4().hex}"


def read_partitions(
    spark: SparkSession, base_path: str, paths: list[str], schema: str
) -> DataFrame:
    """Read the partition ``paths`` under ``base_path`` without listing any other partitions."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


@dataclass(frozen=True)
class LandingTable:
    """An append-only Parquet table in which each load is committed atomically."""

    spark: SparkSession
    folder: str
    schema: str = RESPONSES_SCHEMA

    def read(self) -> DataFrame:
        """Read all rows from all loads."""
        return self._load(HadoopFileSystem(self.spark).names(self.folder))

    def read_around(self, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the rows that match ``wanted`` on ``keys``.

        With many loads, the key columns are scanned first to prune loads that have no match.
        """
        loads = HadoopFileSystem(self.spark).names(self.folder)
        if len(loads) > _FEW_LOADS:
            load_col = split_part("_metadata.file_path", lit("/"), lit(-2)).alias(
                "load"
            )
            load_keys_df = self._load(loads).select(*keys, load_col)
            matched_df = join_skewed(
                load_keys_df, wanted.select(*keys), keys, "left_semi"
            )
            loads = [row.load for row in matched_df.select("load").distinct().collect()]
        return self._load(loads)

    def missing(self, requests_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the requests whose ``keys`` are not in the table yet."""
        if not HadoopFileSystem(self.spark).exists(self.folder):
            return requests_df
        return join_skewed(
            requests_df, self.read().select(*keys).distinct(), keys, "left_anti"
        )

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new load and return that load read back from storage."""
        fs = HadoopFileSystem(self.spark)
        load_dir = f"load={generate_load_id()}"
        with fs.draft_folder(self.folder) as staging_dir:
            df.write.parquet(staging_dir)
            fs.rename(staging_dir, f"{self.folder}/{load_dir}")
        return self._load([load_dir])

    def _load(self, loads: Sequence[str]) -> DataFrame:
        if not loads:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.folder}/{load}" for load in loads))


@dataclass(frozen=True)
class DatePartitionedLog:
    """An append-only log partitioned by ``date``, so that a job reads only the dates it needs.

    A load is atomic within each date partition.
    """

    spark: SparkSession
    folder: str
    schema: str

    def read(self, dates: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given dates (all by default), with each row's load ID in ``load``."""
        fs = HadoopFileSystem(self.spark)
        names = (
            fs.names(self.folder) if dates is None else [f"date={day}" for day in dates]
        )
        paths = list(filter(fs.exists, (f"{self.folder}/{name}" for name in names)))
        return read_partitions(
            self.spark, self.folder, paths, f"{self.schema}, load STRING"
        )

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as a single load."""
        fs = HadoopFileSystem(self.spark)
        load_id = generate_load_id()
        with fs.draft_folder(self.folder) as staging_dir:
            df.write.partitionBy("date").parquet(staging_dir)
            for name in fs.names(staging_dir):
                fs.rename(
                    f"{staging_dir}/{name}", f"{self.folder}/{name}/load={load_id}"
                )


@dataclass(frozen=True)
class KeyedLog:
    """A date-partitioned table that allows concurrent upserts, since they never overwrite files.

    Reads deduplicate on ``keys``, keeping the version with the highest ``rank`` regardless of
    write order. Ties go to the latest load.
    """

    versions: DatePartitionedLog
    keys: Sequence[str]
    rank: str

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return the current version of each row for the given dates (all by default)."""
        value_cols = [name for name in self._columns if name not in self.keys]
        top_version = max_by(struct(*value_cols), struct(self.rank, "load")).alias(
            "best"
        )
        deduplicated_df = self.versions.read(dates).groupBy(*self.keys).agg(top_version)
        return deduplicated_df.select(*self.keys, "best.*").select(*self._columns)

    def upsert(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Append the rows of ``df`` that differ from the current rows for ``dates``."""
        changed_df = df.select(*self._columns).subtract(self.read(dates))
        self.versions.add(changed_df.hint("rebalance", "date"))

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.versions.schema).names
