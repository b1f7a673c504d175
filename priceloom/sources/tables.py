"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from priceloom.marketplace import CATALOG, FEEDS, PRICES, SUGGESTIONS, TARIFFS, Feed
from priceloom.operators.joins import union_all
from priceloom.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from priceloom.workspace import HadoopFileSystem

RECORD_TABLES = {
    CATALOG: "catalog_entries",
    PRICES: "price_records",
    SUGGESTIONS: "suggestion_records",
    TARIFFS: "tariff_records",
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class SourceTables:
    """Reads the tables in ``folder``, always with their declared schemas.

    Streams read about ``bytes_per_batch`` of new files per micro-batch (default: 256 MB per core).
    """

    spark: SparkSession
    folder: str
    bytes_per_batch: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        num_cores = self.spark.sparkContext.defaultParallelism
        batch_bytes = self.bytes_per_batch or num_cores * _BATCH_BYTES_PER_CORE
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        path = self.path(name)
        if HadoopFileSystem(self.spark).file_size(path) is not None:
            # A file stream requires a directory or a glob, so use a glob matching only this file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(path).select(*schema.names)

    @property
    def accounts(self) -> DataFrame:
        return self.read("account_list")

    @property
    def attributes(self) -> DataFrame:
        return self.read("account_service_data")

    @property
    def requests(self) -> DataFrame:
        return self.read("refresh_requests")

    @property
    def runs(self) -> DataFrame:
        return self.read("refresh_runs")

    @property
    def history(self) -> DataFrame:
        return self.read("price_history")

    @property
    def pages(self) -> DataFrame:
        return self.read("api_pages")

    def feed(self, feed: Feed) -> DataFrame:
        """Read the typed records of one feed."""
        return self.read(RECORD_TABLES[feed])

    def records(self, *feeds: Feed) -> DataFrame:
        """Union the typed records of the given feeds (all by default), adding a ``feed`` column."""
        records_df = union_all(
            *(
                self.feed(feed).withColumn("feed", lit(feed.name))
                for feed in feeds or FEEDS
            )
        )
        missing_cols = RECORD_FIELDS.keys() - records_df.columns
        return records_df.withColumns(
            {name: lit(None).cast(RECORD_FIELDS[name]) for name in missing_cols}
        )
