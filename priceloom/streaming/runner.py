"""Run streaming queries with the ``availableNow`` trigger: process all available data, then stop.

A scheduler reruns each job with the same directory, and the checkpoint there ensures only new files
are processed. No job sets a watermark, so late rows are never dropped. Stateful jobs therefore keep
only keys and aggregates as state, in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from priceloom.sinks.tables import create_empty_df
from priceloom.workspace import ScratchScope

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], None], checkpoint_dir: str
) -> None:
    """Call ``batch_fn``, which must be idempotent, on each micro-batch of new or updated rows.

    A stateful query's session has adaptive query execution disabled. A union inherits the session
    of its left side, so each batch is unioned onto an empty DataFrame to rebind it to the job's
    session. Scratch data materialized during a batch is deleted when the batch ends.
    """
    empty_df = create_empty_df(stream_df.sparkSession, stream_df.schema.toDDL())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchScope(stream_df.sparkSession):
            batch_fn(empty_df.unionByName(batch_df))

    writer = stream_df.writeStream.foreachBatch(process_batch)
    _run_available_now(
        stream_df.sparkSession, writer.outputMode("update"), checkpoint_dir
    )


def append_to_table(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the stream to a Parquet table with exactly-once semantics and return the table."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(stream_df.sparkSession, writer, checkpoint_dir)
    return (
        stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(path)
        .select(*stream_df.columns)
    )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Run the query to completion, applying state store defaults for any unset config keys.

    A query copies the session config when it starts, so the config is restored right afterwards.
    """
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
