"""Shared helpers for corpus operators: table reads, document keys and materialized steps.

``doc_id`` is not assumed to be unique or non-null. Results are joined on a composite *key* of the
document id and a hash of its text, so they always map back to the text they were computed from.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from priceloom.operators.joins import join_skewed
from priceloom.workspace import ScratchScope

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def restore_write_order(docs: DataFrame) -> DataFrame:
    """Sort the rows of a Parquet directory into the order a single Spark job wrote them in.

    Spark reads files in order of size but numbers them sequentially on write. Any other table is
    returned unchanged.
    """
    spark = docs.sparkSession
    files = docs.inputFiles()
    parent_dirs = {file.rpartition("/")[0] for file in files}
    if (
        len(parent_dirs) != 1
        or spark.read.parquet(unquote(files[0])).columns != docs.columns
    ):
        return docs
    metadata = docs.metadataColumn("_metadata")
    return docs.orderBy(
        length(metadata.file_name), metadata.file_name, metadata.row_index
    )


def document_key() -> Column:
    """Build the composite ``key`` column. It is never null, and null ids compare as equal."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and sanitized ``text`` of every row."""
    return docs.select(document_key(), sanitized_text())


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``excluded_keys``, unchanged."""
    remaining = join_skewed(
        pack_keyed_rows(docs), excluded_keys.select("key"), ["key"], "left_anti"
    )
    return remaining.select("row.*")


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope for an operator that materializes its intermediate steps.

    A step's shuffle files are deleted as soon as its table is written, since recovery starts from
    that table. Peak disk usage is therefore that of the largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchScope(spark) as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
