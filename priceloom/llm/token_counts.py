"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Counts are additive, so a corpus change never requires a full recount. An insert adds a document's
counts, a delete subtracts them, and an update does both. Each batch of deltas is aggregated and
merged into the stored totals, so the cost scales with the batch rather than the corpus.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from priceloom.llm.corpus import sanitized_text
from priceloom.llm.tokenizer import CHUNK_BYTES, Encoder
from priceloom.llm.words import iter_text_chunks
from priceloom.workspace import HadoopFileSystem

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_COUNTS_SCHEMA = f"doc_id bigint, {_GROUP_SCHEMA}, n_tokens bigint, n_bytes bigint"
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_docs bigint, n_tokens bigint, n_bytes bigint"


def count_tokens(docs: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Return ``doc_id``, ``GROUP_COLUMNS``, ``n_tokens`` and ``n_bytes`` per row and encoder.

    Null or empty text counts as 0. Duplicate rows are each counted, nulls in the other columns
    are passed through, extra columns are ignored, and empty input gives empty output.
    Texts are never truncated.
    """
    broadcast_encoders = [encoder.broadcast(docs.sparkSession) for encoder in encoders]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            texts = chunk["text"]
            for encoder in (broadcast.value for broadcast in broadcast_encoders):
                yield pa.record_batch(
                    {
                        **{name: chunk[name] for name in ("doc_id", "source", "lang")},
                        "tokenizer": pa.repeat(encoder.version, len(chunk)),
                        "n_tokens": encoder.encode(texts)
                        .value_lengths()
                        .cast(pa.int64()),
                        "n_bytes": pc.binary_length(texts)
                        .fill_null(0)
                        .cast(pa.int64()),
                    }
                )

    metadata_columns = (col(name).cast("string") for name in ("source", "lang"))
    texts = docs.select(
        col("doc_id").cast("bigint"), *metadata_columns, sanitized_text()
    )
    return texts.mapInArrow(count_batches, _COUNTS_SCHEMA)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add the given document counts to the totals."""
    return _to_signed_deltas(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract the given document counts from the totals."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones; a document may also change groups."""
    return deletes(before).unionByName(build_insert_deltas(after))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = (
        (sign * zeroifnull(name)).alias(name) for name in ("n_tokens", "n_bytes")
    )
    return counts.select(*GROUP_COLUMNS, lit(sign).alias("n_docs"), *signed_measures)


class _Commit(NamedTuple):
    """A batch and the path of its ``totals`` snapshot. Commit 0 is the empty initial state."""

    number: int = 0
    batch_id: str | None = None
    totals: str | None = None


@dataclass(frozen=True)
class TokenTotals:
    """A single-writer, directory-backed store of totals that applies each batch exactly once.

    A batch writes a new snapshot alongside the old one and takes effect when a small numbered commit
    file is published. A crash before then changes nothing. A replayed batch is detected from the
    latest commit, or from the marker written for it before the next commit. Neither the size of a
    commit nor the cost of the idempotency check therefore grows with the history.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return one row per ``GROUP_COLUMNS`` key that has documents; null is a valid key value."""
        return self._totals(self._latest_commit())

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas unless its ID is already committed; return whether it was applied.

        The whole batch is rejected if it subtracts more than a group contains.
        """
        fs = HadoopFileSystem(self.spark)
        latest = self._latest_commit()
        if batch_id == latest.batch_id or fs.exists(self._marker(batch_id)):
            return False
        commit = _Commit(latest.number + 1, batch_id, f"totals/{uuid.uuid4().hex}")
        (
            deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
            .unionByName(self._totals(latest))
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
            .filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))
            .write.parquet(f"{self.folder}/{commit.totals}")
        )
        is_invalid = (col("n_docs") == 0) | (least(*MEASURE_COLUMNS) < 0)
        if invalid_row := self._totals(commit).filter(is_invalid).first():
            raise ValueError(
                f"batch {batch_id!r} deletes what was never inserted: {invalid_row}"
            )
        if latest.number:
            fs.write_text(self._marker(latest.batch_id), "")
        fs.publish_text(self._commit_file(commit.number), json.dumps(commit._asdict()))
        return True

    def writer(self, name: str, deltas: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that commits each micro-batch of deltas exactly once.

        Its checkpoint is stored under ``name`` alongside the totals, so the two stay in sync.
        """

        def commit_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.commit(f"streams/{name}/{batch_number}", batch_df)

        checkpoint_path = f"{self.folder}/streams/{name}"
        return deltas.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).foreachBatch(commit_batch)

    def _marker(self, batch_id: str) -> str:
        return f"{self.folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _commit_file(self, number: int) -> str:
        return f"{self.folder}/commits/{number:012d}.json"

    def _latest_commit(self) -> _Commit:
        """Find the latest commit by exponential search; numbers have no gaps, so no listing is needed."""
        fs = HadoopFileSystem(self.spark)

        def is_missing(number: int) -> bool:
            return not fs.exists(self._commit_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_number := bisect_left(range(1, upper_bound), True, key=is_missing):
            return _Commit(**json.loads(fs.read_text(self._commit_file(latest_number))))
        return _Commit()

    def _totals(self, commit: _Commit) -> DataFrame:
        paths = [f"{self.folder}/{commit.totals}"] if commit.totals else []
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)
