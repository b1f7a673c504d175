"""Distributed reads and writes of a tokenized corpus, stored as a folder of seekable token files.

Each task attempt writes to unique file names. The manifest is written last and lists only the files
of attempts that Spark accepted, so a lost executor can only leave orphaned files that are never
read. The folder can be on any file system accessible to both Spark and PyArrow.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from priceloom.functions.numbers import integer_divide
from priceloom.llm.corpus import sanitized_text
from priceloom.llm.token_file import DOCUMENT_DTYPE, TokenFileReader, TokenFileWriter
from priceloom.llm.tokenizer import CHUNK_BYTES, Encoder
from priceloom.llm.words import lengths_to_offsets, find_run_starts, iter_text_chunks
from priceloom.operators.ordering import BLOCK_WIDTH, add_prefix_sum
from priceloom.workspace import HadoopFileSystem, materialize

_FILES_SCHEMA = (
    "shard bigint, part bigint, file string, "
    "n_docs bigint, n_tokens bigint, min_id bigint, max_id bigint"
)
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids binary, file string"
)
_TOKENS_PER_BATCH = 2**21

# Each document counts as at least this many tokens toward the file limit, which caps the index size.
_MIN_TOKENS_PER_DOC = 64


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` sorted by ascending id, nulls last, with ties broken by text hash."""
    return docs.select("doc_id", "text").orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    frame_tokens: int = 2**16,
    file_tokens: int = 2**27,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the rows in input order.

    Each partition rolls over to a new file about every ``file_tokens`` tokens, so writer and reader
    memory does not grow with partition size. A document is never split across files.
    A null or empty text is encoded as just ``end_id``, a null ``doc_id`` reads back as null, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces an empty
    manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    if min(frame_tokens, file_tokens) < 1:
        raise ValueError("frames and files must hold at least one token")
    spark = docs.sparkSession
    file_system = HadoopFileSystem(spark)
    if file_system.names(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    write_partition = partial(
        _write_shard,
        folder=file_system.qualified(folder),
        encoder=encoder.broadcast(spark),
        end_id=end_id,
        frame_tokens=frame_tokens,
        file_tokens=file_tokens,
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    shards = materialize(texts.mapInArrow(write_partition, _FILES_SCHEMA))
    n_tokens = col("n_tokens")
    block = integer_divide(col("shard"), BLOCK_WIDTH)
    manifest = add_prefix_sum(
        shards, "start", n_tokens, keys=[], order=["shard", "part"], block=block
    )
    tokenizer_columns = {
        "tokenizer": lit(encoder.version),
        "end_id": lit(end_id).cast("bigint"),
    }
    single_partition_manifest = manifest.withColumns(tokenizer_columns).repartition(1)
    single_partition_manifest.write.mode("append").parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file``, counts, ``doc_id`` range and token offset of each ``shard`` and ``part``.

    ``tokenizer`` and ``end_id`` record the encoding settings, so a trainer can check compatibility.
    """
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``, decompressing just the frames they span.

    Files whose id range contains none of ``doc_ids`` are skipped without being opened.
    Returns ``doc_id``, the corpus-wide token offset (``start``), ``n_tokens``, the token ``ids`` as
    little-endian unsigned 32-bit integers, and the ``file``. A corrupt frame fails the read.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    read_partition = partial(
        _read_shards,
        folder=HadoopFileSystem(spark).qualified(folder),
        wanted=requested_ids,
    )
    manifest = read_manifest(spark, folder)
    if requested_ids is not None and len(requested_ids):
        low = int(requested_ids.min())
        high = int(requested_ids.max())
        manifest = manifest.filter((col("max_id") >= low) & (col("min_id") <= high))
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_manifest.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    end_id: int,
    frame_tokens: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    chunks = (
        _encode_chunk(chunk, encoder.value, end_id)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES)
    )
    for part, part_chunks in groupby(
        _split_into_files(chunks, file_tokens), itemgetter(0)
    ):
        file_name = f"tokens-{shard:06d}-{part:04d}-{uuid.uuid4().hex}.zst"
        id_bytes = 2 if max(encoder.value.id_limit, end_id + 1) <= 2**16 else 4
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as stream:
            writer = TokenFileWriter(stream, id_bytes, frame_tokens)
            for _, documents, token_ids in part_chunks:
                writer.add(documents, token_ids)
            documents = writer.finish()
        doc_ids = documents["doc_id"][documents["has_id"]]
        manifest_entry = {
            "shard": shard,
            "part": part,
            "file": file_name,
            "n_docs": len(documents),
            "n_tokens": int(documents["n_tokens"].sum()),
            "min_id": int(doc_ids.min(initial=2**63 - 1)),
            "max_id": int(doc_ids.max(initial=-(2**63))),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _encode_chunk(
    chunk: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a chunk and return its ``DOCUMENT_DTYPE`` records and concatenated token ids."""
    encoded = encoder.encode(chunk["text"])
    lengths = encoded.value_lengths().to_numpy()
    documents = np.empty(len(chunk), DOCUMENT_DTYPE)
    documents["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = lengths + 1
    return documents, np.insert(
        encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
    )


def _split_into_files(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], file_tokens: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split encoded chunks at file boundaries and yield each slice with its ascending part number."""
    running_total = 0
    for documents, token_ids in chunks:
        token_offsets = lengths_to_offsets(documents["n_tokens"])
        padded_offsets = running_total + lengths_to_offsets(
            np.maximum(documents["n_tokens"], _MIN_TOKENS_PER_DOC)
        )
        parts = padded_offsets[:-1] // file_tokens
        running_total = padded_offsets[-1]
        for start, end in pairwise([*find_run_starts(parts), len(documents)]):
            yield int(parts[start]), documents[start:end], token_ids[
                token_offsets[start] : token_offsets[end]
            ]


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not _any_in_range(
            wanted, shard["min_id"], shard["max_id"]
        ):
            continue
        with file_system.open_input_file(f"{path}/{shard['file']}") as stream:
            reader = TokenFileReader(stream)
            for positions in _batch_selected_positions(reader.documents, wanted):
                documents = reader.documents[positions]
                token_ids = (
                    reader.ids(position).astype("<u4").tobytes()
                    for position in positions
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": shard["start"] + reader.starts[positions],
                        "n_tokens": documents["n_tokens"].astype(np.int64),
                        "ids": pa.array(token_ids, pa.binary()),
                        "file": pa.repeat(f"{folder}/{shard['file']}", len(positions)),
                    }
                )


def _any_in_range(sorted_ids: np.ndarray, low: int, high: int) -> bool:
    return np.searchsorted(sorted_ids, low) < np.searchsorted(
        sorted_ids, high, side="right"
    )


def _batch_selected_positions(
    documents: np.ndarray, wanted: np.ndarray | None
) -> list[np.ndarray]:
    """Return the positions of the requested documents in batches of about ``_TOKENS_PER_BATCH`` tokens."""
    positions = np.arange(len(documents))
    if wanted is not None:
        positions = positions[
            documents["has_id"] & np.isin(documents["doc_id"], wanted)
        ]
    batch_numbers = (
        lengths_to_offsets(documents["n_tokens"][positions])[:-1] // _TOKENS_PER_BATCH
    )
    return np.split(positions, find_run_starts(batch_numbers))[1:]
