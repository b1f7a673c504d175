import io
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from priceloom.llm import tokenizer
from priceloom.llm.token_file import (
    DOCUMENT_DTYPE,
    CorruptFileError,
    TokenFileReader,
    TokenFileWriter,
)
from priceloom.llm.token_shards import (
    sort_by_doc_id,
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import documents, prose
from tests.support import settings as session_settings
from tests.support import values

_WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
_TEXT_FRAGMENTS = [
    *_WHITESPACE_CHARS,
    *" '.1aZéя茶🙂\0\N{COMBINING ACUTE ACCENT}",
    "'s",
    "ll",
    "<|endoftext|>",
]
_TEXTS = (
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join)
    | st.text()
    | st.none()
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(_TEXTS, max_size=8))
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 100)
    for seed in range(3):
        assert encoder.encode(pa.array([prose(seed)])).to_pylist() == [
            library_ids(prose(seed))
        ]


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer_dir):
    literal_encoder = tokenizer.Encoder(literal_specials=True)
    [ids] = literal_encoder.encode(pa.array(["a<|endoftext|>"])).to_pylist()
    assert len(ids) > 2 and 50256 not in ids


@pytest.fixture
def file():
    """Return the bytes of a token file with ten 25-token documents in 40-token frames."""
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4, frame_tokens=40)
    writer.add(
        np.array([(n, True, 25) for n in range(10)], DOCUMENT_DTYPE),
        np.arange(250) * 1000,
    )
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_decoder_reads_token_ids(file):
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(file), read_across_frames=True
    )
    assert reader.read() == (np.arange(250, dtype="<u4") * 1000).tobytes()
    assert struct.unpack("<IBI", file[-9:]) == (8, 0x80, 0x8F92EAB1)


@pytest.mark.parametrize("place", [20, -9 - 8 * 12 + 8], ids=["frame", "checksum"])
def test_corruption_is_detected_and_other_frames_remain_readable(file, place):
    # Flip one bit to simulate corruption.
    file[place] ^= 1
    reader = TokenFileReader(io.BytesIO(file))
    assert reader.ids(3).tolist() == list(range(75_000, 100_000, 1000))
    with pytest.raises(CorruptFileError):
        reader.ids(1)


@pytest.mark.parametrize("part", [slice(0), slice(-1), slice(1, None)])
def test_rejects_truncated_file(file, part):
    with pytest.raises(CorruptFileError):
        TokenFileReader(io.BytesIO(file[part]))


def test_corpus_round_trip_preserves_order(spark, encoder, library_ids, tmp_path):
    rows = [(n, prose(n, n % 50)) for n in range(-20, 200)]
    rows += [
        (200, prose(1, 30_000)),
        (201, None),
        (202, "twice"),
        (202, "twice"),
        (None, "é"),
    ]
    shard_dir = str(tmp_path / "with space")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            sort_by_doc_id(documents(spark, rows)), shard_dir, encoder, 70_000, 500
        )

    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 70_000], "<u4")
        expected.append((start, doc_id, len(ids), ids.tobytes()))
        start += len(ids)
    columns = ("start", "doc_id", "n_tokens", "ids")
    encodings = values(read_manifest(spark, shard_dir), "tokenizer", "end_id")
    assert len(encodings) > 1 and set(encodings) == {(encoder.version, 70_000)}
    assert values(read_token_shards(spark, shard_dir), *columns) == expected
    filtered_df = read_token_shards(spark, shard_dir, doc_ids=[0, 202, 999])
    assert values(filtered_df, *columns) == [
        row for row in expected if row[1] in (0, 202)
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), shard_dir, encoder, 2)


@pytest.mark.parametrize("file_tokens", [1, 1_000])
def test_shard_size_does_not_affect_token_ids_or_offsets(
    spark, encoder, library_ids, output_dir, file_tokens
):
    rows = [(n, prose(n, 3_000 if n == 5 else 20 * n)) for n in range(12)]
    docs = (
        documents(spark, rows)
        .repartitionByRange(2, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_token_shards(docs, output_dir, encoder, 2, 100, file_tokens)

    ids = [np.array([*library_ids(text), 2], "<u4") for _, text in rows]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    actual = values(read_token_shards(spark, output_dir), "start", "ids", "file")
    assert [row[:2] for row in actual] == [
        (start, tokens.tobytes()) for start, tokens in zip(starts, ids)
    ]
    files = [file for *_, file in actual]
    assert len(set(files)) > 2 and files == sorted(files)
    assert all(
        start - starts[files.index(file)] < file_tokens for start, _, file in actual
    )


def test_empty_texts_count_toward_shard_size(spark, encoder, output_dir):
    docs = spark.range(25, numPartitions=1).selectExpr("id AS doc_id", "'' AS text")
    write_token_shards(docs, output_dir, encoder, 2, file_tokens=640)
    assert values(read_manifest(spark, output_dir), "part", "n_docs") == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_doc_id_filter_prunes_shards_between_requested_ids(spark, encoder, output_dir):
    docs = spark.range(30, numPartitions=3).selectExpr("id AS doc_id", "'a' AS text")
    write_token_shards(docs, output_dir, encoder, 2)
    # Corrupt the middle shard so that any attempt to read it fails.
    sorted(Path(output_dir).glob("*.zst"))[1].write_bytes(b"damaged")
    assert values(
        read_token_shards(spark, output_dir, doc_ids=[20, 9, 9]), "doc_id"
    ) == [9, 20]
    assert read_token_shards(spark, output_dir, doc_ids=[]).isEmpty()


def test_task_retry_does_not_drop_or_duplicate_documents(
    spark, tokenizer_dir, output_dir
):
    class FailOnceEncoder(tokenizer.Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "last" in texts.to_pylist():
                raise RuntimeError("the executor is lost")
            return super().encode(texts)

    # The long text forces a chunk boundary, so the first attempt fails after writing some files.
    long_text_expr = f"repeat('a ', {tokenizer.CHUNK_BYTES})"
    text_expr = f"CASE id WHEN 24 THEN {long_text_expr} WHEN 29 THEN 'last' ELSE 'a' END AS text"
    docs = spark.range(30, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    write_token_shards(docs, output_dir, FailOnceEncoder(), 2, file_tokens=640)
    assert (
        len(list(Path(output_dir).glob("*.zst")))
        > read_manifest(spark, output_dir).count()
    )
    assert values(read_token_shards(spark, output_dir), "doc_id") == list(range(30))


def test_replaces_invalid_utf8_bytes(spark, encoder, library_ids, output_dir):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "CAST(X'61FF' AS STRING) AS text")
    write_token_shards(docs, output_dir, encoder, 2)
    [ids] = values(read_token_shards(spark, output_dir), "ids")
    assert np.frombuffer(ids, "<u4").tolist() == [
        *library_ids("a\N{REPLACEMENT CHARACTER}"),
        2,
    ]


def test_empty_corpus_round_trip(spark, encoder, output_dir):
    write_token_shards(sort_by_doc_id(documents(spark, [])), output_dir, encoder, 2)
    assert read_token_shards(spark, output_dir).isEmpty()
