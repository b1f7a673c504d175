"""Batch text encoding with a Hugging Face ``tokenizers`` definition file."""

import hashlib
import json
import os
import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from priceloom.llm.words import lengths_to_offsets, build_list_array

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 2**22

_MEMORY_BYTES = 2**26
_PIECES_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def _build_byte_mask(*ranges: tuple[int, int]) -> np.ndarray:
    mask = np.zeros(256, bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


_LETTER_MASK = _build_byte_mask((0x41, 0x5A), (0x61, 0x7A))
_NON_LETTER_MASK = _build_byte_mask((0x0A, 0x0A), (0x21, 0x7E)) & ~_LETTER_MASK
# UTF-8 leading bytes, excluding any that can start a Unicode whitespace character.
_VISIBLE_MASK = _build_byte_mask((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


class Encoder:
    """Batch encoder that exactly matches untruncated ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read on construction, by default from ``TOKENIZER_DIR``, so executors do
    not need access to it. With ``literal_specials``, special token strings in the input are encoded
    as ordinary text.

    Byte-level BPE never merges across word boundaries. For these tokenizers, texts are split into
    pieces at known boundaries, and each distinct piece is encoded once and reused for as long as it
    stays in a size-limited cache.
    """

    def __init__(self, path: str | None = None, literal_specials: bool = False) -> None:
        tokenizer_path = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = tokenizer_path.read_text(encoding="utf-8")
        self._literal_specials = literal_specials
        digest = hashlib.sha256(
            f"{literal_specials}{self._definition}".encode()
        ).hexdigest()
        self.version = f"{tokenizer_path.stem}@{digest[:12]}"

        config = json.loads(self._definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._by_pieces = _is_plain_byte_level(config)
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_limit, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so that each worker reuses its cache across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_pieces:
            return self._ask_library(texts.to_pylist())
        pieces, piece_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return build_list_array(
            np.diff(token_offsets[piece_offsets]), token_ids.flatten()
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries and return the pieces and each text's offset into them."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        content = _concat_texts(texts, [len(texts)])[0].as_buffer()
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _LETTER_MASK[data[:-1]] & _NON_LETTER_MASK[data[1:]]
        is_boundary[:-2] |= (data[:-1] == 0x20) & _VISIBLE_MASK[data[1:]]
        for token in self._added:
            for index in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_boundary[text_offsets[index] : text_offsets[index + 1]] = False
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), content
        )
        return pieces, np.searchsorted(split_offsets, text_offsets)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pieces, encoding and caching any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        is_word_start = pc.match_substring_regex(
            pieces.take(cache_misses), r"^ [\pL\pN]"
        )
        is_word_start = is_word_start.to_numpy(zero_copy_only=False)
        words = cache_misses[is_word_start]
        non_words = cache_misses[~is_word_start]
        cache_indices[np.concatenate([words, non_words])] = len(
            self._pieces
        ) + np.arange(len(cache_misses))
        words = pieces.take(words)
        non_words = pieces.take(non_words)
        new_token_ids = [
            self._encode_words(words),
            self._ask_library(non_words.to_pylist()),
        ]
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        self._ids = pa.concat_arrays([self._ids, *new_token_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate and encode pieces that start at a word boundary, then split the ids by byte offset."""
        batch_sizes = np.bincount(np.arange(len(words)) // _PIECES_PER_CALL)
        token_ids = self._ask_library(
            _concat_texts(words, batch_sizes).to_pylist()
        ).flatten()
        token_byte_offsets = lengths_to_offsets(self._token_bytes[token_ids.to_numpy()])
        word_byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return build_list_array(
            np.diff(np.searchsorted(token_byte_offsets, word_byte_offsets)), token_ids
        )

    def _ask_library(self, texts: list[str]) -> pa.ListArray:
        if self._tokenizer is None:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = self._literal_specials
        encoded_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded_batches)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_tokenizer": None}


class _PickleByValue:
    """Wrapper that unpickles as ``value``, even on workers where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _concat_texts(texts: pa.Array, group_sizes: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        build_list_array(group_sizes, texts), pa.scalar("", texts.type)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
