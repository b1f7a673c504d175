"""Fixed-length document feature vectors for the quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceloom.llm.words import TokenizedTexts

WORD_BUCKETS = 512

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PUNCTUATION.encode(),
    b"!?",
    bytes(sorted(set(string.punctuation.encode()) - set(f"{_PUNCTUATION}!?".encode()))),
    b"\n",
    bytes(range(0xC0, 0x100)),
)
NUM_STATISTICS = len(_BYTE_CLASSES) + 8


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: ``NUM_STATISTICS`` surface statistics, then hashed word frequencies.

    Ratios are square-root transformed to stabilize their variance.
    """
    texts = texts.fill_null("")
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = pc.binary_length(words.values).to_numpy()
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / n_words

    def adjacent_repeat_ratio(values: np.ndarray) -> np.ndarray:
        return mean_per_text((values == np.roll(values, 1)) & (words.places > 0))

    def sort_within_texts(values: np.ndarray) -> np.ndarray:
        for start, end in pairwise(words.bounds.tolist()):
            values[start:end].sort()
        return values

    contents = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in contents
        ]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    ratios = [
        *(
            histograms[:, list(byte_class)].sum(axis=1) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        mean_per_text(lengths <= 3),
        mean_per_text(lengths > 20),
        adjacent_repeat_ratio(hashes),
        adjacent_repeat_ratio(sort_within_texts(hashes.copy())),
        adjacent_repeat_ratio(sort_within_texts(words.window_hashes(3, hashes))),
        [_duplicate_line_ratio(content) for content in contents],
    ]
    buckets = words.owners * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64)
    counts = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    log_sizes = np.log1p([words.counts, mean_per_text(lengths)])
    columns = [log_sizes.T, np.sqrt(ratios).T, np.sqrt(counts / n_words[:, None])]
    return np.ascontiguousarray(np.hstack(columns), np.float32)


def _duplicate_line_ratio(content: bytes) -> float:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0
