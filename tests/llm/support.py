"""Helpers for building small test corpora. All text is generated from random syllables."""

import re
from itertools import product
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "kept",
    "group",
    "node",
    "rate",
    "copy",
    "_hash",
    "a.b",
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
_VOCABULARY = [
    "".join(parts) for length in (2, 3) for parts in product(_SYLLABLES, repeat=length)
]


def random_words(seed, count):
    return Random(seed).choices(_VOCABULARY, k=count)


def prose(seed, count=120):
    """Generate ``count`` words of text, with ten words per sentence and four sentences per line."""
    words = random_words(seed, count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_words=12):
    """Return (start, length, period) of every repeated run by comparing the words at each lag."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        boundaries = np.diff(
            word_ids[lag:] == word_ids[:-lag], prepend=False, append=False
        )
        spans = np.flatnonzero(boundaries).reshape(-1, 2)
        lengths = spans[:, 1] - spans[:, 0] + lag
        long_enough = lengths >= max(min_words, 2 * lag)
        for span in zip(spans[long_enough, 0].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )


def remove_repeated_runs(words, runs):
    """Return ``words`` with everything after the first period of each run removed."""
    dropped_indices = {
        i for start, length, lag in runs for i in range(start + lag, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def make_document_table(rows):
    """Build an Arrow table from (doc_id, text) or (doc_id, text, lang, source) tuples.

    ``CONFLICTING_COLUMNS`` are appended to test for column name collisions.
    """
    full_rows = [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return table


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def run_sql(sql, folder, *table_names):
    with duckdb.connect() as conn:
        for name in table_names:
            path = Path(folder, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order of ``tests.support.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
