import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm import periodic_runs
from priceloom.llm.periodic_runs import collapse_runs, find_runs
from priceloom.llm.words import TokenizedTexts
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    brute_force_runs,
    documents,
    sort_rows,
    remove_repeated_runs,
    random_words,
    split_words,
)
from tests.support import get_physical_plan

PERIODIC_SEGMENTS = st.tuples(
    st.text("abc", min_size=1, max_size=20), st.integers(1, 60)
)
# Each segment repeats a random unit up to a random length; the joined segments are then repeated.
PERIODIC_TEXTS = st.builds(
    lambda segments, repeats: " ".join(
        "".join((unit * n)[:n] for unit, n in segments) * repeats
    ),
    st.lists(PERIODIC_SEGMENTS, max_size=4),
    st.integers(1, 3),
)


def fibonacci_words(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(PERIODIC_TEXTS, max_size=3), st.sampled_from([2, 3, 7, 12]))
def test_runs_match_brute_force(texts, min_words):
    expected = [brute_force_runs(split_words(text), min_words) for text in texts]
    assert find_runs(pa.array(texts, pa.string()), min_words) == expected


def test_finds_tandem_repeat_at_any_period_and_offset():
    cases = [(offset, period) for period in range(6, 140) for offset in range(0, 70, 3)]
    texts = [
        " ".join(map(str, [*range(-offset, 0), *range(period), *range(period)]))
        for offset, period in cases
    ]
    assert find_runs(pa.array(texts)) == [
        [(start, 2 * period, period)] for start, period in cases
    ]


def test_window_hash_collisions_do_not_affect_runs(monkeypatch):
    texts = [fibonacci_words(300), " ".join(random_words(1, 40) * 2)]
    monkeypatch.setattr(
        TokenizedTexts, "window_hashes", lambda _, width, hashes: np.zeros_like(hashes)
    )
    assert find_runs(pa.array(texts)) == [
        brute_force_runs(text.split()) for text in texts
    ]


def test_single_word_run_is_extended_once_from_few_seeds(monkeypatch):
    length = 200_000
    extension_calls = []
    seed_counts = []
    original_agreement = periodic_runs._agreement
    original_seeds = periodic_runs._seeds

    def counting_agreement(*args):
        extension_calls.append(1)
        return original_agreement(*args)

    def counting_seeds(*args):
        for positions, lags in original_seeds(*args):
            seed_counts.append(len(positions))
            yield positions, lags

    monkeypatch.setattr(periodic_runs, "_agreement", counting_agreement)
    monkeypatch.setattr(periodic_runs, "_seeds", counting_seeds)
    assert find_runs(pa.array(["la " * length])) == [[(0, length, 1)]]
    assert len(extension_calls) == 2
    assert (
        sum(seed_counts) < 2 * length * math.log2(length)
        and max(seed_counts) < 2 * length
    )


def test_collapse_runs_handles_edge_cases_and_preserves_other_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "la " * 11),
        (4, "la " * 12),
        (None, "La la " * 6),
        (5, fibonacci_words(1000)),
        (6, " ".join(random_words(2, 3000) * 3)),
        *[(7, "é 🙂 🙂 " * 7)] * 2,
    ]
    collapsed_rows = collapse_runs(documents(spark, rows)).collect()
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(split_words(text))
        expected.append((doc_id, runs, remove_repeated_runs(split_words(text), runs)))
    actual = [
        (row.doc_id, list(map(tuple, row.runs)), split_words(row.text))
        for row in collapsed_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(
        row[name] == name for row in collapsed_rows for name in CONFLICTING_COLUMNS
    )


def test_collapse_runs_preserves_whitespace_and_avoids_shuffle(spark):
    docs = spark.createDataFrame(
        [(" Buy\n" + "it  now " * 7 + "\tplease. ", 0)], ["text", "runs"]
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.first() == (" Buy\nit  now \tplease. ", [(1, 14, 2)])
    assert "Exchange" not in get_physical_plan(collapsed_df)


def test_accepts_empty_input_and_rejects_min_words_below_two(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, []), min_words=1)
