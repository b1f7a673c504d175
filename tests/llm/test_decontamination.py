import math
import re
from random import Random

import pytest

from priceloom.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import documents, sort_rows, prose
from tests.support import settings, shuffle_sizes, values

BENCHMARK_ITEMS = [
    (n, prose(-n - 1000, size))
    for n, size in enumerate([3, 5, 8, 14, 24, 60, 130, 700])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[4],
    (None, BENCHMARK_ITEMS[5][1]),
    (20, None),
    (21, " ... "),
]


def shingles(text, widths=(5,)):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    spans = (
        (start, width)
        for width in widths
        for start in range(max(len(words) - width, 0) + 1)
    )
    return {tuple(words[start : start + width]) for start, width in spans if words}


@pytest.fixture(scope="module")
def rows():
    """Documents of varying length with full, truncated, edited and reformatted benchmark items."""
    rng = Random(4)
    texts = [
        None,
        "",
        BENCHMARK_ITEMS[0][1],
        f"{prose(1, 30_000)} {BENCHMARK_ITEMS[3][1]}",
    ]
    for seed in range(300):
        words = rng.choice(BENCHMARK_ITEMS[:8])[1].split()
        words = words[: math.ceil(len(words) * rng.choice([0.3, 0.55, 0.6, 0.7, 1]))]
        edit_rate = rng.choice([0, 0, 0.05, 0.15])
        edited_words = (
            "edit" if rng.random() < edit_rate else word.upper() for word in words
        )
        passage = rng.choice([" ", ",\n"]).join(edited_words)
        texts.append(
            f"{prose(seed, rng.choice([0, 40, 900]))} {passage} {prose(seed + 500, 9)}"
        )
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, prose(7)),
        (None, texts[3], None, None),
    ]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id BIGINT, text STRING")


def brute_force_contamination(rows, threshold):
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in set(BENCHMARK_ITEMS)
    ]
    doc_shingles = [
        (doc_id, shingles(text, range(1, 6)))
        for doc_id, text in {row[:2] for row in rows}
    ]
    return sort_rows(
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if item and len(item & doc) / len(item) >= threshold
    )


@pytest.mark.together
@pytest.mark.parametrize(
    "search",
    [
        ContainmentSearch(),
        ContainmentSearch(threshold=0.8, broadcast_hashes=0),
        ContainmentSearch(broadcast_hashes=0, filter_words=1),
    ],
    ids=["broadcast", "filtered", "filter_full"],
)
def test_find_leaks_matches_brute_force(spark, rows, items, search):
    expected = brute_force_contamination(rows, search.threshold)
    assert min(leak[-1] for leak in expected) < search.threshold + 0.02
    assert values(find_leaks(documents(spark, rows), items, search)) == expected


def test_clean_text_is_not_shuffled_when_index_is_too_large_to_broadcast(spark, items):
    clean_rows = [(n, " ".join(f"w{n}x{i}" for i in range(2000))) for n in range(100)]
    docs_df = documents(spark, [*clean_rows, (100, BENCHMARK_ITEMS[6][1])])
    search = ContainmentSearch(broadcast_hashes=0, filter_words=64)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffle_sizes(spark) as sizes:
            assert values(find_leaks(docs_df, items, search), "doc_id", "item_id") == [
                (100, 6)
            ]
    assert 0 < max(sizes) < 0.02 * 100 * 2000


@pytest.mark.together
def test_finds_short_and_cjk_items_in_long_documents(spark):
    # The questions are synthetic test data.
    questions = ["Zebra?", "red kite", "why, oh why", "Who wrote Moby Dick?"]
    questions += ["月球离地球有多远？", "ねこ"]
    items_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id BIGINT, text STRING"
    )
    contaminated_texts = [
        f"{prose(1, 2000)} 请问{text.upper()}谢谢 {prose(2)}" for text in questions
    ]
    near_misses = [
        "zebras red big kite",
        "who wrote about moby dick",
        "地球离月球很远 こね",
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(contaminated_texts + near_misses)), items_df
    )
    assert values(leaks_df, "doc_id", "item_id", "containment") == [
        (n, n, 1) for n in range(6)
    ]


def test_common_prefix_does_not_cause_join_explosion(spark):
    # The question prefix is synthetic test data.
    prefix = "which one of the following statements is true about"
    count = 3000
    item_rows = [(n, f"{prefix} q{n} {prose(n, 5 + n % 20)}") for n in range(count)]
    items_df = spark.createDataFrame(item_rows, "item_id BIGINT, text STRING")
    doc_rows = [(n, f"{prefix} {prose(count + n, 20)}") for n in range(count)]
    doc_rows += [(-1, item_rows[1][1]), (-2, f"{prefix} q0"), (-3, f"{prefix} q19")]
    with shuffle_sizes(spark) as sizes:
        leaks = values(
            find_leaks(documents(spark, doc_rows), items_df), "doc_id", "item_id"
        )
    assert leaks == [(-2, 0), (-1, 1)]
    assert max(sizes) < 30 * count


@pytest.mark.together
def test_keeps_clean_document_sharing_id_with_contaminated_document(spark, items):
    clean_rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2), None, None),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(
        spark, [*clean_rows, (1, BENCHMARK_ITEMS[4][1]), (None, BENCHMARK_ITEMS[5][1])]
    )
    assert values(drop_contaminated(docs_df, items)) == values(
        documents(spark, clean_rows)
    )


@pytest.mark.together
def test_handles_empty_tables(spark, items):
    assert find_leaks(documents(spark, []), items).isEmpty()
    assert drop_contaminated(documents(spark, [(1, "a")]), items.limit(0)).count() == 1


def test_signature_length_is_bounded_for_large_items():
    tunings = [ContainmentSearch().tuning(partition) for partition in (0, 3, 10, 30)]
    assert tunings == [(1, 1), (9, 2), (36, 2), (36, 2)]
