from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from priceloom.llm.lsh_forest import LshForest, find_candidate_pairs
from priceloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from priceloom.llm.set_links import find_cross_group_edges
from tests.llm.support import documents, prose, random_words, split_words
from tests.support import shuffle_sizes, values


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        if len(endpoint_labels := {labels[src], labels[dst]}) == 2:
            labels = [
                min(endpoint_labels) if label in endpoint_labels else label
                for label in labels
            ]
    return labels


def brute_force_similar_pairs(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def apply_random_edits(words, rng, num_edits):
    edited = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        edited[i] = rng.choice(["x", "y"])
    return edited


@pytest.mark.together
def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(6)
    borderline = [
        apply_random_edits(random_words(1, 130), rng, rng.randint(1, 3))
        for _ in range(350)
    ]
    sliding_windows = [random_words(2, 600)[i : i + 100] for i in range(0, 400, 5)]
    templated = [
        random_words(3, 70) + random_words(100 + n, 4 + n % 9) for n in range(60)
    ]
    pairs = [
        apply_random_edits(random_words(200 + n // 2, 90), rng, n % 3)
        for n in range(80)
    ]
    threshold_cases = [
        random_words(4, 24),
        random_words(4, 21),
        random_words(5, 24),
        random_words(5, 20),
    ]
    long_docs = [
        random_words(6, 20_000),
        apply_random_edits(random_words(6, 20_000), rng, 100),
    ]
    texts = [
        " ".join(words)
        for words in [
            *borderline,
            *sliding_windows,
            *templated,
            *pairs,
            *threshold_cases,
            *long_docs,
        ]
    ]
    texts += [None, None, "", " \n", "One two", "one\t TWO ", "one two x"]
    texts += ["É", "é", "a\xa0b", "a b"]
    texts += [texts[0].upper()] * 30 + ["la " * 5, "la " * 50]
    rng.shuffle(texts)

    sets = list(map(shingles, texts))
    groups = label_connected_components(len(sets), brute_force_similar_pairs(sets, 85))
    expected = [(n, len(sets[n]), group, group == n) for n, group in enumerate(groups)]
    assert (
        values(near_duplicate_groups(documents(spark, enumerate(texts)), 0.85))
        == expected
    )


@pytest.mark.together
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected = [(2, prose(1)), (2, prose(2)), (None, prose(3), None, None)]
    expected += [(7, None), (8, None), (9, "")]
    duplicates = [
        (2, prose(1)),
        (3, prose(1) + " more"),
        (None, prose(2)),
        expected[2],
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert values(deduplicated_df) == values(documents(spark, expected))


@pytest.mark.together
def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.together
def test_exact_search_preserves_connectivity_across_tiles(spark):
    rng = Random(7)
    sets = [set(rng.sample(range(40), rng.randint(31, 36))) for _ in range(120)]
    rows = [
        (n, 0 if n < 40 else n, sorted(shingle_set))
        for n, shingle_set in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(
        rows, "node BIGINT, group BIGINT, shingles ARRAY<BIGINT>"
    )
    new_edges = values(
        find_cross_group_edges(sets_df, Fraction(85, 100), tile_shingles=4000)
    )
    known_edges = [(0, n) for n in range(40)]
    expected = label_connected_components(
        120, known_edges + brute_force_similar_pairs(sets, 85)
    )
    assert (
        label_connected_components(120, known_edges + new_edges) == expected
        and 1 < len(set(expected)) < 70
    )


def test_large_groups_just_below_threshold_are_not_compared(spark):
    """Comparing these groups would replicate each set to hundreds of tiles."""
    sets_df = spark.range(4000).selectExpr(
        "id AS node",
        "id % 2 AS group",
        "sequence(id % 2 * 2, id % 2 * 2 + 19) AS shingles",
    )
    with shuffle_sizes(spark) as sizes:
        assert (
            find_cross_group_edges(
                sets_df, Fraction(85, 100), tile_shingles=2000
            ).count()
            == 0
        )
    assert max(sizes) <= 4000 * 20


@pytest.mark.together
def test_leaf_depth_increases_with_label_density(spark):
    paths = [0x01000000000000, 0x02010000000000, 0x02020100000000, 0x02020200000000]
    labels = [
        (node, [1], [path]) for node, path in enumerate([*paths, 0x02020200000001])
    ]
    labels += [(5, [2], [0]), (6, [2], [2**50]), (7, [3], [0])]
    leaves_df = LshForest(leaf_size=2).grow(
        spark.createDataFrame(labels, ["node", "roots", "paths"])
    )
    expected = [
        (node, depth, depth > 0) for node, depth in enumerate([1, 2, 3, 3, 3, 0, 0])
    ]
    assert values(leaves_df, "node", "depth", "crowded") == expected


@pytest.mark.together
@pytest.mark.parametrize("path", ["0L", "shiftrightunsigned(xxhash64(id, tree), 8)"])
def test_large_bucket_yields_few_candidate_pairs_per_node(spark, path):
    labelled_df = spark.range(20_000).select(
        col("id").alias("node"),
        expr("sequence(1L, 5L)").alias("roots"),
        expr(f"transform(sequence(1, 5), tree -> {path})").alias("paths"),
    )
    assert (
        19_999
        <= find_candidate_pairs(LshForest().grow(labelled_df)).count()
        <= 3 * 20_000
    )
