from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm import voronoi
from priceloom.llm.jaccard_join import similar_pairs, similarity_groups
from priceloom.llm.metric_join import metric_similarity_join
from priceloom.llm.neighbourhoods import (
    BANDS_TYPE,
    compute_class_digests,
    assign_neighbourhoods,
)
from priceloom.llm.shingle_sets import compute_shingle_sets
from priceloom.llm.voronoi import LinkSearch, RegionConfig
from priceloom.llm.words import mix_hashes
from tests.llm.support import documents, sort_rows, prose, random_words, split_words
from tests.support import values

JACCARD_THRESHOLD = Fraction(9, 10)
TINY_REGIONS = RegionConfig(pivots=4, task_shingles=2048, leaf_seekers=2)


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(sets, threshold=JACCARD_THRESHOLD):
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    }


def connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def generate_set_families(seed, families=3, members=40, size=40):
    """Generate families of sets by slightly mutating earlier members, so distances vary widely."""
    rng, sets = Random(seed), []
    for _ in range(families):
        family = [set(rng.sample(range(10**6), size))]
        while len(family) < members:
            parent = rng.choice(family[-3:])
            removed = rng.sample(
                sorted(parent), min(rng.randint(0, 3), len(parent) - 1)
            )
            added = rng.sample(range(10**6), rng.randint(0, 3))
            family.append(parent.difference(removed).union(added))
        sets += family
    return sets


def make_tile(sets, is_query):
    columns = {
        "node": range(len(sets)),
        "shingles": list(map(sorted, sets)),
        "seeks": is_query,
    }
    return pa.table(columns)


def make_single_region_df(spark, sets):
    members = make_tile(sets, [True] * len(sets)).drop_columns("seeks")
    return spark.createDataFrame(
        members.append_column("region", pa.repeat("all", len(sets)))
    )


def normalize_pairs(pairs):
    return {tuple(sorted(pair)) for pair in pairs}


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(),
    st.sampled_from(["1", "19/20", "9/10", "4/5", "1/2"]),
    st.floats(0.2, 1),
)
def test_join_tile_finds_all_query_edges_across_region_boundaries(
    seed, threshold, query_fraction
):
    sets, threshold, rng = (
        generate_set_families(seed),
        Fraction(threshold),
        Random(seed),
    )
    is_query = [rng.random() < query_fraction for _ in sets]
    actual = LinkSearch(threshold, True, TINY_REGIONS).join_tile(
        make_tile(sets, is_query)
    )
    expected = {
        (a, b)
        for a, b in brute_force_similar_pairs(sets, threshold)
        if is_query[a] or is_query[b]
    }
    assert (
        normalize_pairs(zip(actual["node"].to_pylist(), actual["other"].to_pylist()))
        == expected
    )


def test_pivots_prune_most_comparisons(monkeypatch):
    sets = generate_set_families(1, families=8, members=100)
    comparison_counts = []
    overlaps = voronoi.overlaps

    def counting_overlaps(hashes, sizes, selected):
        comparison_counts.append(len(sizes) * len(selected))
        return overlaps(hashes, sizes, selected)

    monkeypatch.setattr(voronoi, "overlaps", counting_overlaps)
    LinkSearch(JACCARD_THRESHOLD, every_link=True).join_tile(
        make_tile(sets, [True] * len(sets))
    )
    assert sum(comparison_counts) < len(sets) ** 2 / 10


@pytest.mark.together
@pytest.mark.parametrize("every_link", [True, False])
def test_partitioned_join_matches_brute_force(spark, every_link):
    sets = generate_set_families(2, members=60)
    edges_df = metric_similarity_join(
        make_single_region_df(spark, sets),
        LinkSearch(JACCARD_THRESHOLD, every_link, TINY_REGIONS),
    )
    actual = normalize_pairs(values(edges_df.filter("node != other"), "node", "other"))
    expected = brute_force_similar_pairs(sets)
    assert actual == expected if every_link else actual <= expected
    assert connected_components(len(sets), actual) == connected_components(
        len(sets), expected
    )


@pytest.mark.together
def test_dense_cluster_links_to_one_pivot_without_pairwise_edges(spark):
    cluster = [{*range(100), 1000 + member} for member in range(3000)]
    search = LinkSearch(JACCARD_THRESHOLD, regions=RegionConfig(task_shingles=2**14))
    edges_df = metric_similarity_join(make_single_region_df(spark, cluster), search)
    assert values(edges_df, "node") == list(range(3000))
    assert len(set(values(edges_df, "other"))) == 1


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 600),
    st.sampled_from(["9/10", "4/5", "1/3"]),
    st.floats(0, 1),
    st.integers(),
)
def test_sets_at_threshold_share_guaranteed_number_of_digests(
    num_shared, threshold, skew, seed
):
    threshold = Fraction(threshold)
    num_differing = int(num_shared / threshold) - num_shared
    start = Random(seed).randrange(2**40)
    hashes = mix_hashes(
        np.arange(start, start + num_shared + num_differing, dtype=np.uint64)
    )
    num_left_only = int(skew * num_differing)
    sets = [hashes[: num_left_only + num_shared], hashes[num_left_only:]]
    digests = compute_class_digests(
        np.concatenate(sets), np.array(list(map(len, sets))), threshold
    )
    band = min(map(len, sets)).bit_length()
    [left], [right] = (
        [b for b in bands if b["band"] == band] for bands in digests.to_pylist()
    )
    num_matching = len(set(left["digests"]) & set(right["digests"]))
    assert num_matching >= max(left["agreeing"], right["agreeing"])
    assert min(left["agreeing"], right["agreeing"]) > 0


@pytest.mark.together
def test_shared_boilerplate_does_not_create_neighbours(spark):
    texts = [f"{prose(0, 140)} {prose(seed, 60)}" for seed in range(1, 2000)]
    texts.append(f"{texts[0]} indeed")
    bands = compute_class_digests(
        *compute_shingle_sets(pa.array(texts), 3), JACCARD_THRESHOLD
    )
    table = pa.table({"node": range(len(texts)), "bands": bands})
    nodes_df = spark.createDataFrame(table, f"node bigint, bands {BANDS_TYPE}")
    assert values(assign_neighbourhoods(nodes_df)) == [(0, "0"), (1999, "0")]


def make_edge_case_rows():
    words = random_words(1, 400)
    sliding_windows = [" ".join(words[i : i + 192]) for i in range(0, 200, 10)]
    texts = [
        *sliding_windows,
        *(
            " ".join(words[::-1][:length])
            for length in (11, 12, 13, 62, 68, 69, 130, 142, 160)
        ),
        *(
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            "two one",
            "Ä b c",
            "ä B\tC",
            "ä b c",
        ),
        prose(2, 30_000),
        prose(2, 28_000),
        *(f"{prose(3)} {n}" for n in range(40)),
    ]
    rows = list(enumerate(Random(0).sample(texts * 2, 2 * len(texts))))
    return rows + [rows[0], (None, sliding_windows[3]), (None, prose(4)), (5, prose(5))]


@pytest.mark.together
@pytest.mark.parametrize("regions", [RegionConfig(), TINY_REGIONS])
def test_similarity_groups_match_brute_force(spark, regions):
    ids, sets = zip(
        *((doc_id, shingles(text)) for doc_id, text in make_edge_case_rows())
    )

    def min_doc_id(indices):
        return min((ids[i] for i in indices if ids[i] is not None), default=None)

    expected = []
    for i, group in enumerate(
        connected_components(len(ids), brute_force_similar_pairs(sets))
    ):
        duplicates = [j for j in group if sets[j] == sets[i]]
        expected.append(
            (ids[i], len(sets[i]), min_doc_id(group), min_doc_id(duplicates))
        )
    groups_df = similarity_groups(
        documents(spark, make_edge_case_rows()), regions=regions
    )
    assert values(groups_df) == sort_rows(expected)


@pytest.mark.together
def test_similar_pairs_returns_each_pair_of_distinct_sets_once(spark):
    min_id_by_set = {}
    for doc_id, text in sort_rows(
        row for row in make_edge_case_rows() if row[0] is not None
    ):
        min_id_by_set.setdefault(frozenset(shingles(text)), doc_id)
    sets = list(min_id_by_set)
    ids = list(min_id_by_set.values())
    expected = [
        (ids[a], ids[b], len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets)
    ]
    assert 0.9 in [similarity for *_, similarity in expected]
    assert values(similar_pairs(documents(spark, make_edge_case_rows()))) == sorted(
        expected
    )


@pytest.mark.together
@pytest.mark.parametrize("join", [similarity_groups, similar_pairs])
def test_empty_input_returns_empty_result(spark, join):
    assert join(documents(spark, [])).isEmpty()
