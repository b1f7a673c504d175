from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from priceloom.llm.substrings import remove_repeated_passages
from priceloom.llm.suffix_trees import CompactTrie, partition_by_prefix
from tests.llm.support import documents, sort_rows, random_words, split_words
from tests.support import values


def brute_force_substring_dedup(rows, width):
    texts = [tuple(split_words(text)) for _, text in rows]
    windows = [
        [words[i : i + width] for i in range(len(words) - width + 1)] for words in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, texts, windows):
        removed = {
            i + k
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(width)
        }
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@pytest.fixture(scope="module")
def rows():
    """Build rows with variable-length excerpts of one passage, periodic runs and two-word vocabularies."""
    rng, passage = Random(8), random_words(1, 300)
    texts = []
    for seed in range(150):
        start = rng.randrange(260)
        excerpt = passage[start : start + rng.choice([12, 33, 34, 35, 36, 50])]
        texts.append(
            random_words(100 + seed, rng.randrange(30)) + excerpt + [f"end{seed}"]
        )
    for seed in range(40):
        texts.append(
            random_words(400 + seed, 30) + passage[:20] + random_words(seed % 25, 30)
        )
    texts += [["la"] * 35, ["do"] * 36, ["re", "mi"] * 200, random_words(2, 40) * 2]
    texts += [rng.choices("ab", [9, 1], k=400) for _ in range(5)]
    texts += [random_words(3000, 200_000) + passage[-40:]]
    joined_texts = [rng.choice([" ", "\n", " \t "]).join(words) for words in texts]
    null_id_text = " ".join(random_words(4000, 50))
    return [
        *enumerate([*joined_texts, None, "", " \n", joined_texts[0].upper()]),
        (None, null_id_text),
        (None, null_id_text),
    ]


@pytest.mark.together
@pytest.mark.parametrize(
    ("width", "subtree_leaves"), [(35, 20_000), (35, 1), (8, 6), (1, 50)]
)
def test_removed_words_match_brute_force(spark, rows, width, subtree_leaves):
    cleaned_rows = remove_repeated_passages(
        documents(spark, rows), width, subtree_leaves
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_rows
    )
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, width))


@pytest.mark.together
def test_removes_maximal_spans_and_preserves_whitespace(spark):
    docs = documents(
        spark, [(1, "  x\n\na b c d y\tz a b c"), (1, "b  c\nd"), (2, None)]
    )
    assert values(remove_repeated_passages(docs, min_words=3)) == [
        (1, "", 3, 3, [(0, 3)]),
        (1, "  x\n\ny\tz ", 10, 7, [(1, 5), (7, 10)]),
        (2, "", 0, 0, []),
    ]


@pytest.mark.together
def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_trie_branches_where_suffixes_diverge():
    trie = CompactTrie(pa.array(["a b c", "x", "a b d", "a b", "a b c"]))
    assert sorted(trie.forks) == [0, 2, 2, 3]
    assert [len(set(trie.nodes(depth))) for depth in range(5)] == [1, 2, 2, 4, 5]


@pytest.mark.together
def test_partition_prefix_length_adapts_to_subtree_size(spark):
    suffixes = ["x y 1 1 1 1", "a b c 1 1 1", *(f"a b c d {n} 1" for n in range(3))]
    leaves = [(suffix, 6) for suffix in [*suffixes, *["z z z z z z"] * 3]]
    subtrees_df, remaining_df = partition_by_prefix(
        spark.createDataFrame(leaves, ["suffix", "reach"]), 6, 2
    )
    assert values(subtrees_df, "prefix") == ["a b c 1", *suffixes[2:], "x y"]
    assert remaining_df.count() == 3
