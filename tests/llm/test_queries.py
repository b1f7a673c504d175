"""Validate corpus queries on the sample tables against SQL, labels or the tokenizers library."""

import re
import zlib

import numpy as np
import pytest

from priceloom.llm import queries
from priceloom.llm.corpus import read_table
from tests.llm.support import run_sql
from tests.support import assert_same_rows, recorded_plans, values


def run(
    spark,
    query,
    folder,
    forbidden_operators="CartesianProduct|NestedLoopJoin|BatchEvalPython",
):
    with recorded_plans() as plans:
        result = query(spark, folder).toArrow()
    assert not re.search(forbidden_operators, "\n".join(plans))
    return result


def run_without_python_udfs(spark, query, folder):
    return run(
        spark, query, folder, "CartesianProduct|NestedLoopJoin|Python|Arrow|Pandas|RDD"
    )


@pytest.fixture(scope="module")
def labels(spark, sample_dir):
    return dict(values(read_table(spark, sample_dir, "labels"), "doc_id", "quality"))


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "text"))


def test_quality_verdicts_match_reference_sql_and_labels(spark, sample_dir, labels):
    verdicts = run_without_python_udfs(spark, queries.quality_verdicts, sample_dir)
    expected = run_sql(queries.load_sql("text_statistics"), sample_dir, "documents")
    assert_same_rows(verdicts.select(expected.column_names), expected)
    evaluated_rows = [
        row
        for row in verdicts.to_pylist()
        if row["doc_id"] in labels and row["distance"]
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in evaluated_rows]) > 0.98
    )


def test_quality_scores_predict_held_out_labels(spark, sample_dir, labels, texts):
    rows = run(spark, queries.quality_scores, sample_dir).to_pylist()
    held_out = {row["doc_id"]: row["predicted"] for row in rows if row["held_out"]}
    assert len(rows) == len(texts)
    assert held_out.keys() == {n for n in texts if zlib.crc32(str(n).encode()) % 3 == 1}
    for label in (0, 1):
        assert (
            np.mean([held_out[n] == label for n in held_out if labels.get(n) == label])
            > 0.9
        )


def test_benchmark_leaks_include_all_verbatim_matches(spark, sample_dir, texts):
    leaks = run_without_python_udfs(
        spark, queries.benchmark_leaks, sample_dir
    ).to_pylist()
    items = values(read_table(spark, sample_dir, "benchmark"), "item_id", "text")
    exact_matches = {
        (n, item_id)
        for n, text in texts.items()
        for item_id, item in items
        if item in text
    }
    assert exact_matches and exact_matches <= {
        (leak["doc_id"], leak["item_id"]) for leak in leaks
    }


def test_page_texts_contain_no_markup(spark, sample_dir):
    pages = run(spark, queries.page_texts, sample_dir)["text"].to_pylist()
    assert len(pages) == read_table(spark, sample_dir, "pages").count()
    assert all(text and not re.search(r"</\w+>|margin:", text) for text in pages)


def test_mixed_corpus_is_about_one_epoch(spark, sample_dir, texts):
    mixed = run_without_python_udfs(spark, queries.mixed_corpus, sample_dir).to_pylist()
    assert len(mixed) == pytest.approx(len(texts), rel=0.15)
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed)


def test_token_ids_match_tokenizers_library(spark, sample_dir, texts, library_ids):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*library_ids(text), queries.EOS_TOKEN_ID], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_ids(spark, sample_dir)) == expected
