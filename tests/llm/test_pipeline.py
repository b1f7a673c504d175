import zlib
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from priceloom.llm.mixing import Mixture, mix_sources
from priceloom.llm.token_shards import read_token_shards
from tests.llm.support import make_document_table, documents, prose
from tests.support import settings, values

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

BENCHMARK_ITEM = prose(9000, 30)
CLEAN_ROWS = [
    (n, prose(n), "en", ("web", "web", "books", None)[n % 4]) for n in range(60)
]
CLEAN_ROWS += [(60, prose(60, 20_000)), (None, prose(61), None, "web")]
# These low-quality texts are synthetic.
LOW_QUALITY_ROWS = [
    (100, None),
    (101, ""),
    (102, "buy now " * 80),
    (103, prose(103).replace(" ", "$$$ ")),
]
DUPLICATE_ROWS = [(200, prose(1)), (201, prose(2) + " The end.")]
CONTAMINATED_ROWS = [(300, f"{prose(300)} {BENCHMARK_ITEM} {prose(301)}")]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[5],
    *LOW_QUALITY_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
]


def write_inputs(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the stages on documents with extra columns and return each output by stage name."""
    folder = write_inputs(tmp_path_factory.mktemp("corpus"), ROWS)
    results, docs = {}, documents(spark, ROWS)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        results[name] = docs = spark.read.parquet(f"{folder}/{name}")
    return results


@pytest.mark.parametrize(
    ("name", "left"),
    [
        (
            "quality_rules",
            [*CLEAN_ROWS, CLEAN_ROWS[5], *DUPLICATE_ROWS, *CONTAMINATED_ROWS],
        ),
        ("near_duplicates", CLEAN_ROWS + CONTAMINATED_ROWS),
        ("decontamination", CLEAN_ROWS),
    ],
)
def test_each_filter_drops_only_its_target_rows(spark, stages, name, left):
    assert values(stages[name]) == values(documents(spark, left))


def test_every_mixed_row_is_tokenized(stages, library_ids):
    mixed = values(stages["mixing"])
    assert set(mixed) < set(values(stages["decontamination"])) and len(
        set(mixed)
    ) < len(mixed)
    expected = [
        (n, zlib.crc32(np.array([*library_ids(text), 2], "<u4")))
        for n, text, *_ in mixed
    ]
    assert values(stages["token_output"], "doc_id", "ids_crc32") == expected


def test_end_to_end_run_matches_stage_by_stage_output(spark, stages, tmp_path):
    result_df = corpus_pipeline.run(spark, write_inputs(tmp_path, ROWS))
    assert values(result_df.drop("file")) == values(stages["token_output"].drop("file"))


def test_token_output_preserves_mixed_order_for_any_partition_count(
    spark, tmp_path, output_dir, monkeypatch, capsys
):
    def get_ordered_doc_ids(tokens_df):
        return [doc_id for _, doc_id in values(tokens_df, "start", "doc_id")]

    input_dir = write_inputs(tmp_path, CLEAN_ROWS[:60])
    expected = [
        row.doc_id for row in mix_sources(documents(spark, CLEAN_ROWS[:60])).collect()
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: nullcontext(spark))
    monkeypatch.setattr(
        "sys.argv", ["", "--input", input_dir, "--output", output_dir, "--end-id=2"]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        assert get_ordered_doc_ids(corpus_pipeline.run(spark, input_dir)) == expected
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        corpus_pipeline.main()
    assert (
        get_ordered_doc_ids(read_token_shards(spark, capsys.readouterr().out.strip()))
        == expected
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).isEmpty()


def test_rerun_recomputes_only_incomplete_or_stale_stages(
    spark, encoder, tmp_path, output_dir, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return (
            docs.filter("raise_error('stopped') IS NULL") if len(calls) == 2 else docs
        )

    def run_and_get_last_tokens(end_id):
        folder = corpus_pipeline.run_pipeline(
            spark, str(tmp_path), output_dir, encoder, end_id
        )
        tokens = values(read_token_shards(spark, folder), "doc_id", "ids")
        return [(doc_id, np.frombuffer(ids, "<u4")[-1]) for doc_id, ids in tokens]

    stages = [
        ("first", first_stage),
        ("second", second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_inputs(tmp_path, CLEAN_ROWS[:3])
    with pytest.raises(Exception, match="stopped"):
        run_and_get_last_tokens(2)
    assert run_and_get_last_tokens(2) == [(1, 2), (2, 2)] and run_and_get_last_tokens(
        7
    ) == [(1, 7), (2, 7)]
    assert calls == ["first", "second", "second"]
    write_inputs(tmp_path, CLEAN_ROWS[:2])
    assert run_and_get_last_tokens(2) == [(1, 2)] and calls[3:] == ["first", "second"]


def test_changing_mixture_reuses_filtered_documents(
    spark, encoder, tmp_path, output_dir, monkeypatch
):
    calls = []

    def passthrough_stage(spark, docs, sf_dir):
        calls.append("filter")
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("filter", passthrough_stage), *corpus_pipeline.STAGES[-2:]],
    )
    input_dir = write_inputs(tmp_path, CLEAN_ROWS[:3])
    for source, doc_ids in (("web", {0, 1}), ("books", {2})):
        mixture = Mixture({source: 1}, epochs=20)
        folder = corpus_pipeline.run_pipeline(
            spark, input_dir, output_dir, encoder, 2, mixture
        )
        assert set(values(read_token_shards(spark, folder), "doc_id")) == doc_ids
    assert calls == ["filter"]
    assert Mixture({"a": 1, None: 2}).version == Mixture({None: 2.0, "a": 1.0}).version
