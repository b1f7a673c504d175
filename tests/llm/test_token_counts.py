import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from priceloom.llm.token_counts import (
    TokenTotals,
    count_tokens,
    deletes,
    build_insert_deltas,
    build_update_deltas,
)
from priceloom.llm.tokenizer import Encoder
from priceloom.workspace import HadoopFileSystem, materialize
from tests.llm.support import documents, sort_rows, prose
from tests.support import values

ROWS = [
    (1, prose(1), "en", "web"),
    (1, prose(1), "en", "web"),
    (2, prose(2, 30_000), "de", "web"),
    (3, prose(3), "en", "books"),
    (None, "é", None, None),
    (4, None, "en", None),
    (5, "", "en", "web"),
]


@pytest.fixture(scope="module")
def counts(spark, encoder):
    return materialize(count_tokens(documents(spark, ROWS), [encoder]))


def test_incremental_totals_match_full_recount(
    spark, counts, encoder, library_ids, output_dir
):
    updated_row = (2, "moved and shortened", "en", "web")
    updated_counts = count_tokens(documents(spark, [updated_row]), [encoder])
    batches = {
        "load": build_insert_deltas(counts),
        "takedown": deletes(counts.filter("doc_id = 3")),
        "revision": build_update_deltas(counts.filter("doc_id = 2"), updated_counts),
    }
    for is_new in (True, False):
        for batch_id, deltas in batches.items():
            assert TokenTotals(spark, output_dir).commit(batch_id, deltas) == is_new

    expected = {}
    for _, text, lang, source in [
        updated_row,
        *(row for row in ROWS if row[0] not in (2, 3)),
    ]:
        sums = expected.setdefault((source, lang, encoder.version), Counter())
        sums.update(
            docs=1, tokens=len(library_ids(text)), size=len((text or "").encode())
        )
    totals = values(TokenTotals(spark, output_dir).read())
    assert totals == sort_rows(
        (*group, *sums.values()) for group, sums in expected.items()
    )


def test_totals_are_grouped_by_tokenizer_version(spark, encoder, output_dir):
    other_encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    totals = TokenTotals(spark, output_dir)
    totals.commit(
        "1",
        build_insert_deltas(
            count_tokens(documents(spark, [(1, "a\nb")]), [encoder, other_encoder])
        ),
    )
    actual = values(totals.read(), "tokenizer", "n_tokens")
    assert actual == [(encoder.version, 3), (other_encoder.version, 2)]


def test_failure_before_commit_leaves_totals_unchanged(
    spark, counts, output_dir, monkeypatch
):
    totals = TokenTotals(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(HadoopFileSystem, "publish_text", None)
        totals.commit("load", build_insert_deltas(counts))
    assert totals.read().isEmpty()
    assert totals.commit("load", build_insert_deltas(counts))
    assert totals.read().agg(F.sum("n_docs")).first()[0] == len(ROWS)


def test_accepts_empty_batch_and_rejects_deletes_without_inserts(
    spark, counts, encoder, output_dir
):
    totals = TokenTotals(spark, output_dir)
    assert totals.commit(
        "nothing", build_insert_deltas(count_tokens(documents(spark, []), [encoder]))
    )
    with pytest.raises(ValueError, match="never inserted"):
        totals.commit("too much", deletes(counts))
    assert totals.read().isEmpty()


def test_skips_replayed_batches_with_constant_commit_file_size(spark, counts, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    batch_ids = [f"../day {n}" for n in range(5)]
    assert all(
        totals.commit(batch_id, build_insert_deltas(counts)) for batch_id in batch_ids
    )
    assert not any(
        totals.commit(batch_id, build_insert_deltas(counts)) for batch_id in batch_ids
    )
    assert totals.read().agg(F.sum("n_docs")).first()[0] == 5 * len(ROWS)
    assert len({file.stat().st_size for file in tmp_path.glob("commits/*.json")}) == 1


def test_stream_restart_after_commit_does_not_double_count(
    spark, counts, tmp_path, monkeypatch
):
    totals = TokenTotals(spark, f"{tmp_path}/totals")
    source_dir = f"{tmp_path}/arrivals"
    original_commit = TokenTotals.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError

    def append_and_run_stream():
        counts.write.mode("append").parquet(source_dir)
        deltas = build_insert_deltas(
            spark.readStream.schema(counts.schema).parquet(source_dir)
        )
        totals.writer("crawl", deltas).trigger(
            availableNow=True
        ).start().awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TokenTotals, "commit", commit_then_fail)
        append_and_run_stream()
    assert totals.read().agg(F.sum("n_docs")).first()[0] == len(ROWS)
    append_and_run_stream()
    assert totals.read().agg(F.sum("n_docs")).first()[0] == 2 * len(ROWS)
