import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from priceloom.llm.corpus import document_key, restore_write_order
from priceloom.llm.mixing import (
    Mixture,
    mix_sources,
    compute_sampling_rates,
    resample_documents,
)
from tests.llm.support import documents
from tests.support import values

SOURCE_SIZES = {"web": 8000, "books": 1000, None: 500, "spam": 500}
MIXTURE = Mixture({"web": 4, "books": 4, None: 2, "absent": 5})


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, MIXTURE).collect()


def test_source_proportions_match_weights(mixed):
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 4000, "books": 4000, None: 2000}, rel=0.06
    )


def test_copy_counts_follow_poisson_distribution(mixed):
    copy_counts = Counter(row.doc_id for row in mixed)
    histogram = Counter(copy_counts[n] for n in range(SOURCE_SIZES["web"]))
    for count in range(5):
        expected = (
            SOURCE_SIZES["web"] * math.exp(-0.5) * 0.5**count / math.factorial(count)
        )
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)


def test_copy_count_is_inverse_cdf_of_document_hash(docs, mixed):
    rates = {"web": 0.5, "books": 4, None: 4, "spam": 0}
    expected = Counter()
    hashes_df = docs.select("doc_id", "source", xxhash64(lit(0), document_key()))
    for doc_id, source, doc_hash in hashes_df.collect():
        remaining = doc_hash % 2**64 / 2**64
        pmf = math.exp(-rates[source])
        while remaining >= pmf:
            expected[doc_id] += 1
            remaining = remaining - pmf
            pmf = pmf * rates[source] / expected[doc_id]
    assert Counter(row.doc_id for row in mixed) == expected


def test_order_is_preserved_after_projection_and_parquet_round_trip(
    spark, docs, mixed, output_dir
):
    projected_df = mix_sources(docs, MIXTURE).select(
        "doc_id", "text", lit(0).alias("_metadata")
    )
    projected_df.write.parquet(folder := f"{output_dir}/mixed rows")
    for df in (projected_df, spark.read.parquet(folder)):
        assert restore_write_order(df).collect() == [
            (row.doc_id, row.text, 0) for row in mixed
        ]


def test_order_is_random_and_depends_only_on_seed(docs, mixed):
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.05
    )
    assert mix_sources(docs.repartition(7), MIXTURE).collect() == mixed
    assert mix_sources(docs, Mixture(MIXTURE.weights, seed=1)).collect() != mixed
    assert list(mixed[0].asDict()) == docs.columns


def test_partitions_are_balanced_sorted_and_scale_with_output_size(docs, monkeypatch):
    monkeypatch.setattr("priceloom.llm.mixing._CHARS_PER_PARTITION", 4100)
    resampled_df = resample_documents(docs, Mixture(epochs=2)).select(
        spark_partition_id(), "shuffle_key"
    )
    partitions, keys = zip(*resampled_df.collect())
    assert list(keys) == sorted(keys)
    assert Counter(partitions) == pytest.approx(
        dict.fromkeys(range(20), 1000), rel=0.15
    )


def test_corpus_is_scanned_once_for_sizes_and_once_for_resampling(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = spark.range(100, numPartitions=1).selectExpr(
        "id doc_id", "'a' text", "'web' source"
    )
    assert mix_sources(docs.mapInArrow(count_rows, docs.schema)).collect()
    assert rows_read.value == 2 * 100


def test_default_weight_is_square_root_of_source_size(spark):
    rows = [
        (1, "x" * 90_000, "en", "a"),
        (2, "é" * 10_000, "en", "b"),
        (3, None, "en", "c"),
    ]
    assert values(
        compute_sampling_rates(documents(spark, rows), Mixture(epochs=1.8))
    ) == [
        ("a", 90_000, 0.75, pytest.approx(1.5)),
        ("b", 10_000, 0.25, pytest.approx(4.5)),
        ("c", 0, 0.0, 0.0),
    ]


def test_high_sampling_rate_with_duplicate_null_and_empty_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None, None, "web"), (2, "")]
    resampled_df = resample_documents(documents(spark, rows), Mixture(epochs=5000))
    copy_counts = dict(values(resampled_df, "row.doc_id", "n_copies"))
    assert copy_counts == pytest.approx({None: 5000, 1: 5000, 2: 5000}, abs=300)
    assert values(resampled_df.filter("row.doc_id = 1"), "copy") == sorted(
        [*range(copy_counts[1])] * 2
    )


def test_empty_input_and_non_positive_weights(spark, docs):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(docs, Mixture({"web": 0})).isEmpty()
    with pytest.raises(ValueError):
        Mixture({"web": -1})
