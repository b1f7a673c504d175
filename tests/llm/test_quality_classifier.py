from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import least, lit

from priceloom.llm import quality_classifier
from priceloom.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    risk_slope,
    score_quality,
)
from tests.llm.support import documents, prose
from tests.support import values


def spam(seed):
    """Generate synthetic spam that differs from prose only in its vocabulary."""
    rng, words = Random(seed), prose(seed).split(" ")
    spam_words = [
        verb + suffix
        for verb in ("buy", "win", "get")
        for suffix in "it up now big".split()
    ]
    return " ".join(
        rng.choice(spam_words) if w.isalpha() and rng.random() < 0.3 else w
        for w in words
    )


def web(spark, start_id, count):
    """Create synthetic web documents: 20% spam, 10% uppercase and 70% clean prose."""
    generators = [spam, spam, lambda seed: prose(seed).upper()] + [prose] * 7
    return documents(
        spark, [(n, generators[n % 10](n)) for n in range(start_id, start_id + count)]
    )


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = documents(spark, [(n, prose(n)) for n in range(10_000, 10_600)])
    duplicates_df = documents(spark, [(None, spam(-1))] * 750)
    return fit_quality_model(
        trusted_df,
        web(spark, 0, 1500).union(duplicates_df),
        TrainingConfig(sample_size=1200),
    )


def test_class_prior_estimate_is_robust_to_duplicates(model):
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    scores = values(score_quality(web(spark, 5000, 500), model), "doc_id", "score")
    assert sum((score >= 0.5) == (n % 10 >= 3) for n, score in scores) >= 485


def test_score_depends_only_on_full_text(spark, model):
    clean_text, long_text = prose(1), prose(2, 30_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text, None, None),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, [*rows, (4, long_text), (5, long_text + " $$$" * 9000)])
    scored_df = score_quality(docs.withColumnRenamed("kept", "score"), model)
    original, duplicate, no_metadata, null_text, empty_text, long_clean, long_noisy = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert (
        original == duplicate == no_metadata
        and 0 <= null_text == empty_text <= 1
        and long_noisy < long_clean
    )
    assert len(scored_df.columns) == len(docs.columns)


@pytest.mark.parametrize("prior", [0.1, 1.0])
def test_risk_slope_matches_numeric_gradient_with_non_negative_correction(prior):
    rng = np.random.default_rng(3)
    positive = rng.normal(1, size=(20, 4))
    unlabelled = rng.normal(size=(50, 4))
    weights = rng.random(4)

    def loss(inputs, label, weights):
        return np.mean([1 / (1 + np.exp(label * row @ weights)) for row in inputs])

    def compute_negative_class_risk(weights):
        return loss(unlabelled, -1, weights) - prior * loss(positive, -1, weights)

    def objective(weights):
        negative_class_risk = compute_negative_class_risk(weights)
        return (
            prior * loss(positive, 1, weights) + negative_class_risk
            if negative_class_risk >= 0
            else -negative_class_risk
        )

    numeric_gradient = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in np.eye(4) * 1e-6
    ]
    assert (compute_negative_class_risk(weights) < 0) == (prior == 1)
    assert risk_slope(positive, unlabelled, weights, prior) == pytest.approx(
        numeric_gradient, abs=1e-7
    )


def test_risk_uses_all_distinct_unlabelled_texts(spark, monkeypatch):
    def recording_beyond_sample(all_features, sample, model):
        correction = original_beyond_sample(all_features, sample, model)
        calls.append(
            (
                quality_classifier._collect_features(all_features)[0],
                sample,
                model,
                correction,
            )
        )
        return correction

    calls = []
    original_beyond_sample = quality_classifier._beyond_sample
    monkeypatch.setattr(quality_classifier, "_beyond_sample", recording_beyond_sample)
    duplicates_df = spark.range(30_000).select(lit("the same again"))
    trusted_df = documents(spark, [(n, prose(n)) for n in range(1000, 1050)])
    config = TrainingConfig(sample_size=100, full_passes=1, prior=0.7, steps=20)
    fit_quality_model(
        trusted_df, web(spark, 0, 300).select("text").union(duplicates_df), config
    )

    [(all_features, sample, model, correction)] = calls
    assert (len(all_features), len(sample)) == (301, 100)
    full_matrix, sample_matrix = (
        quality_classifier._build_design_matrix(rows, model.center, model.scale)
        for rows in (all_features, sample)
    )
    corrected_gradient = risk_slope(
        sample_matrix, sample_matrix, model.weights, 0.7, correction
    )
    assert corrected_gradient == pytest.approx(
        risk_slope(sample_matrix, full_matrix, model.weights, 0.7), abs=1e-6
    )


def test_duplicates_do_not_change_trusted_sample(spark):
    text_col = least("id", lit(300)).cast("string").alias("text")
    baseline_df, with_duplicates_df = (
        quality_classifier._take_lowest_hashes(
            quality_classifier._featurize_sample(docs, 200), 200
        )
        for docs in (
            spark.range(301).select(text_col),
            spark.range(30_000).select(text_col),
        )
    )
    assert (
        values(with_duplicates_df, "hash") == values(baseline_df, "hash")
        and baseline_df.count() == 200
    )


def test_score_defaults_to_half_when_either_training_set_is_empty(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "a")])
    for trusted_df, unlabelled_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        model = fit_quality_model(trusted_df, unlabelled_df)
        assert values(score_quality(single_row_df, model), "score") == [0.5]
    assert score_quality(empty_df, model).isEmpty()
