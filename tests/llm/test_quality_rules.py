from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from priceloom.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from priceloom.llm.robust import McdConfig, chi_square_quantile, fit_mcd
from tests.llm.support import documents, prose, random_words
from tests.support import values


def listing(seed):
    """Generate table-like text, which is an outlier among prose but normal in a tabular source."""
    return prose(seed).replace(" ", " | ")


def make_punctuated_text(seed, num_capitalized, num_periods):
    """Generate 200 words with the given numbers of capitalised and sentence-ending words."""
    words = random_words(seed, 200)
    words[:num_capitalized] = map(str.capitalize, words[:num_capitalized])
    return " ".join(word + "." * (i < num_periods) for i, word in enumerate(words))


def make_unweighted_points(spark, rows):
    points_df = spark.createDataFrame(rows, "scope STRING, point ARRAY<DOUBLE>")
    return points_df.withColumns({"weight": lit(1.0), "noise": lit([0.0, 0.0])}).cache()


@pytest.mark.together
def test_text_statistics_match_known_values(spark):
    distant_repeat = " ".join(["a b c", *(f"w{n:03d}" for n in range(48)), "a b c"])
    cases = {
        None: (0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        " \n\n \n": (0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        "É🙂 <a\xa0b>": (2, 7, 2, 0, 0, 0, 1, 1, 2, 1),
        "a b c x a b\nc": (7, 7, 0, 0, 6, 1, 7, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0, 0, 3, 0, 0, 0),
        "a\na\na \na": (4, 4, 0, 2, 4, 1, 4, 0, 0, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0, 0, 6, 0, 0, 0),
        distant_repeat: (54, 198, 0, 0, 6, 0, 6, 0, 48, 0),
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert (
        dict(texts_df.select("text", text_statistics(col("text"))).collect()) == cases
    )


@pytest.mark.together
def test_mcd_is_robust_to_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    centers = {"a": [0.0, 0.0], "b": [30.0, -5.0]}
    outliers = np.tile([9.0, -9.0], (1000, 1))
    rows = [
        (scope, (point + center).tolist())
        for scope, center in centers.items()
        for points in (rng.multivariate_normal([0, 0], covariance, 4000), outliers)
        for point in points
    ]
    models = fit_mcd(make_unweighted_points(spark, rows), 2).collect()
    assert len(models) == 2
    for scope, _, center, fitted_covariance in models:
        assert center == pytest.approx(centers[scope], abs=0.08)
        assert np.array(fitted_covariance) / fitted_covariance[0][0] == pytest.approx(
            covariance, abs=0.08
        )
        assert 1 < fitted_covariance[0][0] < 1.3


@pytest.mark.together
def test_mcd_approximates_exhaustive_search_on_small_groups(spark):
    rng = np.random.default_rng(2)
    points_by_scope = {
        str(n): rng.normal(size=(12, 2)) @ rng.normal(size=(2, 2)) for n in range(30)
    }
    for points in points_by_scope.values():
        points[:2] += rng.normal(scale=30, size=(2, 2))
    rows = [
        (scope, point.tolist())
        for scope, points in points_by_scope.items()
        for point in points
    ]
    determinant_ratios = []
    for model in fit_mcd(
        make_unweighted_points(spark, rows), 2, McdConfig(ridge=0, taken_back=None)
    ).collect():
        subsets = np.array(list(combinations(points_by_scope[model.scope], 9)))
        determinants = np.array([np.linalg.det(np.cov(subset.T)) for subset in subsets])
        center_distances = np.linalg.norm(subsets.mean(axis=1) - model.center, axis=1)
        determinant_ratios.append(
            determinants[center_distances.argmin()] / determinants.min()
        )
    # Concentration steps can converge to a local minimum, but never to one containing an outlier.
    assert determinant_ratios.count(1) >= 18 and max(determinant_ratios) < 3


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


@pytest.mark.together
def test_quality_is_evaluated_per_language_and_source(spark):
    half_repeated = " ".join(prose(3, 15).split() * 2 + prose(4, 30).split())
    valid = [(prose(n, 60 + n), "en", "web") for n in range(200)]
    valid += [(listing(n) + " " + prose(n, n % 13), "en", "tables") for n in range(130)]
    valid += [(prose(n, 90 + n), "de", "web") for n in range(150)]
    valid += [
        (prose(1, 30_000), "en", "web"),
        (prose(2, 50), "de", "rare"),
        (prose(5), None, None),
    ]
    outliers = [(listing(1), "en", "web")] * 400 + [(listing(2), "de", "rare")]
    outliers += [(prose(n).upper(), "en", "web") for n in range(20)]
    base_failures = [
        (text, "en", "web")
        for text in (None, "", prose(2, 49), half_repeated.rpartition(" ")[0])
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*valid, *outliers, *base_failures, (half_repeated, "en", "web")]
        )
    ]

    evaluated_df = evaluate_quality(documents(spark, rows))
    *results, at_threshold = values(evaluated_df, "doc_id", "base_failed", "kept")
    expected = (
        [(False, True)] * len(valid)
        + [(False, False)] * len(outliers)
        + [(True, False)] * 4
    )
    assert [result[1:] for result in results] == expected and not at_threshold[1]


@pytest.mark.together
def test_outlier_detection_uses_correlations_and_fits_small_sources_separately(spark):
    rng = Random(5)
    sentence_counts = [round(rng.gauss(30, 6)) for _ in range(400)]
    rows = [
        (n, make_punctuated_text(n, k, k + rng.randint(0, 2)))
        for n, k in enumerate(sentence_counts)
    ]
    rows += [
        (1000 + n, prose(n, 170 + n).upper(), "en", "telegrams") for n in range(60)
    ]
    edge_cases = [
        (-3, make_punctuated_text(0, 39, 40)),
        (-2, make_punctuated_text(0, 21, 22)),
        (-1, make_punctuated_text(0, 39, 22)),
    ]
    evaluated_df = evaluate_quality(documents(spark, rows + edge_cases))

    both_high, both_low, mismatched, *others = values(
        evaluated_df, "doc_id", "kept", "distance"
    )
    assert [both_high[1], both_low[1], mismatched[1]] == [True, True, False]
    assert all(kept for _, kept, _ in others)
    # These texts have two degrees of freedom: word length and sentence count.
    median = np.median([distance for _, _, distance in others[:400]])
    assert median == pytest.approx(chi_square_quantile(0.5, 2) ** 0.5, rel=0.15)
    assert evaluated_df.columns[6:8] == ["base_failed", "kept"]


@pytest.mark.together
def test_drops_low_quality_rows_and_leaves_others_unchanged(spark):
    valid_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2), None, None)]
    docs = documents(spark, [*valid_rows, (1, "too short"), (None, None)])
    assert values(drop_low_quality(docs)) == values(documents(spark, valid_rows))


@pytest.mark.together
def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
