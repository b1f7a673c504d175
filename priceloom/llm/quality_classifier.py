"""A quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Unlabelled text is a mixture in which a fraction ``prior`` resembles the trusted (positive) text.
The loss on negatives is therefore the loss on all unlabelled text minus ``prior`` times the loss on
the trusted text. That estimate is unbiased but goes negative when the model overfits, which the
non-negative risk of Kiryo et al. (NeurIPS 2017) prevents. The prior comes from the best-bin
estimator of Garg et al. (NeurIPS 2021), computed over all unlabelled texts. A score depends only on
the text.

The risk also covers all unlabelled texts. Gradient descent runs on a sample. Executors then sum the
gradient over the full dataset, and training is repeated with the difference added to the sample
gradient, as in variance-reduced methods (Johnson and Zhang, 2013).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from priceloom.llm.corpus import stored_steps
from priceloom.llm.text_features import (
    NUM_STATISTICS,
    WORD_BUCKETS,
    extract_text_features,
)
from priceloom.llm.words import iter_text_chunks
from priceloom.workspace import materialize, write_with_metrics

_NUM_FEATURES = NUM_STATISTICS + WORD_BUCKETS
_RANK_BINS = 100
_SAMPLE_MARGIN = 1.2
_MIN_SCALE = 0.02
_WORD_GAIN = 4.0
_WORD_WEIGHT_DECAY = 10.0

# Maps (trusted design matrix, unlabelled design matrix, weights) to the loss gradient.
GradientFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each input is sampled to its ``sample_size`` lowest-hash distinct texts.

    Each sampled text takes about 2 KB on the driver. Trusted texts outside the sample are unused,
    while all unlabelled texts contribute to ``full_passes`` gradient corrections. ``prior`` is
    estimated if not provided.
    """

    sample_size: int = 10_000
    full_passes: int = 2
    prior: float | None = None
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 1e-3


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model on word frequencies and the deviation of text statistics from trusted text."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float | None = None

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (
            _build_design_matrix(features, self.center, self.scale) * self.weights
        ).sum(axis=1)


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on the deduplicated ``text`` of both tables, treating null text as empty.

    If either table is empty, the model scores every text 0.5.
    """
    size, prior = training.sample_size, training.prior
    with stored_steps(unlabelled.sparkSession):
        all_features = materialize(_featurize_texts(_hash_texts(unlabelled)))
        positives, positive_folds = _collect_features(
            _take_lowest_hashes(_featurize_sample(trusted, size), size)
        )
        mixture, mixture_folds = _collect_features(
            _take_lowest_hashes(all_features, size)
        )
        if prior is None:
            # Two-fold cross-fitting: each fold is ranked by a model trained on the other fold.
            train_sets = [
                (positives[positive_folds != fold], mixture[mixture_folds != fold])
                for fold in (0, 1)
            ]
            rankers = [
                _fit(*train_set, _logistic_loss_gradient, training)
                for train_set in train_sets
            ]
            trusted_margins = [
                np.sort(rankers[fold].margins(positives[positive_folds == fold]))
                for fold in (0, 1)
            ]
            prior = _estimate_best_bin_prior(all_features, rankers, trusted_margins)
        model = _fit(positives, mixture, partial(risk_slope, prior=prior), training)
        for _ in range(training.full_passes if len(mixture) else 0):
            correction = _beyond_sample(all_features, mixture, model)
            gradient_fn = partial(risk_slope, prior=prior, unsampled=correction)
            model = _fit(positives, mixture, gradient_fn, training)
    return replace(model, prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed on the full ``text``. Null text is scored as empty.

    All rows and other columns are passed through; an existing ``score`` column is replaced.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        margins = [
            model.margins(extract_text_features(chunk["text"])) for chunk in chunks
        ]
        return pa.array(_sigmoid(np.concatenate([[], *margins])))

    return docs.withColumn("score", score(col("text").cast("string")))


def risk_slope(
    good: np.ndarray,
    mixed: np.ndarray,
    weights: np.ndarray,
    prior: float,
    unsampled: np.ndarray | None = None,
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    If the negative-class risk is below zero, return its negated gradient to push it back up.
    ``unsampled`` is a linear correction in the weights, intercept first, that is added to the mean
    score of the unlabelled sample ``mixed``.
    """
    positive_term = _mean_score_and_gradient(good, weights)
    mixture_term = _mean_score_and_gradient(mixed, weights)
    if unsampled is not None:
        mixture_term = mixture_term + unsampled
        mixture_term[0] += unsampled[1:] @ weights
    negative_term = mixture_term - prior * positive_term
    return (
        -negative_term[1:]
        if negative_term[0] < 0
        else negative_term[1:] - prior * positive_term[1:]
    )


def _mean_score_and_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one vector containing the mean score followed by its gradient."""
    scores = _sigmoid(inputs @ weights)
    return np.concatenate([[scores.sum()], (scores * (1 - scores)) @ inputs]) / len(
        inputs
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _hash_texts(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return docs.select(
        shiftrightunsigned(xxhash64(text), 1).alias("hash"), text.alias("text")
    )


def _take_lowest_hashes(featurized: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes, sorting only the hash column."""
    lowest_hashes = featurized.select("hash").orderBy("hash").limit(size)
    return featurized.filter(
        col("hash") <= lit(lowest_hashes.agg(F.max("hash")).first()[0])
    )


def _featurize_texts(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``features`` of each distinct text."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = pa.array(
                [row.tobytes() for row in extract_text_features(chunk["text"])],
                pa.binary(),
            )
            yield pa.record_batch({"hash": chunk["hash"], "features": rows})

    return texts.mapInArrow(featurize, "hash bigint, features binary").dropDuplicates(
        ["hash"]
    )


def _featurize_sample(docs: DataFrame, size: int) -> DataFrame:
    """Featurize texts below a hash cutoff, raising it to cover ``size`` distinct texts or all.

    Spark pushes this filter down to the scan, even if ``docs`` is the result of a join.
    """
    texts = _hash_texts(docs)
    fraction = _SAMPLE_MARGIN * size / max(docs.count(), 1)
    while True:
        sampled = texts.filter(col("hash") / float(2**63) <= fraction)
        featurized, metrics = write_with_metrics(
            _featurize_texts(sampled), found=F.count("*")
        )
        if metrics["found"] >= size or fraction >= 1:
            return featurized
        fraction *= _SAMPLE_MARGIN * size / max(metrics["found"], 1)


def _unpack_features(
    featurized: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and each text's fold (0 or 1)."""
    features = np.frombuffer(b"".join(featurized["features"].to_pylist()), np.float32)
    return features.reshape(-1, _NUM_FEATURES), featurized["hash"].to_numpy() % 2


def _collect_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_features(sample.toArrow().sort_by("hash"))


def _beyond_sample(
    everything: DataFrame, sample: np.ndarray, model: QualityModel
) -> np.ndarray:
    """Return the full-dataset mean score minus the sample's, linearized at the model's weights."""

    def compute_totals(features: np.ndarray) -> np.ndarray:
        inputs = _build_design_matrix(features, model.center, model.scale)
        return len(inputs) * np.concatenate(
            [[1], _mean_score_and_gradient(inputs, model.weights)]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, column="features")
        subtotals = sum(
            (compute_totals(_unpack_features(chunk)[0]) for chunk in chunks),
            np.zeros_like(sample_totals),
        )
        yield pa.record_batch({"place": np.arange(len(subtotals)), "total": subtotals})

    sample_totals = compute_totals(sample)
    grouped = everything.mapInArrow(
        sum_partition, "place bigint, total double"
    ).groupBy("place")
    full_totals = np.array(
        [total for _, total in sorted(grouped.sum("total").collect())]
    )
    # Round away floating-point noise from the task summation order so that fits are reproducible.
    difference = np.round(
        full_totals[1:] / full_totals[0] - sample_totals[1:] / sample_totals[0], 8
    )
    difference[0] -= difference[1:] @ model.weights
    return difference


def _build_design_matrix(
    features: np.ndarray, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Stack arcsinh-scaled deviations, their absolute values, word frequencies and an intercept."""
    centered = features - center
    deviations = np.arcsinh(centered[:, :NUM_STATISTICS] / scale / 2)
    word_features = centered[:, NUM_STATISTICS:] * _WORD_GAIN
    return np.hstack(
        [deviations, np.abs(deviations), word_features, np.ones_like(centered[:, :1])]
    )


def _logistic_loss_gradient(
    good: np.ndarray, mixed: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the balanced logistic loss gradient for trusted vs. unlabelled, used for ranking."""
    positive_term = _sigmoid(-(good @ weights)) @ good / len(good)
    return _sigmoid(mixed @ weights) @ mixed / len(mixed) - positive_term


def _fit(
    good: np.ndarray,
    mixed: np.ndarray,
    gradient_fn: GradientFn,
    training: TrainingConfig,
) -> QualityModel:
    """Minimise a loss on the sample using full-batch Adam."""
    weights = np.zeros(_NUM_FEATURES + NUM_STATISTICS + 1, np.float32)
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(_NUM_FEATURES), np.ones(NUM_STATISTICS), weights)
    center = good.mean(axis=0)
    scale = np.maximum(good[:, :NUM_STATISTICS].std(axis=0), _MIN_SCALE)
    # Regularize more strongly when there are fewer trusted texts.
    decay = np.full_like(weights, training.weight_decay + 1 / len(good))
    decay[2 * NUM_STATISTICS :] *= _WORD_WEIGHT_DECAY
    decay[-1] = 0
    good = _build_design_matrix(good, center, scale)
    mixed = _build_design_matrix(mixed, center, scale)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, training.steps + 1):
        gradient = gradient_fn(good, mixed, weights) + decay * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= (
            training.learning_rate * (1 - (step - 1) / training.steps) * direction
        )
    return QualityModel(center, scale, weights.astype(np.float64))


def _estimate_best_bin_prior(
    everything: DataFrame,
    rankers: list[QualityModel],
    trusted_margins: list[np.ndarray],
) -> float:
    """Estimate the prior as the ratio of the unlabelled to the trusted fraction above a rank cutoff.

    ``trusted_margins`` holds the sorted margins of each fold's trusted texts. The cutoff should
    exclude negatives, and is chosen to minimise the upper confidence bound of the ratio.
    """

    def to_rank_bins(margins: np.ndarray, fold: int) -> np.ndarray:
        ranks = np.searchsorted(trusted_margins[fold], margins, side="right")
        return np.ceil(ranks * _RANK_BINS / max(len(trusted_margins[fold]), 1)).astype(
            np.int64
        )

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, column="features"):
            features, folds = _unpack_features(chunk)
            bins_by_fold = [
                to_rank_bins(rankers[fold].margins(features), fold) for fold in (0, 1)
            ]
            yield pa.record_batch({"bin": np.choose(folds, bins_by_fold)})

    mixture_hist = np.zeros(_RANK_BINS + 1)
    for bin_index, count in (
        everything.mapInArrow(assign_bins, "bin bigint")
        .groupBy("bin")
        .count()
        .collect()
    ):
        mixture_hist[bin_index] = count
    positive_hist = sum(
        np.bincount(
            to_rank_bins(trusted_margins[fold], fold), minlength=len(mixture_hist)
        )
        for fold in (0, 1)
    )
    if not positive_hist.any() or not mixture_hist.any():
        return 0.5
    mixture_tail, positive_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (mixture_hist, positive_hist)
    )
    mixture_tail = mixture_tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (mixture_hist, positive_hist)
    )
    best_bin = np.argmin((mixture_tail + uncertainty) / positive_tail)
    return float(min(mixture_tail[best_bin] / positive_tail[best_bin], 1.0))
