"""Grouped minimum covariance determinant (MCD) estimation using only Spark SQL.

The estimate is the mean and covariance of the most concentrated ``support`` fraction of a group's
points, which makes it robust to outliers. It is computed with concentration steps (Rousseeuw and
Van Driessen, 1999): select the points closest to the current estimate, then refit. A final
reweighting step refits on all inliers to reduce the variance of the estimate.

Each ``point`` has a ``weight``: its own covariance is the estimated one divided by that weight. Its
``noise`` is a per-coordinate variance not reflected in its value, such as that of a small count.

A step never sorts or collects a group's points. They are aggregated map-side into narrow distance
bins (shells), and the innermost bins are summed. Matrices are inverted with column expressions, so
the number of groups is not limited either.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    percentile,
    posexplode,
    rint,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from priceloom.llm.expressions import bind
from priceloom.operators.joins import join_skewed
from priceloom.operators.ordering import preceding_rows_window, top_n_per_group
from priceloom.workspace import materialize, write_with_metrics

_SHELLS_PER_DOUBLING = 32
_QUARTILE_STEPS = 1024
_NORMAL_IQR = 1.349
# A log-determinant change of this size alters the spread along a few axes by about 1%.
_CONVERGENCE_TOLERANCE = 0.1
# Avoids division by zero when a coordinate has zero variance.
_EPSILON = 1e-9


@dataclass(frozen=True)
class McdConfig:
    """MCD settings. ``taken_back`` is the fraction of normal data kept by the reweighting step.

    Each variance is inflated by the fraction ``ridge``, which bounds the condition number of the
    correlation matrix (Boudt et al., 2020) regardless of the scale of each coordinate.
    """

    support: float = 0.75
    ridge: float = 0.05
    max_steps: int = 12
    taken_back: float | None = 0.975


def fit_mcd(
    points: DataFrame, dimensions: int, config: McdConfig = McdConfig()
) -> DataFrame:
    """Estimate ``size``, ``center`` and ``covariance`` per ``scope`` of materialized ``points``.

    Two initializations are used: the medians and quartiles, and the sample mean and covariance.
    Each is iterated until its determinant converges, and the one with the lower determinant is kept.
    """
    moments = _Moments(dimensions, config.ridge)
    distance = squared_mahalanobis(dimensions)
    distance_bin = floor(log2(1 + distance) * _SHELLS_PER_DOUBLING).alias("shell")
    model_keys = ["scope", "size", "start", "log_det"]
    n_closer = zeroifnull(F.sum("n").over(preceding_rows_window(model_keys, ["shell"])))
    bin_fraction = least(
        (ceil(config.support * col("size")) - n_closer) / col("n"), lit(1.0)
    )
    support_sums = [expr(f"sum(share * {name}) AS {name}") for name in moments.terms]
    estimate = inline(
        array(invert_covariance(moments.mean(), moments.covariance(config.support)))
    )
    is_unconverged = F.abs(col("before") - col("log_det")) > _CONVERGENCE_TOLERANCE

    models = materialize(_initial_estimates(points, moments))
    for _ in range(config.max_steps):
        updated = (
            join_skewed(
                points, models.filter(is_unconverged).drop("covariance"), ["scope"]
            )
            .groupBy(*model_keys, distance_bin)
            .agg(*moments.sums)
            .withColumn("share", bin_fraction)
            .filter(col("share") > 0)
            .groupBy(*model_keys)
            .agg(*support_sums)
            .select("scope", "size", "start", col("log_det").alias("before"), estimate)
        )
        models, metrics = write_with_metrics(
            updated.unionByName(models.filter(~is_unconverged)),
            n=count_if(is_unconverged),
        )
        if not metrics["n"]:
            break
    best_models = top_n_per_group(
        models, ["scope"], [F.round("log_det", 6), "start"], 1
    )
    if config.taken_back is None:
        return best_models.select("scope", "size", "center", "covariance")
    return (
        join_skewed(points, materialize(best_models.drop("covariance")), ["scope"])
        .filter(distance <= chi_square_quantile(config.taken_back, dimensions))
        .groupBy("scope", "size")
        .agg(*moments.sums)
        .select("scope", "size", moments.mean(), moments.covariance(config.taken_back))
    )


def shrink_to_pooled(group: Column, pooled: Column, half_life: float) -> Column:
    """Shrink a group's ``size``, ``center`` and ``covariance`` struct toward the pooled estimate.

    The pooled center's weight halves for every ``half_life`` points in the group. A covariance needs
    more data to estimate, so the pooled one's weight halves for that many points per dimension.
    """

    def make_interpolator(decay_size: Column) -> Callable[[Column, Column], Column]:
        return lambda value, target: value + F.pow(0.5, group["size"] / decay_size) * (
            target - value
        )

    def interpolate_rows(group_row: Column, pooled_row: Column) -> Column:
        return zip_with(
            group_row, pooled_row, make_interpolator(half_life * size(group.center))
        )

    center = zip_with(group.center, pooled.center, make_interpolator(lit(half_life)))
    covariance = zip_with(group.covariance, pooled.covariance, interpolate_rows)
    return group.withField("center", center).withField("covariance", covariance)


def invert_covariance(center: Column, covariance: Column) -> Column:
    """Return a struct of the inputs, ``precision`` and ``log_det``, using Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state.precision[k]
        pivot = pivot_row[k]

        def update_row(row: Column, i: Column) -> Column:
            return transform(
                row,
                lambda cell, j: when((i == k) & (j == k), 1 / pivot)
                .when(i == k, cell / pivot)
                .when(j == k, -cell / pivot)
                .otherwise(cell - row[k] * pivot_row[j] / pivot),
            )

        eliminated = state.withField(
            "precision", transform(state.precision, update_row)
        )
        return eliminated.withField("log_det", state.log_det + log(pivot))

    def invert(matrix: Column) -> Column:
        fields = {
            "center": center,
            "covariance": matrix,
            "precision": matrix,
            "log_det": lit(0.0),
        }
        initial_state = struct(*(value.alias(name) for name, value in fields.items()))
        return aggregate(sequence(lit(0), size(matrix) - 1), initial_state, eliminate)

    return bind(covariance, invert)


def squared_mahalanobis(dimensions: int) -> Column:
    """Return a weighted ``point``'s squared Mahalanobis distance given ``center`` and ``precision``."""
    terms = (
        f"{1 + (i < j)} * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        f" * `precision`[{i}][{j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"weight * abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the squared distance that encloses the given fraction of normally distributed points."""
    low, high = 0.0, 100.0 + 10 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        if _chi_square_cdf(middle, dimensions) < probability:
            low = middle
        else:
            high = middle
    return high


def _chi_square_cdf(value: float, dimensions: int) -> float:
    powers = (dimensions / 2 + term for term in range(int(value) + 100))
    half = value / 2
    return sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers)


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support``."""
    if support == 1:
        return 1.0
    return support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )


class _Moments:
    """Additive sufficient statistics of weighted points, and the resulting mean and covariance."""

    def __init__(self, dimensions: int, ridge: float) -> None:
        self.axes, self._ridge = range(dimensions), ridge
        self.terms = {"n": "1D", "weights": "weight"}
        for i in self.axes:
            self.terms |= {
                f"sum_{i}": f"weight * point[{i}]",
                f"noise_{i}": f"noise[{i}]",
            }
        for i, j in combinations_with_replacement(self.axes, 2):
            self.terms[f"sum_{i}_{j}"] = f"weight * point[{i}] * point[{j}]"
        self.sums = [
            expr(f"sum({term}) AS {name}") for name, term in self.terms.items()
        ]

    def mean(self) -> Column:
        return array(*(expr(f"sum_{i} / weights") for i in self.axes)).alias("center")

    def covariance(self, support: float) -> Column:
        """Estimate the full covariance from sums over the central ``support`` fraction of points."""
        factor = _consistency_factor(support, len(self.axes))
        return self.matrix(
            lambda i, j: f"{factor}D * (sum_{i}_{j} - sum_{i} * sum_{j} / weights) / n"
        )

    def matrix(self, cell_sql: Callable[[int, int], str]) -> Column:
        """Build a covariance matrix from per-cell SQL, adding noise and ridge to the diagonal."""

        def regularize_cell(i: int, j: int) -> str:
            if i != j:
                return cell_sql(min(i, j), max(i, j))
            return f"abs({cell_sql(i, i)}) * {1 + self._ridge}D + noise_{i} / n + {_EPSILON}D"

        rows = (", ".join(regularize_cell(i, j) for j in self.axes) for i in self.axes)
        return array(*(expr(f"array({row})") for row in rows)).alias("covariance")


def _initial_estimates(points: DataFrame, moments: _Moments) -> DataFrame:
    # Quantize so that exact quartiles need one counter per grid step rather than one per point.
    quantized = (
        rint(col("point")[i] * _QUARTILE_STEPS) / _QUARTILE_STEPS for i in moments.axes
    )
    quartiles = array(*(percentile(value, [0.25, 0.5, 0.75]) for value in quantized))

    def iqr_covariance_sql(i: int, j: int) -> str:
        robust_std = f"(quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_IQR}D"
        return f"pow({robust_std}, 2) * weights / n" if i == j else "0D"

    medians = transform("quartiles", lambda axis_quartiles: axis_quartiles[1])
    initial_models = array(
        invert_covariance(medians, moments.matrix(iqr_covariance_sql)),
        invert_covariance(moments.mean(), moments.covariance(1)),
    )
    return (
        points.groupBy("scope")
        .agg(quartiles.alias("quartiles"), *moments.sums)
        .select(
            "scope",
            col("n").alias("size"),
            posexplode(initial_models).alias("start", "model"),
        )
        .select("scope", "size", "start", lit(math.inf).alias("before"), "model.*")
    )
