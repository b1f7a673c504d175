"""Shared model utilities: the date-based train/score split, feature vectors and the result type."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff, lit, zeroifnull

SCORING_DAYS = 7


class ScoringResult(NamedTuple):
    """A model's output rows and a summary of its evaluation metrics."""

    rows: DataFrame
    report: DataFrame


def in_scoring_window(history: DataFrame, days: int = SCORING_DAYS) -> Column:
    """Return true for rows in the last ``days`` of the history. Models train only on the rest."""
    last_date = history.agg(F.max("date")).first()[0]
    return datediff(lit(last_date), "date") < days


def build_feature_vector(features: Iterable[Column]) -> Column:
    """Build the ``features`` vector column for Spark ML, encoding null and false as 0."""
    values = (zeroifnull(feature.cast("double")) for feature in features)
    return array_to_vector(array(*values)).alias("features")
