"""Mix sources to target weights by Poisson resampling, using only Spark SQL.

To scale a source to ``rate`` times its size, each of its documents is repeated a Poisson(``rate``)
number of times. The count is the inverse CDF evaluated at a hash of the document, so sampling needs
no coordination and is deterministic across task retries and reruns.
Sizes are measured in characters.
"""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from priceloom.functions.numbers import integer_divide
from priceloom.llm.corpus import pack_keyed_rows
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

_COPIES_PER_BATCH = 1024
_CHARS_PER_PARTITION = 2**27
# Beyond this many standard deviations, tail probabilities are too small for a 53-bit sample.
_TAIL_STD_DEVIATIONS = 9


@dataclass(frozen=True)
class Mixture:
    """Settings for each source's target share of the output characters.

    ``weights`` need not sum to 1. Unlisted sources are excluded, and the weight of a source with no
    text is redistributed among the others. Without ``weights``, each source is weighted by its size
    to the power of ``exponent``: 1 keeps the original proportions and 0 makes them uniform. The
    expected output size is ``epochs`` times the input size.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (self.epochs, *(self.weights or {}).values())
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("weights and epochs must be finite and not negative")

    @property
    def version(self) -> str:
        """A short hash of these settings, independent of the order of the weights."""
        weights = {
            repr(source): float(weight)
            for source, weight in (self.weights or {}).items()
        }
        weighting = (
            float(self.exponent) if self.weights is None else sorted(weights.items())
        )
        settings = (weighting, float(self.epochs), self.seed)
        return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


def compute_sampling_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return ``n_chars``, the target ``share`` and the sampling ``rate`` for each ``source``."""
    n_chars = col("n_chars")
    if mixture.weights is None:
        weight = F.pow(n_chars, mixture.exponent)
    else:
        is_source = col("source").eqNullSafe
        cases = [
            when(is_source(name), float(value))
            for name, value in mixture.weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    source_stats = materialize(
        docs.groupBy("source")
        .agg(zeroifnull(F.sum(length("text"))).alias("n_chars"))
        .withColumn("weight", when(n_chars > 0, weight).otherwise(0.0))
    )
    total_chars, total_weight = source_stats.agg(
        F.sum(n_chars), F.sum("weight")
    ).first()
    share = zeroifnull(try_divide("weight", lit(total_weight or 0.0)))
    rate = zeroifnull(try_divide(share * mixture.epochs * (total_chars or 0), n_chars))
    return source_stats.select(
        "source", n_chars, share.alias("share"), rate.alias("rate")
    )


def resample_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the resampled corpus in a global random order, with one row per document copy.

    The output has the input columns in a ``row`` struct, the zero-based ``copy`` index, the
    document's ``n_copies``, its source's ``rate``, and the ``shuffle_key`` used to sort the rows.
    A null source is treated as its own source. A null or empty text has size 0 and is sampled at
    its source's rate. Rows with the same id and text get the same random value and ``shuffle_key``,
    so their copies are adjacent. Texts are never truncated, and empty input produces empty output.
    """
    rates = compute_sampling_rates(docs, mixture)
    totals = rates.agg(F.max("rate"), F.sum(col("rate") * col("n_chars"))).fillna(0)
    max_rate, expected_chars = totals.first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        shuffle_partitions, math.ceil(expected_chars / _CHARS_PER_PARTITION)
    )

    rows = pack_keyed_rows(docs).withColumn("origin", struct("row.source"))
    uniform = shiftrightunsigned(xxhash64(lit(mixture.seed), "key"), 11) / float(2**53)
    cdf_index = size(
        F.filter("cumulative", lambda probability: probability <= col("draw"))
    )
    last_copy = col("n_copies") - 1
    batches = (
        join_skewed(
            rows.withColumn("draw", uniform),
            materialize(_build_poisson_cdfs(rates)),
            ["origin"],
        )
        .select("key", "row", "rate", (col("fewest") + cdf_index).alias("n_copies"))
        .filter(col("n_copies") > 0)
        .withColumn(
            "first", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH)))
        )
    )
    if max_rate > _COPIES_PER_BATCH:
        # Avoid skew: a tiny source with a large weight would otherwise be exploded in a few tasks.
        batches = batches.repartition(n_partitions, "key", "first")
    copy_ids = sequence(
        "first", least(col("first") + (_COPIES_PER_BATCH - 1), last_copy)
    )
    shuffle_key = xxhash64(lit(mixture.seed), "key", "copy").alias("shuffle_key")
    copies = batches.withColumn("copy", explode(copy_ids))
    return _sort_by_shuffle_key(
        copies.select("row", "copy", "n_copies", "rate", shuffle_key), n_partitions
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the rows of ``resample_documents``, in order, with only the columns of ``docs``."""
    # Unlike ``row.*``, this prevents nested field pruning through the explodes, where Spark fails.
    return resample_documents(docs, mixture).select(inline(array("row")))


def _sort_by_shuffle_key(df: DataFrame, n_partitions: int) -> DataFrame:
    """Sort by ``shuffle_key`` across all partitions.

    Hashes are uniformly distributed, so equal-width ranges give balanced partitions. ``orderBy``
    would read and replicate the whole corpus a second time just to sample its range boundaries.
    """
    non_negative_key = shiftright("shuffle_key", 2) + 2**61
    partition_id = integer_divide(non_negative_key, 2**62 // n_partitions + 1).cast(
        "int"
    )
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF, ``cumulative``, from ``fewest`` copies up for each positive-rate source.

    Each probability is derived from the previous one and the table is normalized afterwards, so a
    large rate neither underflows nor needs a table longer than the distribution's spread.
    """
    rate, count = col("rate"), col("count")
    margin = _TAIL_STD_DEVIATIONS * (sqrt(rate) + 2)
    counts = sequence(greatest(floor(rate - margin), lit(0)), ceil(rate + margin))
    source_window = Window.partitionBy("origin")

    def cumsum(term: Column) -> Column:
        return F.sum(term).over(source_window.orderBy("count"))

    return (
        rates.filter(rate > 0)
        .select(
            struct("source").alias("origin"), "rate", explode(counts).alias("count")
        )
        .withColumn(
            "mass", exp(cumsum(when(count > 0, log(rate / count)).otherwise(0.0)))
        )
        .withColumn("below", cumsum(col("mass")) / F.sum("mass").over(source_window))
        .groupBy("origin", "rate")
        .agg(
            F.min(count).alias("fewest"),
            sort_array(collect_list("below")).alias("cumulative"),
        )
    )
