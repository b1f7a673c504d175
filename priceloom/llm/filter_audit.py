"""Audit filter overlap by counting what each filter removes under every possible ordering.

A document fails the same filters regardless of order, so the corpus is reduced to a failure bitmask
with one bit per filter. Most filters evaluate a single text. Duplicate detection depends on the
whole table and uses a self semi join. Documents are then counted per bitmask, and every ordering is
evaluated on that small aggregate.
"""

import json
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from priceloom.functions.json import optimization_barrier
from priceloom.llm.corpus import stored_steps
from priceloom.llm.expressions import extract_words
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

# A predicate on (text, words) that is true when the document fails the filter.
Filter = Callable[[Column, Column], Column]


def _times_100(count: Column) -> Column:
    return count.cast("bigint") * 100


# A: too short, B: too repetitive, C: too many uppercase letters, D: contains markup symbols.
TEXT_FILTERS: Mapping[str, Filter] = {
    "A": lambda text, words: size(words) < 100,
    "B": lambda text, words: (
        _times_100(size(array_distinct(words))) < 80 * size(words).cast("bigint")
    ),
    "C": lambda text, words: (
        _times_100(regexp_count(text, lit("[A-Z]"))) > 10 * length(text).cast("bigint")
    ),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
DUPLICATE_FILTER = "E"

# Seven filters already produce 5,040 permutations.
_MAX_FILTERS = 7
_DUPLICATES_PER_SALT = 1024


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = TEXT_FILTERS,
    duplicate_filter: str = DUPLICATE_FILTER,
    group_col: str = "lang",
) -> DataFrame:
    """Return filter statistics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``part`` holds the value of ``group_col``. Each filter is named by a single letter. A document
    fails ``duplicate_filter`` if one with a smaller ``doc_id`` has the same text, even if that
    document is in another part or is itself removed. All metrics are document counts:

    * ``kept``, ``removed``: remaining after this step, and removed by it;
    * ``redundant``: failing this filter but removed by an earlier one;
    * ``unique_fails``: failing only this filter;
    * ``good_lost``, ``toxic_lost``: removed by this step, with ``quality`` or ``toxic`` equal to 1
      in ``labels``;
    * ``shapley``: this filter's ``removed`` summed over all orderings. Divide by the number of
      orderings to get its Shapley value.

    A null text or part is treated as an empty string, and a null filter result counts as a pass.
    Every row is counted, including repeated rows, but rows with the same id are not duplicates of
    each other. Rows with a null id have no label and are excluded from duplicate detection. If an
    id has several labels, any 1 makes it positive. Texts are never truncated, extra columns are
    ignored, and empty input returns no rows.
    """
    filter_names = [*filters, duplicate_filter]
    if (
        len({name for name in filter_names if len(name) == 1}) < len(filter_names)
        or len(filter_names) > _MAX_FILTERS
    ):
        raise ValueError(
            f"name at most {_MAX_FILTERS} filters, each by a letter of its own"
        )
    return _evaluate_filter_orders(
        count_failure_combinations(docs, labels, filters, group_col), filter_names
    )


def count_failure_combinations(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = TEXT_FILTERS,
    group_col: str = "lang",
) -> DataFrame:
    """Return ``documents``, ``good`` and ``toxic`` counts per ``part`` and ``failed`` bitmask.

    Bit n of ``failed`` corresponds to the n-th of ``filters``, and the next bit flags duplicates.
    """
    text = coalesce("text", lit(""))
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    part_name = coalesce(col(group_col).cast("string"), lit("")).alias("part")
    doc_key = struct(doc_id, text_hash(text).alias("hash"), part_name).alias("id")
    texts = docs.select(doc_key, text.alias("text"))
    failure_bits = (
        when(predicate(col("text"), col("words")), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(filters.values())
    )
    label_flags = labels.groupBy(doc_id).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    label_counts = (
        F.sum(when(col(name), col("rows")).otherwise(0)).alias(name)
        for name in ("good", "toxic")
    )

    with stored_steps(docs.sparkSession) as scope:
        tokenized = texts.withColumn(
            "words", optimization_barrier(extract_words(col("text")))
        )
        filter_results = materialize(
            tokenized.select("id", sum(failure_bits, lit(0)).alias("failed"))
        )
        duplicates = _copies(texts, filter_results).withColumn(
            "failed", lit(1 << len(filters))
        )
        combined = (
            filter_results.withColumn("rows", lit(1))
            .unionByName(duplicates.withColumn("rows", lit(0)))
            .groupBy("id")
            .agg(bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
            .select("id.doc_id", "id.part", "failed", "rows")
        )
        return scope.keep(
            join_skewed(combined, label_flags, ["doc_id"], "left")
            .groupBy("part", "failed")
            .agg(F.sum("rows").alias("documents"), *label_counts)
        )


def text_hash(text: Column) -> Column:
    """Hash a text to group duplicate candidates. Collisions affect performance, not correctness."""
    return xxhash64(text)


def _copies(texts: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return the ``id`` of each row whose text also appears under a smaller ``doc_id``.

    Only texts with a repeated hash are compared. Checking against the minimum id is sufficient, so
    the right side of the join is reduced to that id. Large duplicate groups are salted to spread
    the join across tasks.
    """
    repeated_hashes = materialize(
        filter_results.groupBy("id.hash")
        .agg(
            ceil(F.count("*") / _DUPLICATES_PER_SALT).alias("salts"),
            (F.min("id.doc_id") < F.max("id.doc_id")).alias("recurs"),
        )
        .filter("recurs")
        .drop("recurs")
    )
    candidates = materialize(
        join_skewed(texts.select("*", "id.hash"), repeated_hashes, ["hash"])
    )
    canonical_docs = (
        candidates.groupBy("hash", "text", "salts")
        .agg(F.min("id.doc_id").alias("doc_id"))
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    )
    salted = candidates.withColumn("salt", pmod(xxhash64("id.doc_id"), "salts"))
    keys_match = [
        col(f"own.{name}") == col(f"other.{name}") for name in ("hash", "salt", "text")
    ]
    has_smaller_id = col("other.doc_id") < col("own.id.doc_id")
    duplicates = salted.alias("own").join(
        canonical_docs.alias("other"), [*keys_match, has_smaller_id], "left_semi"
    )
    return duplicates.select("id")


def _explode_filter_steps(filter_names: list[str]) -> Column:
    """Generate one row per step of every filter ordering.

    ``own`` is the bit of the step's filter, and ``before`` is the bitmask of the preceding filters.
    """
    bits = {name: 1 << position for position, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": position + 1,
            "own": bits[name],
            "before": sum(bits[previous] for previous in order[:position]),
        }
        for order in permutations(filter_names)
        for position, name in enumerate(order)
    ]
    fields = "filter_order: string, step: int, own: int, before: int"
    return inline(from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>"))


def _evaluate_filter_orders(
    combinations: DataFrame, filter_names: list[str]
) -> DataFrame:
    failed = col("failed")
    fails_step = failed.bitwiseAND(col("own")) != 0
    reaches_step = failed.bitwiseAND(col("before")) == 0
    metrics = {
        "kept": (reaches_step & ~fails_step, "documents"),
        "removed": (reaches_step & fails_step, "documents"),
        "redundant": (~reaches_step & fails_step, "documents"),
        "unique_fails": (failed == col("own"), "documents"),
        "good_lost": (reaches_step & fails_step, "good"),
        "toxic_lost": (reaches_step & fails_step, "toxic"),
    }
    aggregations = (
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in metrics.items()
    )
    return (
        combinations.select("*", _explode_filter_steps(filter_names))
        .groupBy("part", "filter_order", "step", "own")
        .agg(*aggregations)
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
        .drop("own")
    )
