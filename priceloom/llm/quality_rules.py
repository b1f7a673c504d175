"""Quality filtering of documents whose statistics are outliers for their language and source.

Two base rules apply first: a document needs enough words, and at most half of them may be in
repeated phrases. Each remaining document gets a feature vector of mean word length and per-word
ratios, transformed so that typical texts are roughly multivariate normal. That distribution is
estimated robustly, and a document is rejected if its Mahalanobis distance is too large.

Length is not a feature, since a long text is not an outlier; it only sets the vector's precision.
Most texts have no symbols or repeated lines, and templated texts are identical in more features.
That does not imply zero variance, since a count measures a rate only to within one occurrence. This
quantization variance is added, which matters for counts near zero and is negligible otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from priceloom.functions.json import optimization_barrier
from priceloom.llm.corpus import document_key, stored_steps, exclude_documents
from priceloom.llm.expressions import WORD_PATTERN, bind, window_hash, extract_words
from priceloom.llm.robust import (
    McdConfig,
    chi_square_quantile,
    fit_mcd,
    invert_covariance,
    shrink_to_pooled,
    squared_mahalanobis,
)
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Counts that enter the feature vector as ratios of the word count.
_RATIO_COUNTS = (
    "n_short_words",
    "n_capital_words",
    "n_nonletter_words",
    "n_symbol_words",
    "n_dup_lines",
    "n_echoes",
)
_DIMENSIONS = 1 + len(_RATIO_COUNTS)
_WORD_SUFFIX_PATTERN = r"[^\x20\x09-\x0D]*"
_PHRASE_WORDS = 3
_MAX_SHORT_WORD_LENGTH = 3
_LOCAL_REPEAT_WINDOW = 50


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the outlier test.

    ``false_alarms`` is the maximum false positive rate on normally distributed data. Beyond about
    ``steady_words``, style varies more than sampling noise, so extra length adds little weight.

    Each language and source pair gets its own estimate, shrunk toward the language estimate. The
    fewer distinct vectors it has, the stronger the shrinkage, which is 50% at ``half_size``.
    Language estimates are in turn shrunk toward the corpus estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-4
    steady_words: int = 250
    half_size: float = 10
    mcd: McdConfig = McdConfig()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``distance`` per row.

    The remaining ``text_statistics`` follow, all computed on the full text. ``distance`` is null if
    a base rule failed, which is always the case for null or empty text. A null language or source
    forms a regular group. Duplicates count once in the estimates and get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    results = _apply_quality_rules(docs, rules)
    leading_cols = (*BASE_COUNTS, "base_failed", "kept", "distance")
    return results.select(
        "key.doc_id", *leading_cols, *results.drop("key", *leading_cols).columns
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Rows with the same id and text count as one document, which is dropped if it is rejected under
    any of its sources.
    """
    return exclude_documents(docs, _apply_quality_rules(docs, rules).filter("NOT kept"))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 for null.

    ``word_chars`` counts code points in words, and ``n_symbols`` those that are symbols.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in three-word phrases that occur at least twice, and ``n_echoes`` counts phrases that
    recur within fifty words. The remaining fields count words that have at most three characters,
    or that contain an uppercase letter, a non-letter or a symbol, respectively.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_words_containing(char_class: str) -> Column:
        return regexp_count(text, lit(char_class + _WORD_SUFFIX_PATTERN))

    def build_counts(words: Column, repeats: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(repeats),
            "n_echoes": _local_repeats(repeats),
            "n_short_words": size(
                F.filter(words, lambda word: F.length(word) <= _MAX_SHORT_WORD_LENGTH)
            ),
            "n_capital_words": count_words_containing(r"\p{Lu}"),
            "n_nonletter_words": count_words_containing(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_symbol_words": count_words_containing(SYMBOL_PATTERN),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_statistics(words: Column) -> Column:
        return bind(
            _find_repeated_phrases(words), lambda repeats: build_counts(words, repeats)
        )

    return bind(extract_words(text), compute_statistics)


def _find_repeated_phrases(words: Column) -> Column:
    """Return the ``hash`` and ``start`` of each phrase that occurs at least twice, sorted by both.

    Sorting the array makes equal phrases adjacent without a shuffle.
    """
    phrases = transform(
        sequence(lit(0), greatest(size(words) - _PHRASE_WORDS, lit(0))),
        lambda start: struct(
            window_hash(words, start, _PHRASE_WORDS).alias("hash"), start.alias("start")
        ),
    )

    def keep_duplicates(sorted_phrases: Column) -> Column:
        return F.filter(
            sorted_phrases,
            lambda phrase, i: (get(sorted_phrases, i - 1)["hash"] == phrase["hash"])
            | (get(sorted_phrases, i + 1)["hash"] == phrase["hash"]),
        )

    return bind(sort_array(phrases), keep_duplicates)


def _count_repeated_words(repeats: Column) -> Column:
    word_positions = transform(
        repeats, lambda phrase: array(*(phrase.start + k for k in range(_PHRASE_WORDS)))
    )
    return size(array_distinct(flatten(word_positions)))


def _local_repeats(repeats: Column) -> Column:
    """Count nearby phrase repeats. Unlike global repeats, their rate does not grow with length."""

    def is_local_repeat(phrase: Column, i: Column) -> Column:
        previous = get(repeats, i - 1)
        return (previous["hash"] == phrase["hash"]) & (
            phrase.start - previous.start <= _LOCAL_REPEAT_WINDOW
        )

    return size(F.filter(repeats, is_local_repeat))


def _observation_columns(rules: QualityRules) -> list[Column]:
    """Return the feature vector (``point``), ``weight`` and quantization variance (``noise``)."""
    n_words = col("n_words")
    counts = [col(name) for name in _RATIO_COUNTS]
    arcsine_ratios = (asin(sqrt(try_divide(count, n_words))) for count in counts)
    quantization_variances = (
        0.25 / (least(count, n_words - count) + 1) for count in counts
    )
    return [
        array(log(try_divide("word_chars", n_words)), *arcsine_ratios).alias("point"),
        (n_words * rules.steady_words / (n_words + rules.steady_words)).alias("weight"),
        array(
            try_divide(n_words, F.pow("word_chars", 2)), *quantization_variances
        ).alias("noise"),
    ]


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    observation_cols = _observation_columns(rules)
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    max_distance = chi_square_quantile(1 - rules.false_alarms, _DIMENSIONS) ** 0.5
    distance = when(~col("base_failed"), sqrt(squared_mahalanobis(_DIMENSIONS)))

    with stored_steps(docs.sparkSession) as steps:
        doc_stats = docs.select(
            document_key(),
            struct("lang", "source").alias("group"),
            inline(array(text_statistics(col("text")))),
        )
        doc_stats = materialize(doc_stats.withColumn("base_failed", base_failed))
        points = (
            doc_stats.filter("NOT base_failed")
            .select("group", *observation_cols)
            .distinct()
        )
        models = materialize(_fit_group_models(materialize(points), rules))
        with_models = join_skewed(
            doc_stats.select("*", *observation_cols), models, ["group"], "left"
        )
        return steps.keep(
            with_models.withColumn("distance", distance).select(
                *doc_stats.drop("group").columns,
                coalesce(col("distance") <= max_distance, lit(False)).alias("kept"),
                "distance",
            )
        )


def _fit_group_models(points: DataFrame, rules: QualityRules) -> DataFrame:
    """Estimate ``center`` and ``precision`` per ``group``, shrunk toward language and corpus."""
    group_keys = [col("group.lang").cast("string"), col("group.source").cast("string")]
    scopes = array(
        *(array(*group_keys[:length]).cast("array<string>") for length in range(3))
    )
    scoped_points = points.withColumn("scope", explode(scopes)).drop("group")
    estimates = materialize(fit_mcd(scoped_points, _DIMENSIONS, rules.mcd))

    group_scopes = (
        points.select("group").distinct().withColumn("scope", explode(scopes))
    )
    estimate = struct(size("scope").alias("level"), "size", "center", "covariance")
    corpus, language, source = (col("estimates")[level] for level in range(3))
    return (
        join_skewed(group_scopes, estimates, ["scope"])
        .groupBy("group")
        .agg(sort_array(collect_list(estimate)).alias("estimates"))
        .withColumn(
            "pooled",
            optimization_barrier(shrink_to_pooled(language, corpus, rules.half_size)),
        )
        .select(
            "group",
            inline(array(shrink_to_pooled(source, col("pooled"), rules.half_size))),
        )
        .select(
            "group", inline(array(invert_covariance(col("center"), col("covariance"))))
        )
        .select("group", "center", "precision")
    )
