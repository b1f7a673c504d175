"""Detect benchmark items in documents using MinHash containment, in pure Spark SQL.

Each text is represented by its set of distinct word shingles. Words are lowercased runs of letters
and digits, so matching ignores case, punctuation and spacing. In scripts written without spaces,
each character is a word. An item with fewer words than the shingle width becomes a single narrower
shingle, and documents are then also shingled at that width. An item has leaked into a document if
the document contains at least ``threshold`` of the item's shingles.

A short item has low similarity to a long document that contains it, so signatures are matched on
containment: each of an item's lowest hashes appears in the document with a probability equal to the
containment, regardless of document length. As in LSH Ensemble (Zhu et al., VLDB 2016), the index is
partitioned by set size, and each partition's bounds determine its signature length, its required
number of matches, and the maximum hash included in document sketches. Candidates are then verified
against the full shingle sets.

Boilerplate, such as the stem of a multiple-choice question, would make every document containing it
a candidate for all items that share it. Shingles shared between items are therefore ranked last in
a signature, and are omitted if the item's unique shingles are enough to guarantee detection.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    lower,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from priceloom.functions.json import optimization_barrier
from priceloom.llm.corpus import select_keyed_texts, stored_steps, exclude_documents
from priceloom.llm.expressions import (
    bind,
    to_exact_fraction,
    min_count_for_ratio,
    window_hash,
    extract_words,
)
from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize, write_with_metrics

# Unicode ranges for Thai, Lao, Myanmar, Khmer, kana and Han characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)
_SIZE_PARTITIONS = 31
_MIN_INT64 = -(2**63)
_BLOOM_FILTER_PROBES = 4
_BITS_PER_PROBE = 6


@dataclass(frozen=True)
class ContainmentSearch:
    """Configuration for the containment search.

    ``miss_rate`` bounds the false negative rate for items whose containment equals the threshold.

    An index of up to ``broadcast_hashes`` entries is broadcast, so documents are searched without a
    shuffle. A larger index uses a shuffle join, with the same result. In that case a Bloom filter
    of at most ``filter_words`` 64-bit words is broadcast, and only hashes that pass it are
    shuffled: by default about 1% of uncontaminated text at ten million index entries.
    """

    threshold: float = 0.5
    width: int = 5
    miss_rate: float = 1e-9
    broadcast_hashes: int = 2_000_000
    filter_words: int = 2**21

    def tuning(self, partition: int) -> tuple[int, int]:
        """Return the signature length and required matches for a size partition.

        The partition covers set sizes from ``2 ** partition`` up to twice that. Only a bounded
        number of a leaked item's hashes can be missing from the document, so a signature just
        longer than that bound has no false negatives. For large items, a shorter signature already
        meets ``miss_rate``.
        """
        threshold = to_exact_fraction(self.threshold)
        min_size = 2**partition
        max_size = 2 ** (partition + 1) - 1
        min_matches = min(2, math.ceil(threshold * min_size))
        full_recall_length = max_size - math.ceil(threshold * max_size) + min_matches
        length = min_matches
        while (
            length < full_recall_length
            and _binomial_lower_tail(min_matches, length, threshold) > self.miss_rate
        ):
            length += 1
        return length, min_matches


def find_leaks(
    docs: DataFrame, items: DataFrame, config: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Return one row per document and benchmark item with containment at or above the threshold.

    ``items`` must have ``item_id`` and ``text`` columns. The output columns are ``doc_id``,
    ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``.

    Texts are never truncated, and a single-word item matches every document containing that word.
    A null text or one without words matches nothing. Rows are deduplicated by id and text, null ids
    are passed through, extra columns are ignored, and no rows are returned if either input is empty.
    """
    leaks = _match_leaked_items(docs, items, config)
    return leaks.select("key.doc_id", *leaks.drop("key").columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, _match_leaked_items(docs, items, config))


def shingle_set(words: Column, widths: Sequence[int]) -> Column:
    """Return the distinct 64-bit shingle hashes for all ``widths``.

    A non-empty text with fewer words than a width is hashed as a single shingle.
    """

    def hash_shingles(width: int) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
        return transform(starts, lambda start: window_hash(words, start, width))

    hashes = array_distinct(concat(*map(hash_shingles, widths)))
    return when(F.size(words) > 0, hashes).otherwise(array().cast("array<bigint>"))


def _binomial_lower_tail(
    min_successes: int, trials: int, probability: Fraction
) -> float:
    p = float(probability)
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(min_successes)
    )


def _lowercase_words() -> Column:
    return extract_words(lower("text"), _WORD_PATTERN)


def _with_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace the ``text`` column with its ``shingles``."""
    shingles = bind(_lowercase_words(), lambda words: shingle_set(words, widths))
    return df.withColumn("shingles", optimization_barrier(shingles)).drop("text")


def _build_item_shingles(items: DataFrame, width: int) -> tuple[DataFrame, list[int]]:
    """Return each ``item`` with its shingle set (``wanted``), and the distinct shingle widths."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    words = col("words")
    item_shingles, metrics = write_with_metrics(
        items.select(item_key, "text")
        .distinct()
        .withColumn("words", optimization_barrier(_lowercase_words()))
        .filter(F.size(words) > 0)
        .select(
            "item",
            shingle_set(words, [width]).alias("wanted"),
            least(F.size(words), lit(width)).alias("width"),
        ),
        widths=collect_set("width"),
    )
    return item_shingles.drop("width"), sorted(metrics["widths"]) or [width]


def _match_leaked_items(
    docs: DataFrame, items: DataFrame, config: ContainmentSearch
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with stored_steps(docs.sparkSession) as scope:
        item_shingles, widths = _build_item_shingles(items, config.width)
        index = materialize(_build_signature_index(item_shingles, config))
        candidates = materialize(
            _find_candidates(_with_shingles(texts, widths), index, config)
        )

        candidate_docs = join_skewed(
            texts, candidates.select("key"), ["key"], "left_semi"
        )
        doc_shingles = _with_shingles(candidate_docs.dropDuplicates(["key"]), widths)
        pairs = join_skewed(
            join_skewed(candidates, item_shingles, ["item"]), doc_shingles, ["key"]
        )
        item_size = col("item_shingles")
        shared_count = col("shared_shingles")
        overlaps = pairs.select(
            "key",
            "item.item_id",
            F.size("wanted").cast("bigint").alias("item_shingles"),
            F.size(array_intersect("shingles", "wanted"))
            .cast("bigint")
            .alias("shared_shingles"),
        )
        leaks = overlaps.filter(
            shared_count
            >= min_count_for_ratio(item_size, to_exact_fraction(config.threshold))
        )
        return scope.keep(leaks.withColumn("containment", shared_count / item_size))


def _build_signature_index(
    item_shingles: DataFrame, config: ContainmentSearch
) -> DataFrame:
    """Return one row per ``item`` and signature ``hash``, with the required matches in ``needed``.

    Ranking shared shingles last means a signature is no longer a random sample. Such a signature
    uses the length that guarantees no false negatives, and requires only as many matches as the
    item's unique shingles allow.
    """
    lengths, min_matches = zip(*map(config.tuning, range(_SIZE_PARTITIONS)))
    size, partition, unique_count, needed = map(
        col, ("size", "partition", "own", "needed")
    )
    max_missing = size - min_count_for_ratio(size, to_exact_fraction(config.threshold))
    full_recall_length = max_missing + needed
    signature_length = least(
        full_recall_length, when(unique_count == size, lit(list(lengths))[partition])
    )
    required_matches = greatest(
        least(lit(list(min_matches))[partition], unique_count - max_missing), lit(1)
    )
    item_window = Window.partitionBy("item")

    item_hashes = item_shingles.select("item", F.size("wanted"), explode("wanted"))
    item_hashes = item_hashes.toDF("item", "size", "hash")
    shared_hashes = item_hashes.groupBy("hash").count().filter(col("count") > 1)
    return (
        join_skewed(item_hashes, shared_hashes, ["hash"], "left")
        .withColumn("own", count_if(isnull("count")).over(item_window))
        .withColumn("rank", row_number().over(item_window.orderBy("count", "hash")))
        .withColumn("partition", F.length(F.bin(size)) - 1)
        .withColumn("needed", required_matches)
        .filter(col("rank") <= signature_length)
        .select("item", "partition", "needed", "hash")
    )


def _find_candidates(
    doc_shingles: DataFrame, index: DataFrame, config: ContainmentSearch
) -> DataFrame:
    """Return the ``key`` and ``item`` pairs whose sketch and signature share enough hashes."""
    partition_stats = (
        index.groupBy("partition").agg(F.max("hash"), count("*")).collect()
    )
    threshold = to_exact_fraction(config.threshold)
    # Sketch a document only for partitions whose smallest items it is large enough to match.
    hash_upper_bounds = [
        when(F.size("shingles") >= math.ceil(threshold * 2**partition), lit(max_hash))
        for partition, max_hash, _ in partition_stats
    ]
    sketches = (
        doc_shingles.withColumn(
            "ceiling", array_max(array(lit(_MIN_INT64), *hash_upper_bounds))
        )
        .select("key", "ceiling", explode_outer("shingles").alias("hash"))
        .filter(col("hash") <= col("ceiling"))
        .drop("ceiling")
    )
    if (
        sum(entry_count for _, _, entry_count in partition_stats)
        <= config.broadcast_hashes
    ):
        matches = sketches.join(broadcast(index), "hash")
    else:
        matches = join_skewed(
            _apply_bloom_filter(sketches, index, config.filter_words), index, ["hash"]
        )
    match_counts = matches.groupBy("key", "item", "needed").count()
    return match_counts.filter(col("count") >= col("needed")).select("key", "item")


def _apply_bloom_filter(
    sketches: DataFrame, index: DataFrame, filter_words: int
) -> DataFrame:
    """Keep rows whose ``hash`` is in the index, plus a few false positives, without shuffling them.

    The Bloom filter is a table with one row per 64-bit word. Each hash sets all its bits in one word.
    """
    *probes, high_bits = (
        shiftrightunsigned("hash", _BITS_PER_PROBE * n)
        for n in range(_BLOOM_FILTER_PROBES + 1)
    )
    one = lit(1).cast("bigint")
    word_index = pmod(high_bits, filter_words).alias("word")
    bits = (
        call_function("shiftleft", one, pmod(probe, 64).cast("int")) for probe in probes
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = index.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed = sketches.select("*", word_index).join(broadcast(bloom_filter), "word")
    return probed.filter(col("bits").bitwiseAND(mask) == mask).select(*sketches.columns)
