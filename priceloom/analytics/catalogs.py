"""Find campaigns with identical or near-duplicate catalogs.

Identical catalogs are grouped into equivalence classes, and one representative of each is searched.
MinHash LSH generates candidate pairs, which are pruned by catalog size and 1-bit signature distance
in the same stage. Only the remaining pairs are shuffled and verified with an exact overlap count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from priceloom.analytics import overlap
from priceloom.analytics.products import filter_valid_products
from priceloom.functions.numbers import integer_divide
from priceloom.operators.joins import join_skewed
from priceloom.schemas import LISTING_KEY
from priceloom.workspace import materialize

# Two catalogs with a Jaccard similarity of 0.5 collide in at least one band 99.8% of the time.
BANDS = 192
HASHES_PER_BAND = 5

_WORD_BITS = 64
_MAX_STD_DEVIATIONS = 3.5
_CATALOGS_PER_SLICE = 512


def similar_catalogs(
    history: DataFrame,
    min_similarity: float = 0.5,
    min_products: int = 5,
    bands: int = BANDS,
) -> DataFrame:
    """Return campaign pairs whose catalogs have Jaccard similarity of at least ``min_similarity``.

    All reported values are exact. Whether a pair is missed depends only on its two catalogs, and
    identical catalogs are never missed. For thresholds below 0.5, increase ``bands`` to keep false
    negatives rare.
    """
    listings = materialize(
        filter_valid_products(history).select(*LISTING_KEY).distinct()
    )
    classes = materialize(
        overlap.group_identical_catalogs(listings).filter(
            col("products") >= min_products
        )
    )
    representative_listings = join_skewed(
        listings, overlap.get_class_representatives(classes), ["api_id"], "left_semi"
    )
    flagged_listings = overlap.flag_popular_products(
        representative_listings, niche_sellers=1
    )
    # Each catalog is a struct that sorts by size; `sharable` counts products that others also sell.
    catalog_fields = (
        count("*").alias("products"),
        "api_id",
        count_if("popular").alias("sharable"),
    )
    catalogs = flagged_listings.groupBy("api_id").agg(
        struct(*catalog_fields).alias("a")
    )
    eligible_catalogs = catalogs.filter(
        col("a.sharable") / col("a.products") >= min_similarity
    )
    sketches = _build_minhash_sketches(
        join_skewed(flagged_listings, eligible_catalogs, ["api_id"], "left_semi"), bands
    )
    candidate_pairs = _find_candidate_pairs(
        materialize(sketches.join(eligible_catalogs, "api_id")), min_similarity, bands
    )
    similar_pairs = _count_shared_products(
        candidate_pairs.distinct(), flagged_listings
    ).filter(_jaccard_similarity(col("shared")) >= min_similarity)
    duplicate_catalogs = classes.filter(col("api_id") != col("leader"))
    class_pairs = (
        similar_pairs.select("a.api_id", "b.api_id", "shared")
        .union(duplicate_catalogs.select("leader", "leader", "products"))
        .toDF("leader_a", "leader_b", "shared")
        .distinct()
    )
    return _expand_class_pairs(class_pairs, classes)


def _jaccard_similarity(shared_count: Column) -> Column:
    return shared_count / (col("a.products") + col("b.products") - shared_count)


def _build_minhash_sketches(listings: DataFrame, bands: int) -> DataFrame:
    """Compute each catalog's LSH band ``keys`` and pack each MinHash's lowest bit into ``bits``.

    Rows are partitioned by catalog first, so the exploded bands are aggregated before any shuffle.
    """
    hash_indices = range(HASHES_PER_BAND)
    band = col("band")
    minhashes = {
        f"min_{i}": F.min(xxhash64(band, lit(i), "product_id")) for i in hash_indices
    }

    def pack_word(name: str, word_index: int) -> Column:
        bit = call_function("shiftleft", col(name).bitwiseAND(1), band % _WORD_BITS)
        return bit_or(when(integer_divide(band, _WORD_BITS) == word_index, bit))

    signature_words = [
        pack_word(name, n)
        for name in minhashes
        for n in range(math.ceil(bands / _WORD_BITS))
    ]
    return (
        listings.hint("rebalance", "api_id")
        .withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
        .groupBy("api_id", band)
        .agg(*(expr.alias(name) for name, expr in minhashes.items()))
        .groupBy("api_id")
        .agg(
            collect_list(xxhash64(*minhashes)).alias("keys"),
            array(*signature_words).alias("bits"),
        )
    )


def _find_candidate_pairs(
    sketches: DataFrame, min_similarity: float, bands: int
) -> DataFrame:
    """Return candidate pairs of a smaller catalog ``a`` and a larger catalog ``b``.

    Signatures are shuffled only to LSH buckets that can yield a pair. Large buckets are salted into
    slices to limit skew.
    """
    sharable = col("a.sharable")
    products = col("a.products")
    can_match_larger = sharable / (2 * products - sharable) >= min_similarity
    band_keys = sketches.select(
        "api_id", can_match_larger.alias("fits"), explode("keys").alias("key")
    )
    buckets = band_keys.groupBy("key").agg(
        count("*").alias("count"), bool_or("fits").alias("live")
    )
    bucket_members = join_skewed(
        band_keys, buckets.filter("live AND count > 1"), ["key"]
    )
    member_signatures = join_skewed(
        materialize(bucket_members), sketches.drop("keys"), ["api_id"]
    )
    num_slices = ceil(col("count") / _CATALOGS_PER_SLICE)
    smaller = member_signatures.filter("fits").select(
        "key", explode(sequence(lit(0), num_slices - 1)).alias("slice"), "a", "bits"
    )
    larger = member_signatures.select(
        "key", pmod(xxhash64("a"), num_slices), "a", "bits"
    )

    num_bits = bands * HASHES_PER_BAND
    mismatch_prob = (1 - min_similarity) / 2
    max_distance = num_bits * mismatch_prob + _MAX_STD_DEVIATIONS * math.sqrt(
        num_bits * mismatch_prob * (1 - mismatch_prob)
    )
    hamming_distance = sum(
        bit_count(col("bits")[n].bitwiseXOR(col("theirs")[n]))
        for n in range(HASHES_PER_BAND * math.ceil(bands / _WORD_BITS))
    )
    can_reach_threshold = (
        _jaccard_similarity(least("a.sharable", "b.sharable")) >= min_similarity
    )
    return (
        smaller.join(larger.toDF("key", "slice", "b", "theirs"), ["key", "slice"])
        .filter(
            (col("a") < col("b"))
            & can_reach_threshold
            & (hamming_distance <= max_distance)
        )
        .select("a", "b")
    )


def _count_shared_products(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Count each pair's shared products by semi-joining the smaller catalog to the larger one."""
    smaller_listings = join_skewed(
        listings, pairs.withColumn("api_id", col("a.api_id")), ["api_id"]
    )
    lookup_rows = smaller_listings.withColumn("api_id", col("b.api_id"))
    matches = lookup_rows.join(listings, list(LISTING_KEY), "left_semi")
    return matches.groupBy("a", "b").agg(count("*").alias("shared"))


def _expand_class_pairs(class_pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Expand pairs of equivalence classes into pairs of their member campaigns."""
    pairs = class_pairs
    members = classes.select("leader", struct("api_id", "products"))
    for side in ("a", "b"):
        pairs = join_skewed(
            pairs, members.toDF(f"leader_{side}", side), [f"leader_{side}"]
        )
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter(
        (col("leader_a") != col("leader_b")) | (col("a") < col("b"))
    ).select(
        first["api_id"].alias("api_id_a"),
        second["api_id"].alias("api_id_b"),
        first["products"].alias("products_a"),
        second["products"].alias("products_b"),
        col("shared").alias("shared_products"),
        _jaccard_similarity(col("shared")).alias("similarity"),
    )
