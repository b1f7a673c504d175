"""Find each campaign's exact top competitors without a quadratic self-join on popular products.

A top competitor either shares a niche product, and such pairs are few enough to enumerate, or ranks
among the top by popular products alone. Two optimizations keep the second search small:

* Campaigns with the same popular products form an equivalence class, and only its representative
  (``leader``) is searched.
* A class's top products (``staples``) are its few most widely sold ones. Competitors that share
  only the same subset of them tie, and ties are broken by lowest id. Only the lowest few ids per
  subset can therefore qualify, so top products need not be joined with each other.

Overlap on the remaining popular products is counted in tiles, each pairing two hash blocks of
classes. A tile receives each product's sellers as two short arrays and returns only the top pairs,
so a product is shuffled once per pair of blocks that sell it instead of once per pair of sellers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    getbit,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from priceloom.analytics import overlap
from priceloom.analytics.products import filter_valid_products
from priceloom.functions.numbers import hash_bucket
from priceloom.operators.history import latest_prices
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.ordering import top_n_per_group
from priceloom.schemas import LISTING_KEY
from priceloom.workspace import materialize

_PAIR_KEYS = ("api_id", "rival_api_id")
_CLASS_PAIR_KEYS = ("leader", "rival_leader")
_CLASSES_PER_BLOCK = 256


def top_competitors(
    history: DataFrame,
    count: int = 5,
    niche_sellers: int = overlap.MAX_NICHE_SELLERS,
    max_staples: int = 8,
) -> DataFrame:
    """Return each campaign's top ``count`` competitors by number of shared products.

    Each row also counts the shared products that the competitor prices lower and higher.
    ``niche_sellers`` and ``max_staples`` only shift work between the searches and do not affect
    the result.
    """
    current_prices = latest_prices(filter_valid_products(history)).select(
        *LISTING_KEY, "price"
    )
    listings = overlap.flag_popular_products(current_prices, niche_sellers)
    pairs = overlap.count_niche_overlaps(listings)
    popular_listings = listings.filter("popular")
    if not popular_listings.isEmpty():
        pairs = _add_popular_overlaps(
            materialize(pairs), popular_listings, count, max_staples
        )
    return _compare_prices(
        _top_competitors(pairs, "api_id", count), listings.drop("popular")
    )


def _top_competitors(
    pairs: DataFrame, group_col: str, count: int, rival: str = "rival_api_id"
) -> DataFrame:
    return top_n_per_group(pairs, [group_col], [desc("shared"), rival], count)


def _add_popular_overlaps(
    niche_pairs: DataFrame, popular_listings: DataFrame, count: int, max_staples: int
) -> DataFrame:
    """Return the niche pairs with their total overlap, plus the top pairs by popular products."""
    classes = materialize(overlap.group_identical_catalogs(popular_listings))
    for member_col, representative_col in zip(_PAIR_KEYS, _CLASS_PAIR_KEYS):
        class_lookup = classes.select("api_id", "leader").toDF(
            member_col, representative_col
        )
        niche_pairs = join_skewed(niche_pairs, class_lookup, [member_col], "left")

    class_pairs = _compute_class_overlaps(
        popular_listings, classes, niche_pairs, count, max_staples
    )
    popular_overlaps = class_pairs.withColumnRenamed("shared", "extra")
    total_overlaps = join_skewed(
        niche_pairs, popular_overlaps, _CLASS_PAIR_KEYS, "left"
    ).select(*_PAIR_KEYS, (col("shared") + zeroifnull("extra")).alias("shared"))
    candidates = total_overlaps.unionByName(
        _expand_to_campaigns(class_pairs, classes, count)
    )
    return candidates.groupBy(*_PAIR_KEYS).agg(F.max("shared").alias("shared"))


def _compute_class_overlaps(
    popular_listings: DataFrame,
    classes: DataFrame,
    wanted: DataFrame,
    count: int,
    max_staples: int,
) -> DataFrame:
    """Count shared popular products for the top candidate class pairs and those in ``wanted``."""
    representatives = overlap.get_class_representatives(classes)
    listings = materialize(
        join_skewed(
            popular_listings.select(*LISTING_KEY),
            representatives,
            ["api_id"],
            "left_semi",
        )
    )
    top_products = materialize(_get_top_products(listings, max_staples))
    wanted = wanted.select(*_CLASS_PAIR_KEYS).toDF(*_PAIR_KEYS).distinct()
    tiles = _build_tiles(
        listings, top_products, _join_top_products(wanted, top_products)
    )
    top_product_pairs = _join_top_products(
        _pair_by_top_products(top_products, count).distinct(), top_products
    )
    candidates = union_all(
        _top_competitors_per_tile(tiles, count, max_staples),
        top_product_pairs.select(
            *_pair_id_columns(), _count_shared_top_products(max_staples).alias("shared")
        ),
        representatives.select("api_id", "leader", "products").toDF(
            *_PAIR_KEYS, "shared"
        ),
    )
    # A pair found only through top products may be undercounted, but then other pairs outrank it.
    overlaps = candidates.groupBy(*_PAIR_KEYS).agg(F.max("shared"))
    return materialize(overlaps.toDF(*_CLASS_PAIR_KEYS, "shared"))


def _get_top_products(listings: DataFrame, max_staples: int) -> DataFrame:
    with_seller_counts = join_skewed(
        listings, listings.groupBy("product_id").count(), ["product_id"]
    )
    return (
        top_n_per_group(
            with_seller_counts, ["api_id"], [desc("count"), "product_id"], max_staples
        )
        .groupBy("api_id")
        .agg(sort_array(collect_list("product_id")).alias("staples"))
    )


def _join_top_products(pairs: DataFrame, top_products: DataFrame) -> DataFrame:
    """Return each pair as ``own`` and ``rival`` structs of ``api_id`` and ``staples``."""
    top_product_lookup = top_products.select("api_id", struct("api_id", "staples"))
    for id_col, side in zip(_PAIR_KEYS, ("own", "rival")):
        pairs = join_skewed(pairs, top_product_lookup.toDF(id_col, side), [id_col])
    return pairs.select("own", "rival")


def _pair_id_columns() -> list[Column]:
    return [
        col(f"{side}.api_id").alias(id_col)
        for id_col, side in zip(_PAIR_KEYS, ("own", "rival"))
    ]


def _count_shared_top_products(max_staples: int) -> Column:
    match_flags = (
        array_contains("rival.staples", get("own.staples", i))
        for i in range(max_staples)
    )
    return sum(zeroifnull(flag.cast("bigint")) for flag in match_flags)


def _build_tiles(
    listings: DataFrame, top_products: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Collect the ``sellers`` and ``rivals`` arrays for each block pair and product.

    A product is skipped where it is a top product on both sides. Each pair in ``wanted`` is added
    as a row with a null ``product_id``.
    """
    num_blocks = top_products.count() // _CLASSES_PER_BLOCK + 1
    is_top_product = array_contains("staples", col("product_id")).alias("staple")
    seller_lists = materialize(
        join_skewed(listings, top_products, ["api_id"])
        .groupBy(
            "product_id",
            is_top_product,
            hash_bucket(num_blocks, "api_id").alias("block"),
        )
        .agg(collect_list(struct("api_id", "staples")).alias("sellers"))
    )
    competitor_lists = seller_lists.toDF(
        "product_id", "rival_staple", "rival_block", "rivals"
    )
    product_rows = join_skewed(seller_lists, competitor_lists, ["product_id"]).filter(
        "NOT (staple AND rival_staple)"
    )
    wanted_rows = wanted.select(
        hash_bucket(num_blocks, "own.api_id").alias("block"),
        hash_bucket(num_blocks, "rival.api_id").alias("rival_block"),
        array("own").alias("sellers"),
        array("rival").alias("rivals"),
    )
    # Set the partition count explicitly so AQE does not coalesce this small but compute-heavy data.
    num_partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return union_all(product_rows, wanted_rows).repartition(
        num_partitions, "block", "rival_block"
    )


def _top_competitors_per_tile(
    tiles: DataFrame, count: int, max_staples: int
) -> DataFrame:
    """Return the top pairs from each tile.

    Each pair belongs to a single tile, so it is fully counted and ranked before the next shuffle.
    """
    pairs = (
        tiles.withColumn("own", explode("sellers"))
        .withColumn("rival", explode("rivals"))
        .groupBy("block", "rival_block", *_pair_id_columns())
        .agg(
            (
                F.count("product_id") + F.max(_count_shared_top_products(max_staples))
            ).alias("shared"),
            bool_or(isnull("product_id")).alias("wanted"),
        )
    )
    # Rank each `wanted` pair in its own group so that it always passes the top-N filter.
    with_rank_group = pairs.withColumn(
        "apart", when(col("wanted"), col("rival_api_id"))
    )
    top_pairs = top_n_per_group(
        with_rank_group,
        ["api_id", "apart"],
        [desc("shared"), "rival_api_id"],
        count + 1,
    )
    return top_pairs.select(*_PAIR_KEYS, "shared")


def _pair_by_top_products(top_products: DataFrame, count: int) -> DataFrame:
    """Pair each representative with the lowest ids sharing each non-empty top-product subset."""
    masks = sequence(lit(1), F.pow(2, array_size("staples")).cast("int") - 1)
    subset = F.filter("staples", lambda _, index: getbit("mask", index) == 1)
    subsets = top_products.withColumn("mask", explode(masks)).select(
        "api_id", subset.alias("subset")
    )
    lowest_ids = top_n_per_group(subsets, ["subset"], ["api_id"], count + 1)
    competitors = lowest_ids.select("subset", col("api_id").alias("rival_api_id"))
    return join_skewed(subsets, competitors, ["subset"]).drop("subset")


def _expand_to_campaigns(
    class_pairs: DataFrame, classes: DataFrame, count: int
) -> DataFrame:
    """Expand class pairs into campaign pairs.

    Each ranking keeps ``count + 1`` rows because self-pairs are removed at the end.
    """
    lowest_id_members = top_n_per_group(
        classes, ["leader"], ["api_id"], count + 1
    ).select(col("leader").alias("rival_leader"), col("api_id").alias("rival_api_id"))
    top_class_pairs = _top_competitors(
        class_pairs, "leader", count + 1, rival="rival_leader"
    )
    candidates = join_skewed(top_class_pairs, lowest_id_members, ["rival_leader"])
    pairs = join_skewed(
        classes, _top_competitors(candidates, "leader", count + 1), ["leader"]
    )
    return pairs.filter(col("api_id") != col("rival_api_id")).select(
        *_PAIR_KEYS, "shared"
    )


def _compare_prices(competitors: DataFrame, listings: DataFrame) -> DataFrame:
    competitor_listings = listings.withColumnsRenamed(
        {"api_id": "rival_api_id", "price": "rival_price"}
    )
    return (
        join_skewed(listings, competitors, ["api_id"])
        .join(competitor_listings, ["rival_api_id", "product_id"])
        .groupBy("api_id", "place", "rival_api_id")
        .agg(
            F.count("*").alias("shared_products"),
            count_if(col("rival_price") < col("price")).alias("rival_cheaper"),
            count_if(col("rival_price") > col("price")).alias("rival_dearer"),
        )
    )
