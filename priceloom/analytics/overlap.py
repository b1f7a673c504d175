"""Catalog overlap for niche products, which have few enough sellers for a cheap self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from priceloom.operators.joins import join_skewed
from priceloom.workspace import materialize

# A niche product has at most this many sellers; all other products are popular.
MAX_NICHE_SELLERS = 32


def flag_popular_products(
    listings: DataFrame, niche_sellers: int = MAX_NICHE_SELLERS
) -> DataFrame:
    """Flag whether each listing's product is ``popular``, and materialize the result."""
    listings = materialize(listings)
    popular_products = (
        listings.groupBy("product_id").count().filter(col("count") > niche_sellers)
    )
    joined = join_skewed(listings, popular_products, ["product_id"], "left")
    return materialize(
        joined.withColumn("popular", col("count").isNotNull()).drop("count")
    )


def count_niche_overlaps(flagged_listings: DataFrame) -> DataFrame:
    """Count the ``shared`` niche products for each ordered pair of campaigns that has any."""
    niche = flagged_listings.filter(~col("popular"))
    rivals = niche.select("product_id", col("api_id").alias("rival_api_id"))
    pairs = niche.join(rivals, "product_id").filter(
        col("api_id") != col("rival_api_id")
    )
    return pairs.groupBy("api_id", "rival_api_id").agg(count("*").alias("shared"))


def group_identical_catalogs(listings: DataFrame) -> DataFrame:
    """Return each campaign's number of ``products`` and the ``leader`` of its equivalence class.

    Campaigns with the same product set form a class. Sets are compared by a 128-bit fingerprint,
    so none is ever collected into one row, and duplicate catalogs only need to be searched once.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "product_id")) for seed in (1, 2))
    fingerprints = listings.groupBy("api_id").agg(
        count("*").alias("products"), concat_ws(":", *hashes).alias("fingerprint")
    )
    leaders = fingerprints.groupBy("products", "fingerprint").agg(
        F.min("api_id").alias("leader")
    )
    return join_skewed(fingerprints, leaders, ["products", "fingerprint"]).drop(
        "fingerprint"
    )


def get_class_representatives(catalog_classes: DataFrame) -> DataFrame:
    """Return one row per equivalence class: the campaign with the lowest ID."""
    return catalog_classes.filter(col("api_id") == col("leader"))
