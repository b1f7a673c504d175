"""Entity resolution for linked accounts and for products whose ids have changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct

from priceloom.analytics.products import filter_valid_products
from priceloom.operators.accounts import filter_credential_rows
from priceloom.operators.components import connected_components, build_shared_key_edges
from priceloom.operators.joins import join_skewed
from priceloom.schemas import LISTING_KEY
from priceloom.workspace import checkpoint, materialize


def _assign_components(
    members: DataFrame,
    edges: DataFrame,
    node_col: str,
    owner_col: str,
    owner_count_col: str,
) -> DataFrame:
    """Label each node in ``members`` with its connected component's id, size and owner count."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    labeled_members = checkpoint(
        join_skewed(members, components, [node_col], "left").select(
            node_col, owner_col, coalesce("group_id", node_col).alias("group_id")
        )
    )
    group_stats = labeled_members.groupBy("group_id").agg(
        count_distinct(node_col).alias("group_size"),
        count_distinct(owner_col).alias(owner_count_col),
    )
    nodes_with_stats = join_skewed(
        labeled_members.select(node_col, "group_id").distinct(),
        group_stats,
        ["group_id"],
    )
    return nodes_with_stats.select(node_col, "group_id", "group_size", owner_count_col)


def linked_accounts(accounts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared credential."""
    known_accounts = accounts.withColumnRenamed("id", "account_id")
    non_empty_credentials = filter_credential_rows(attributes).filter(
        col("attribute_value") != ""
    )
    account_credentials = join_skewed(
        non_empty_credentials, known_accounts, ["account_id"], "left_semi"
    )
    edges = build_shared_key_edges(
        account_credentials, "account_id", ["attribute_id", "attribute_value"]
    )
    return _assign_components(
        known_accounts, edges, "account_id", "client_id", "tenants"
    )


def product_identities(history: DataFrame) -> DataFrame:
    """Group product ids linked by the marketplace remapping a campaign's offer between them."""
    offers = materialize(
        filter_valid_products(history).select(*LISTING_KEY, "offer_id").distinct()
    )
    offers_with_id = offers.filter(col("offer_id") != "")
    edges = build_shared_key_edges(offers_with_id, "product_id", ["api_id", "offer_id"])
    return _assign_components(offers, edges, "product_id", "api_id", "campaigns")
