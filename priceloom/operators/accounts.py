"""Select the seller accounts to refresh and look up their credentials.

``accounts`` has one row per account, with its tenant (``client_id``) and status. ``attributes``
holds credentials in long format. Several accounts may share an OAuth client id; only the one with
the lowest id is refreshed. The tenant filter is applied before this deduplication, so an account
that is dropped when all tenants are selected may be kept when only its own tenant is.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    forall,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    when,
)

from priceloom.functions.numbers import hash_bucket, integer_divide
from priceloom.marketplace import (
    ACTIVE_STATUS,
    CAMPAIGN_ATTRIBUTE_ID,
    CREDENTIAL_ATTRIBUTES,
    OAUTH_CLIENT_ATTRIBUTE_ID,
)
from priceloom.operators.joins import join_skewed
from priceloom.operators.ordering import BLOCK_WIDTH, add_prefix_sum
from priceloom.workspace import materialize

ALL = "all"
TenantSelector = Literal["all"] | int | Sequence[int]

NUM_ACCOUNT_SLICES = 256
_BLOCK_PREFIX_LENGTH = 6


def tenant_filter(selector: TenantSelector) -> Column:
    """Match all tenants, one tenant or a list of them. Any other selector matches no rows."""
    match selector:
        case "all":
            return lit(True)
        case int():
            return col("client_id") == int(selector)
        case [*tenants]:
            return col("client_id").isin(tenants)
    return lit(False)


def filter_credential_rows(
    attributes: DataFrame, attribute_ids: Mapping[str, int] = CREDENTIAL_ATTRIBUTES
) -> DataFrame:
    """Return the attribute rows that hold credentials."""
    credential_rows = attributes.filter(
        col("attribute_id").isin(*attribute_ids.values())
    )
    return credential_rows.select("account_id", "attribute_id", "attribute_value")


def get_attribute_values(
    attributes: DataFrame, attribute_id: int, output_col: str
) -> DataFrame:
    """Return each account's distinct non-null values of one attribute as ``output_col``."""
    value = col("attribute_value")
    matching_rows = attributes.filter(
        (col("attribute_id") == attribute_id) & value.isNotNull()
    )
    return matching_rows.select("account_id", value.alias(output_col)).distinct()


def pivot_credentials(
    attributes: DataFrame, attribute_ids: Mapping[str, int] = CREDENTIAL_ATTRIBUTES
) -> DataFrame:
    """Pivot to one row per account, with each credential's maximum value and a ``complete`` flag."""
    credential_cols = [
        F.max(when(col("attribute_id") == attribute_id, col("attribute_value"))).alias(
            name
        )
        for name, attribute_id in attribute_ids.items()
    ]
    is_complete = forall(array(*attribute_ids), lambda value: value.isNotNull())
    pivoted = (
        filter_credential_rows(attributes, attribute_ids)
        .groupBy("account_id")
        .agg(*credential_cols)
    )
    return pivoted.withColumn("complete", is_complete)


def get_account_campaigns(attributes: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``campaign_id`` for every account that has a campaign."""
    campaigns = pivot_credentials(attributes, {"campaign_id": CAMPAIGN_ATTRIBUTE_ID})
    return campaigns.filter("complete").drop("complete")


def get_active_campaigns(accounts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the result of ``get_account_campaigns`` for active accounts only."""
    active_accounts = accounts.filter(col("status_1") == ACTIVE_STATUS).select(
        col("id").alias("account_id")
    )
    return get_account_campaigns(attributes).join(
        active_accounts, "account_id", "left_semi"
    )


def get_oauth_claims(
    accounts: DataFrame, attributes: DataFrame, selector: TenantSelector = ALL
) -> DataFrame:
    """Return one row per active account and OAuth client id (``claim``) for the selected tenants."""
    active_accounts = accounts.filter(
        (col("status_1") == ACTIVE_STATUS) & tenant_filter(selector)
    )
    return get_attribute_values(attributes, OAUTH_CLIENT_ATTRIBUTE_ID, "claim").join(
        active_accounts.select(col("id").alias("account_id"), "client_id"), "account_id"
    )


def deduplicate_oauth_accounts(claims: DataFrame) -> DataFrame:
    """Keep the account with the lowest id per OAuth client id, along with its tenant."""
    selected_accounts = claims.groupBy("claim").agg(
        F.min("account_id").alias("account_id"),
        min_by("client_id", "account_id").alias("client_id"),
    )
    return selected_accounts.drop("claim").distinct()


def resolve_accounts(
    accounts: DataFrame, attributes: DataFrame, selector: TenantSelector = ALL
) -> DataFrame:
    """Return the accounts to refresh for ``selector``, with their credentials as columns."""
    selected_accounts = deduplicate_oauth_accounts(
        get_oauth_claims(accounts, attributes, selector)
    )
    return selected_accounts.join(pivot_credentials(attributes), "account_id")


def cross_join_accounts(refreshes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cross join ``refreshes`` (runs or requests) with ``accounts``.

    Accounts are hashed into slices and every refresh is replicated to each slice, so neither side
    has to fit in a single task. Every pair the join generates is a row of the result.
    """
    slice_ids = explode(sequence(lit(0), lit(NUM_ACCOUNT_SLICES - 1)))
    sliced_accounts = accounts.withColumn(
        "_slice", hash_bucket(NUM_ACCOUNT_SLICES, "account_id")
    )
    return (
        refreshes.withColumn("_slice", slice_ids)
        .join(sliced_accounts, "_slice")
        .drop("_slice")
    )


def get_sorted_credential_rows(
    accounts: DataFrame, attributes: DataFrame, selector: TenantSelector = ALL
) -> DataFrame:
    """Return the selected accounts' raw credential rows with their ``position`` in sort order.

    Only per-account row counts are materialized, never the credentials themselves.
    """
    selected_accounts = deduplicate_oauth_accounts(
        get_oauth_claims(accounts, attributes, selector)
    )
    credentials = join_skewed(
        filter_credential_rows(attributes),
        selected_accounts,
        ["account_id"],
        "left_semi",
    )
    count = col("count")
    account_key = ["account_id"]
    sort_cols = ["attribute_id", "attribute_value"]
    row_counts = materialize(credentials.groupBy(*account_key).count())
    account_block = integer_divide(col("account_id"), BLOCK_WIDTH)
    account_starts = add_prefix_sum(
        row_counts, "start", count, keys=[], order=account_key, block=account_block
    )

    value_counts = credentials.groupBy(*credentials.columns).count()
    prefix_block = struct(
        "attribute_id", substring("attribute_value", 1, _BLOCK_PREFIX_LENGTH)
    )
    with_offsets = add_prefix_sum(
        value_counts,
        "offset",
        count,
        keys=account_key,
        order=sort_cols,
        block=prefix_block,
    )
    first_position = col("start") + col("offset")
    position = explode(sequence(first_position, first_position + count - 1)).alias(
        "position"
    )
    return join_skewed(with_offsets, account_starts.drop("count"), account_key).select(
        position, *credentials.columns
    )


def audit_selection(accounts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Report why the daily run does or does not refresh each account."""
    claims = get_oauth_claims(accounts, attributes)
    claim_holders = claims.groupBy("claim").agg(F.min("account_id").alias("holder"))
    shadow_status = (
        join_skewed(claims, claim_holders, ["claim"])
        .groupBy("account_id")
        .agg(
            when(F.max("holder") < col("account_id"), F.min("holder")).alias(
                "shadowed_by"
            )
        )
    )
    verdict = (
        when(~col("status_1").eqNullSafe(ACTIVE_STATUS), "inactive")
        .when(col("oauth_client_id").isNull(), "no_oauth_id")
        .when(col("shadowed_by").isNotNull(), "shadowed")
        .when(~col("complete"), "incomplete_credentials")
        .otherwise("refreshed")
    )
    audit_df = (
        accounts.withColumnRenamed("id", "account_id")
        .join(pivot_credentials(attributes), "account_id", "left")
        .join(shadow_status, "account_id", "left")
        .select(
            "account_id",
            "client_id",
            verdict.alias("verdict"),
            "shadowed_by",
            "campaign_id",
        )
    )
    is_refreshed = col("verdict") == "refreshed"
    shared_campaigns = (
        audit_df.filter(is_refreshed)
        .groupBy("campaign_id")
        .count()
        .filter(col("count") > 1)
    )
    return join_skewed(audit_df, shared_campaigns, ["campaign_id"], "left").select(
        *audit_df.columns,
        (is_refreshed & col("count").isNotNull()).alias("shares_campaign"),
    )
