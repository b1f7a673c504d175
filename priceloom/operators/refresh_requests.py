"""Validate on-demand refresh requests and resolve them to accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    forall,
    schema_of_variant,
    sort_array,
    transform,
    when,
)

from priceloom.functions.json import optimization_barrier, parse_object_sql
from priceloom.functions.numbers import hash_bucket
from priceloom.operators.accounts import (
    NUM_ACCOUNT_SLICES,
    ALL,
    cross_join_accounts,
    get_oauth_claims,
    pivot_credentials,
    deduplicate_oauth_accounts,
)
from priceloom.operators.joins import join_skewed

INVALID_MODE = "invalid"


def _parse_tenant_id(value: Column) -> Column:
    """Parse a JSON integer or digit string as a ``BIGINT``; return null for anything else."""
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    is_valid_id = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return when(is_valid_id, text.try_cast("bigint"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``mode``, ``client_ids`` and ``reason`` columns. Supports streaming DataFrames.

    ``mode`` is ``all``, ``one``, ``list`` or ``invalid``. Only invalid requests have a ``reason``.
    """
    selector = col("_body.client_id")
    single_id = _parse_tenant_id(selector)
    id_list = transform(selector.try_cast("array<variant>"), _parse_tenant_id)
    mode = (
        when(selector.try_cast("string") == ALL, ALL)
        .when(single_id.isNotNull(), "one")
        .when(forall(id_list, lambda tenant_id: tenant_id.isNotNull()), "list")
        .otherwise(INVALID_MODE)
    )
    client_ids = when(col("mode") == "one", array(single_id)).when(
        col("mode") == "list", sort_array(array_distinct(id_list))
    )
    # Parse as STRING: as a VARIANT, an object with duplicate keys would appear to be missing.
    has_client_id = expr(
        parse_object_sql("body", "client_id: STRING", "parsed.client_id IS NOT NULL")
    )
    reason = (
        when(col("mode") != INVALID_MODE, None)
        .when(col("_body").isNull(), "malformed_body")
        .when(has_client_id, "bad_client_id")
        .otherwise("missing_client_id")
    )
    parsed_body = expr(parse_object_sql("body", "client_id: VARIANT"))
    return (
        requests.withColumn("_body", optimization_barrier(parsed_body))
        .withColumn("mode", mode)
        .withColumns({"client_ids": client_ids, "reason": reason})
        .drop("_body")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and apply ``parse_requests``."""
    return parse_requests(requests.dropDuplicates(["request_id"]))


def refused_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their body and reason, so callers can correct them."""
    invalid_requests = validated_requests.filter(col("mode") == INVALID_MODE)
    return invalid_requests.select("request_id", "received_at", "body", "reason")


def _resolve_named_tenant_requests(
    validated_requests: DataFrame, claims: DataFrame
) -> DataFrame:
    """Resolve requests that name tenants, keeping the lowest account ID per OAuth claim.

    Accounts are deduplicated once per tenant, so each request only deduplicates across tenants.
    The join is salted by ``slice`` to spread a large, frequently requested tenant over many tasks.
    """
    min_account_id = F.min("account_id").alias("account_id")
    request_tenants = validated_requests.select(
        "request_id", "received_at", explode("client_ids").alias("client_id")
    )
    tenant_accounts = claims.groupBy("client_id", "claim").agg(min_account_id)
    salted_accounts = tenant_accounts.withColumn(
        "slice", hash_bucket(NUM_ACCOUNT_SLICES, "claim")
    )
    return (
        join_skewed(
            request_tenants,
            salted_accounts.select("client_id", "slice").distinct(),
            ["client_id"],
        )
        .join(salted_accounts, ["client_id", "slice"])
        .groupBy("request_id", "received_at", "claim")
        .agg(min_account_id)
        .drop("claim")
        .distinct()
    )


def _resolve_all_tenant_requests(
    validated_requests: DataFrame, claims: DataFrame
) -> DataFrame:
    """Deduplicate accounts once across all tenants and cross join them with ``all`` requests."""
    all_mode_requests = validated_requests.filter(col("mode") == ALL).select(
        "request_id", "received_at"
    )
    return cross_join_accounts(
        all_mode_requests, deduplicate_oauth_accounts(claims).select("account_id")
    )


def resolve_requests(
    validated_requests: DataFrame, accounts: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per valid request and account to refresh, excluding tokens."""
    claims = get_oauth_claims(accounts, attributes)
    request_accounts = _resolve_named_tenant_requests(
        validated_requests, claims
    ).unionByName(_resolve_all_tenant_requests(validated_requests, claims))
    return join_skewed(
        request_accounts, pivot_credentials(attributes), ["account_id"]
    ).select(
        "request_id",
        "received_at",
        "account_id",
        "oauth_client_id",
        "campaign_id",
        "complete",
    )
