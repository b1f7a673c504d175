"""Queries for account selection, refresh requests and links between accounts."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import identity, service_levels
from priceloom.operators import accounts, refresh_requests
from priceloom.operators.accounts import ALL, TenantSelector
from priceloom.plans.refresh import RefreshStore
from priceloom.sources.tables import SourceTables
from priceloom.workspace import checkpoint, resolve_output_dir


def resolve_accounts(
    spark: SparkSession, data_dir: str, selector: TenantSelector = ALL
) -> DataFrame:
    """Return the active accounts to refresh, one per OAuth client id, with their credentials."""
    tables = SourceTables(spark, data_dir)
    return accounts.resolve_accounts(tables.accounts, tables.attributes, selector)


def account_selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each account is included in or excluded from the daily run."""
    tables = SourceTables(spark, data_dir)
    return accounts.audit_selection(tables.accounts, tables.attributes)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a token, an OAuth client id or a campaign."""
    tables = SourceTables(spark, data_dir)
    return identity.linked_accounts(tables.accounts, tables.attributes)


def validate_refresh_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the tenants named by each on-demand request, and quarantine invalid requests."""
    validated_df = checkpoint(
        refresh_requests.validate_requests(SourceTables(spark, data_dir).requests)
    )
    RefreshStore(spark, resolve_output_dir(spark, output_dir)).set_aside(validated_df)
    return validated_df.select(
        "request_id", "received_at", "mode", "client_ids", "reason"
    )


def resolve_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each on-demand request to the accounts it refreshes."""
    tables = SourceTables(spark, data_dir)
    validated_df = refresh_requests.validate_requests(tables.requests)
    resolved_df = refresh_requests.resolve_requests(
        validated_df, tables.accounts, tables.attributes
    )
    return resolved_df.drop("received_at")


def refresh_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each on-demand request was served, and its run's start and finish latency."""
    tables = SourceTables(spark, data_dir)
    validated_df = refresh_requests.validate_requests(tables.requests)
    return service_levels.request_latency(validated_df, tables.runs)


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the latest snapshot, if any, for each account selected for refresh."""
    history_df = SourceTables(spark, data_dir).history
    return service_levels.snapshot_freshness(
        resolve_accounts(spark, data_dir), history_df
    )
