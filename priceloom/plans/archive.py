"""Move the responses and prices of inactive sellers from the live tables to an archive.

Rows are always written to the destination before they are deleted from the origin, and only
missing keys are inserted. An interrupted job can therefore be completed by rerunning it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from priceloom.functions.dates import to_local_date
from priceloom.marketplace import ACTIVE_STATUS, CAMPAIGN_ATTRIBUTE_ID
from priceloom.operators.accounts import get_attribute_values
from priceloom.operators.joins import join_skewed, union_all
from priceloom.schemas import PAGE_KEY
from priceloom.sinks.tables import PartitionedTable
from priceloom.sources.tables import SourceTables
from priceloom.workspace import materialize


def archive_inactive(tables: SourceTables, output_dir: str) -> DataFrame:
    """Split pages and price history into ``live`` and ``archive`` tiers.

    Returns row counts by table, tier, owner and date. Unknown accounts are treated as inactive.
    A campaign is active if any active account has it. When an account or campaign is reactivated,
    its rows are restored to the live tier.
    """
    active_accounts = (
        tables.accounts.filter(col("status_1") == ACTIVE_STATUS)
        .select("id")
        .toDF("account_id")
    )
    active_campaigns = get_attribute_values(
        tables.attributes, CAMPAIGN_ATTRIBUTE_ID, "api_id"
    ).join(active_accounts, "account_id")
    pages = tables.pages.withColumn("date", to_local_date("fetched_at"))
    return union_all(
        _split_live_and_archive(
            pages, PAGE_KEY, active_accounts, output_dir, "api_pages"
        ),
        _split_live_and_archive(
            tables.history,
            ["row_id"],
            active_campaigns.select("api_id"),
            output_dir,
            "price_history",
        ),
    )


def _split_live_and_archive(
    source: DataFrame,
    keys: Sequence[str],
    active_owners: DataFrame,
    output_dir: str,
    table_name: str,
) -> DataFrame:
    owner_cols = active_owners.columns
    active_owners = materialize(active_owners.distinct())
    tables_by_tier = {
        tier: PartitionedTable(
            source.sparkSession,
            f"{output_dir}/{tier}/{table_name}",
            source.schema.toDDL(),
            partition_by=["date"],
            bucket_by=owner_cols,
        )
        for tier in ("live", "archive")
    }
    live, archive = tables_by_tier.values()
    existing_keys = union_all(live.read(), archive.read()).select(*keys).distinct()
    new_rows = join_skewed(source, existing_keys, keys, "left_anti")
    if not new_rows.isEmpty():
        live.insert_missing(new_rows, keys)
    for origin, destination, join_type in (
        (live, archive, "left_anti"),
        (archive, live, "left_semi"),
    ):
        rows_to_move = join_skewed(origin.read(), active_owners, owner_cols, join_type)
        if not rows_to_move.isEmpty():
            rows_to_move = materialize(rows_to_move)
            destination.insert_missing(rows_to_move, keys)
            origin.delete(rows_to_move, keys)

    row_counts = (
        table.read()
        .groupBy(col(*owner_cols).cast("string").alias("owner"), "date")
        .agg(count("*").alias("row_count"))
        .select(lit(table_name).alias("table_name"), lit(tier).alias("place"), "*")
        for tier, table in tables_by_tier.items()
    )
    return union_all(*row_counts)
