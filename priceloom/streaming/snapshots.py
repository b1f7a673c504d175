"""Incrementally update the price table as run manifests arrive."""

from pyspark.sql import DataFrame

from priceloom.marketplace import DEFAULT_RULES, SnapshotRules
from priceloom.operators.accounts import get_account_campaigns
from priceloom.operators.snapshot import build_snapshot_from_pages
from priceloom.plans.refresh import RefreshStore
from priceloom.sources.tables import SourceTables
from priceloom.streaming.runner import for_each_batch
from priceloom.workspace import materialize


def stream_snapshots_from_manifests(
    tables: SourceTables, output_dir: str, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Write the snapshot of each newly completed run and return the price table.

    A manifest is written after its run's responses, so the stream needs no state to know that a
    run is complete. The price table keeps each day's latest run, so manifests may arrive out of
    order.
    """
    price_table = RefreshStore(tables.spark, output_dir).prices

    def write_snapshots(manifests_df: DataFrame) -> None:
        runs_df = materialize(manifests_df.dropDuplicates(["run_id"]))
        campaigns_df = get_account_campaigns(tables.attributes)
        price_table.replace_days(
            materialize(
                build_snapshot_from_pages(tables.pages, runs_df, campaigns_df, rules)
            )
        )

    for_each_batch(
        tables.stream("refresh_runs"),
        write_snapshots,
        f"{output_dir}/progress/snapshots",
    )
    return price_table.read()
