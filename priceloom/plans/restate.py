"""Restate the stored price table after rules or account data have changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, date_add, date_sub, explode, lit, when

from priceloom.functions.dates import date_range
from priceloom.marketplace import DEFAULT_RULES, SnapshotRules
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.pages import decode_pages, filter_by_runs, extract_page_records
from priceloom.operators.rejects import drop_fetches, find_fatal_faults
from priceloom.operators.snapshot import add_run_dates, build_snapshot_from_records
from priceloom.schemas import FETCH_KEY, SNAPSHOT_COLUMNS
from priceloom.sinks.price_table import PriceTable
from priceloom.workspace import ScratchScope, materialize


def restate(
    price_table: PriceTable,
    pages: DataFrame,
    runs: DataFrame,
    campaigns: DataFrame,
    *,
    strict: bool = False,
    rules: SnapshotRules = DEFAULT_RULES,
) -> None:
    """Recompute the snapshots of ``runs`` from their landed ``pages`` and replace the stored rows.

    Only accounts in ``campaigns`` produce rows. Rows that are no longer valid are retracted, and
    the runs they superseded are restored. The update is atomic. Only changed snapshots are
    written; unchanged dates and run/account pairs whose responses have expired are left untouched.
    """
    # A run stored under a different time zone may be dated one day earlier or later.
    date_window = date_range(date_sub("date", 1), date_add("date", 1))
    run_dates = add_run_dates(runs, rules).withColumn("date", explode(date_window))
    with ScratchScope(price_table.spark):
        decoded_pages = decode_pages(filter_by_runs(pages, runs))
        covered_fetches = join_skewed(
            decoded_pages.select(*FETCH_KEY).distinct(), run_dates, ["run_id"]
        )
        snapshot = build_snapshot_from_records(
            extract_page_records(decoded_pages), runs, campaigns, rules
        )
        if strict:
            snapshot = drop_fetches(snapshot, find_fatal_faults(decoded_pages, rules))
        price_table.replace_days(materialize(snapshot), covered=covered_fetches)


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two table versions, labeling each distinct row ``kept``, ``withdrawn`` or ``added``.

    An updated row appears twice: its old values as withdrawn and its new values as added.
    """
    in_before = count("before") > 0
    in_after = count("after") > 0
    action = when(~in_after, "withdrawn").when(~in_before, "added").otherwise("kept")
    combined = union_all(
        before.withColumn("before", lit(1)), after.withColumn("after", lit(1))
    )
    return combined.groupBy(*FETCH_KEY, *SNAPSHOT_COLUMNS).agg(action.alias("action"))
