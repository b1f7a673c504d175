"""Test that the stored table matches a full rebuild after rules or account data change.

The credentials and invalid records are synthetic test data.
"""

from datetime import timedelta

import pytest

from priceloom.cli import main
from priceloom.marketplace import SnapshotRules
from priceloom.operators.accounts import get_account_campaigns
from priceloom.plans.refresh import RefreshStore, refresh_daily
from priceloom.plans.restate import restate
from priceloom.sources.tables import SourceTables
from tests.support import (
    NOON,
    make_account_tables,
    body,
    list_data_files,
    entry,
    make_manifest,
    make_page,
    make_priced_pages,
    values,
    write_tables,
)

DAY = timedelta(days=1)
RUNS = [
    make_manifest("old", NOON - DAY),
    make_manifest("early"),
    make_manifest("late", NOON + DAY / 24),
]
PAGES = [
    *make_priced_pages({1: 1.0}, run_id="old"),
    *make_priced_pages({1: 2.0}, run_id="early"),
    make_page(
        "catalog",
        0,
        body("catalog", [entry("a", 1), entry("keyless", None)]),
        run_id="late",
    ),
    *make_priced_pages({1: 3.0}, run_id="early", account_id=2),
    *make_priced_pages({1: 4.0}, run_id="early", account_id=3),
]
ROWS_BEFORE_CORRECTION = [
    ("a", "late", None),
    ("a", "old", 1.0),
    ("c", "early", 4.0),
    ("typo", "early", 3.0),
]
ROWS_AFTER_CORRECTION = [("a", "early", 2.0), ("a", "old", 1.0), ("b", "early", 3.0)]


def landed(spark, folder, campaign_id, status, pages=PAGES):
    accounts = make_account_tables(
        (1, 1, "Active", "secret", "app-1", "a"),
        (2, 2, "Active", "secret", "app-2", campaign_id),
        (3, 3, status, "secret", "app-3", "c"),
    )
    return SourceTables(
        spark, write_tables(folder, api_pages=pages, refresh_runs=RUNS, **accounts)
    )


@pytest.fixture(scope="module")
def outdated(spark, tmp_path_factory):
    return landed(spark, tmp_path_factory.mktemp("outdated"), "typo", "Active")


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    return landed(spark, tmp_path_factory.mktemp("corrected"), "b", "Paused")


def read_stored_prices(store):
    return values(store.prices.read(), "api_id", "run_id", "price")


@pytest.mark.together
def test_daily_rerun_retracts_stale_rows_and_prunes_other_dates(
    outdated, corrected, output_dir
):
    store = RefreshStore(outdated.spark, output_dir)
    first_result = refresh_daily(outdated, store)
    assert read_stored_prices(store) == ROWS_BEFORE_CORRECTION
    assert (first_result.rows, first_result.rejects) == (
        5,
        {"not_fetched": 4, "bad_catalog_entry": 1},
    )
    # Corrupt the previous day's rejects partition to verify that the rerun does not read it.
    for file in list_data_files(f"{store.folder}/rejects/date={(NOON - DAY).date()}"):
        file.write_bytes(b"damaged")

    rerun_result = refresh_daily(corrected, store, since=NOON.date(), strict=True)
    assert read_stored_prices(store) == ROWS_AFTER_CORRECTION
    assert (rerun_result.fetches, rerun_result.rejects) == (
        4,
        {"not_fetched": 1, "bad_catalog_entry": 1},
    )
    assert values(store.rejects.read([NOON.date()]), "account_id") == [1, 2]


@pytest.mark.together
def test_restatement_reports_changes_and_is_idempotent(outdated, corrected, output_dir):
    store = RefreshStore(outdated.spark, output_dir)
    restate(
        store.prices,
        outdated.pages,
        outdated.runs,
        get_account_campaigns(outdated.attributes),
    )
    existing_files = list_data_files(f"{store.folder}/price_table")
    for _ in range(2):
        main(
            [
                "restate",
                "--input",
                corrected.folder,
                "--output",
                store.folder,
                "--strict",
            ]
        )

    assert (read_stored_prices(store), store.prices.version()) == (
        ROWS_AFTER_CORRECTION,
        2,
    )
    new_files = list_data_files(f"{store.folder}/price_table") - existing_files
    assert {file.parent.name for file in new_files} == {f"date={NOON.date()}"}
    changes_df = store.spark.read.parquet(f"{store.folder}/restated")
    assert values(changes_df, "action", "api_id", "run_id") == [
        ("added", "a", "early"),
        ("added", "b", "early"),
        ("withdrawn", "a", "late"),
        ("withdrawn", "c", "early"),
        ("withdrawn", "typo", "early"),
    ]


@pytest.mark.together
def test_rule_change_moves_only_restated_runs_to_another_date(outdated, output_dir):
    store = RefreshStore(outdated.spark, output_dir)
    campaigns = get_account_campaigns(outdated.attributes).filter("account_id = 1")
    restate(store.prices, outdated.pages, outdated.runs, campaigns)
    late_runs = outdated.runs.filter("run_id = 'late'")
    kamchatka_rules = SnapshotRules(time_zone="Asia/Kamchatka")
    restate(store.prices, outdated.pages, late_runs, campaigns, rules=kamchatka_rules)
    dates = [(NOON + n * DAY).date() for n in (-1, 0, 1)]
    assert values(store.prices.read(), "date", "run_id") == [
        *zip(dates, ("old", "early", "late"))
    ]


@pytest.mark.together
def test_rows_are_retained_after_source_responses_expire(
    spark, outdated, tmp_path, output_dir
):
    store = RefreshStore(spark, output_dir)
    refresh_daily(outdated, store)
    expired = landed(spark, tmp_path / "expired", "typo", "Active", pages=PAGES[2:-2])
    refresh_daily(expired, store)
    restate(
        store.prices,
        expired.pages,
        expired.runs,
        get_account_campaigns(expired.attributes),
    )
    assert (read_stored_prices(store), store.prices.version()) == (
        ROWS_BEFORE_CORRECTION,
        1,
    )
