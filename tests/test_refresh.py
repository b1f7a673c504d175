from datetime import timedelta

import pytest

from priceloom.cli import EXIT_TEMPFAIL, main
from priceloom.operators.pages import decode_pages
from priceloom.plans.refresh import RefreshStore, refresh_daily
from priceloom.sources.tables import SourceTables
from tests.support import (
    NOON,
    make_account_tables,
    body,
    make_manifest,
    make_page,
    make_priced_pages,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    # The credentials and the 401 response are synthetic test data.
    accounts = make_account_tables(
        (1, 10, "Active", "secret-1", "app-a", "007"),
        (2, 20, "Active", "secret-2", "app-a", "9002"),
        (3, 30, "Active", "secret-3", "app-c", "9003"),
        (4, 30, "Active", "secret-4", "app-d", None),
        (5, 30, "Active", "secret-5", "app-e", "9005"),
    )
    pages = [
        *make_priced_pages({1: 10.0, 2: 20.0}, run_id="daily"),
        make_page(
            "tariffs", 0, "secret-1 has expired", run_id="daily", http_status=401
        ),
        *make_priced_pages({1: 99.0}, run_id="daily", account_id=2),
        make_page("catalog", 0, body("catalog", []), run_id="daily", account_id=3),
        *make_priced_pages({1: 9.0}, run_id="old"),
        *make_priced_pages({1: 11.0}, run_id="asked"),
        *make_priced_pages({1: 98.0}, run_id="asked", account_id=2),
    ]
    runs = [
        make_manifest("old", NOON - timedelta(days=1)),
        make_manifest("daily"),
        make_manifest("asked", NOON + timedelta(hours=1), request_id=1),
    ]
    input_dir = tmp_path_factory.mktemp("landed")
    return write_tables(input_dir, api_pages=pages, refresh_runs=runs, **accounts)


@pytest.mark.together
def test_daily_job_reports_failures_and_is_idempotent(spark, landed, output_dir):
    cli_args = ["--input", landed, "--output", output_dir]
    for _ in range(2):
        assert main(["daily", *cli_args, "--since", str(NOON.date())]) == 0
        store = RefreshStore(spark, output_dir)
        assert values(store.prices.read(), "api_id", "price") == [
            ("007", 10.0),
            ("007", 20.0),
        ]
        assert values(store.rejects.read(), "account_id", "reason") == [
            (1, "http_error"),
            (3, "empty_catalog"),
            (4, "incomplete_credentials"),
            (5, "not_fetched"),
        ]
    assert "secret" not in str(store.rejects.read().collect())


def test_only_selected_accounts_with_changes_are_decoded(spark, tmp_path, monkeypatch):
    def run_refresh(selector):
        decoded_account_ids = []

        def spy_decode_pages(pages_df):
            decoded_account_ids.extend(
                values(pages_df.select("account_id").distinct(), "account_id")
            )
            return decode_pages(pages_df)

        monkeypatch.setattr("priceloom.plans.refresh.decode_pages", spy_decode_pages)
        refresh_daily(tables, store.folder, selector)
        return decoded_account_ids, values(store.rejects.read(), "account_id", "reason")

    # The credentials are synthetic test data.
    accounts = make_account_tables(
        *((n, n, "Active", "secret", f"app-{n}", str(n)) for n in (1, 2, 3))
    )
    pages = {n: make_priced_pages({1: 10.0 * n}, account_id=n) for n in (1, 2, 3)}
    write_tables(
        tmp_path,
        api_pages=pages[1] + pages[3],
        refresh_runs=[make_manifest()],
        **accounts,
    )
    tables = SourceTables(spark, str(tmp_path))
    store = RefreshStore(spark, str(tmp_path / "output"))

    assert run_refresh([1, 2]) == ([1], [(2, "not_fetched")])
    assert run_refresh([1, 2]) == ([], [(2, "not_fetched")])
    write_tables(tmp_path, api_pages=pages[2])
    assert run_refresh("all") == ([2, 3], [])
    assert values(store.prices.read(), "price") == [10.0, 20.0, 30.0]


def test_job_exits_with_error_when_all_accounts_fail(landed, output_dir, caplog):
    assert (
        main(["daily", "--input", landed, "--output", output_dir, "--tenants", "30"])
        == 1
    )
    assert "'empty_catalog': 1" in caplog.text


@pytest.mark.together
def test_on_demand_request_overwrites_only_campaign_days_of_requested_tenants(
    spark, landed, output_dir
):
    cli_args = ["--input", landed, "--output", output_dir]
    main(["daily", *cli_args, "--tenants", "20"])
    main(
        [
            "on-demand",
            *cli_args,
            "--request",
            "1",
            '{"client_id":10}',
            "--request",
            "2",
            "ten",
        ]
    )
    store = RefreshStore(spark, output_dir)
    assert values(store.prices.read(), "api_id", "price") == [
        ("007", 11.0),
        ("9002", 99.0),
    ]
    assert values(store.refused_requests.read(), "body", "reason") == [
        ("ten", "malformed_body")
    ]


def test_cli_lists_queries_and_writes_query_results(spark, landed, output_dir, capsys):
    main(["list"])
    assert "run_summary" in capsys.readouterr().out
    main(["query", "run_summary", "--input", landed, "--output", output_dir])
    result_df = spark.read.parquet(f"{output_dir}/results/run_summary")
    assert values(result_df.filter("state = 'degraded'"), "run_id") == ["daily"]


def test_compaction_prints_obsolete_directories(spark, landed, output_dir, capsys):
    cli_args = ["--input", landed, "--output", output_dir, "--since", str(NOON.date())]
    for tenant in ("10", "20"):
        main(["daily", *cli_args, "--tenants", tenant, "--by-account"])
    main(["compact", "--output", output_dir, str(NOON.date())])
    obsolete_dirs = capsys.readouterr().out.splitlines()
    prices_df = RefreshStore(spark, output_dir).prices.read()
    assert len(obsolete_dirs) == 4 and len(prices_df.inputFiles()) == 1
    assert values(prices_df, "price") == [10.0, 20.0, 99.0]


@pytest.mark.together
def test_fetch_with_unfinished_accounts_exits_with_tempfail(spark, landed, output_dir):
    cli_args = [
        "--input",
        landed,
        "--output",
        output_dir,
        "--marketplace-url",
        "http://market.test",
    ]
    assert main(["fetch", *cli_args, "--stop-after", "0"]) == EXIT_TEMPFAIL
    assert values(RefreshStore(spark, output_dir).passes(), "label", "unfinished") == [
        ("fetch", 3)
    ]
