import re

import pytest

from priceloom.operators import accounts
from priceloom.operators.refresh_requests import resolve_requests, validate_requests
from priceloom.plans.refresh import create_requests_from_bodies
from tests.support import make_account_tables, frame, recorded_plans, values

# These credentials are synthetic test data.
ACCOUNTS = make_account_tables(
    (1, 10, "Active", "tok-1", "app-a", "9001"),
    (2, 20, "Active", "tok-2", "app-a", "9002"),
    (3, 10, "Paused", "tok-3", "app-b", "9003"),
    (4, 30, "Active", "tok-4", "app-b", "9001"),
    (5, 30, "Active", "tok-5", "app-c", None),
    (6, 40, "active", "tok-6", "app-d", "9006"),
    (7, None, "Active", "", "", "007"),
    (8, 50, "Active", "tok-8", None, "9008"),
)


@pytest.fixture(scope="module")
def tables(spark):
    return [frame(spark, name, rows) for name, rows in ACCOUNTS.items()]


@pytest.mark.parametrize(
    ("selector", "selected"),
    [
        ("all", [1, 4, 5, 7]),
        (20, [2]),
        ([10, 20], [1]),
        (40, []),
        ([], []),
        ("ALL", []),
        (1.5, []),
    ],
)
def test_selector_is_applied_before_deduplicating_by_oauth_id(
    tables, selector, selected
):
    assert (
        values(accounts.resolve_accounts(*tables, selector), "account_id") == selected
    )


def test_empty_string_counts_as_credential_but_null_does_not(tables):
    assert values(accounts.resolve_accounts(*tables))[2:] == [
        (5, 30, "tok-5", "app-c", None, False),
        (7, None, "", "", "007", True),
    ]


def test_credential_rows_are_numbered_without_being_persisted(spark, tables):
    accounts_df, attributes_df = tables
    with recorded_plans() as plans:
        numbered_df = accounts.get_sorted_credential_rows(
            accounts_df, attributes_df.union(attributes_df)
        )
    rows = values(attributes_df.filter("account_id IN (1, 4, 5, 7)"))
    assert values(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted(rows * 2))
    ]
    [persisted_plan] = plans
    assert re.search(
        r"output=\[account_id#\w+, count#\w+\]", persisted_plan.splitlines()[0]
    )


def test_audit_reports_selection_status_for_every_account(tables):
    audit_df = accounts.audit_selection(*tables)
    assert values(
        audit_df, "account_id", "verdict", "shadowed_by", "shares_campaign"
    ) == [
        (1, "refreshed", None, True),
        (2, "shadowed", 1, False),
        (3, "inactive", None, False),
        (4, "refreshed", None, True),
        (5, "incomplete_credentials", None, False),
        (6, "inactive", None, False),
        (7, "refreshed", None, False),
        (8, "no_oauth_id", None, False),
    ]


def test_parses_request_bodies_into_selectors(spark):
    invalid_id_result = ("invalid", None, "bad_client_id")
    # The malformed request bodies are synthetic test data.
    expected = {
        '{"client_id":"all"}': ("all", None, None),
        '{ "note": "all", "client_id": -7 }': ("one", [-7], None),
        '{"client_id":"007"}': ("one", [7], None),
        '{"client_id":[8,"7",7]}': ("list", [7, 8], None),
        '{"client_id":[]}': ("list", [], None),
        '{"client_id":9223372036854775808}': invalid_id_result,
        '{"client_id":7.0}': invalid_id_result,
        '{"client_id":true}': invalid_id_result,
        '{"client_id":"-7"}': invalid_id_result,
        '{"client_id":[7,null]}': invalid_id_result,
        '{"client_id":{"a":1,"a":2}}': invalid_id_result,
        '{"note":{"a":1,"a":2},"client_id":7}': ("one", [7], None),
        '{"client_id":"all"},"x":1': ("invalid", None, "malformed_body"),
        '{"client_id":7},"ended":true}junk': ("invalid", None, "malformed_body"),
        '{"client_id":7},{"client_id":7}': ("invalid", None, "malformed_body"),
        '{"client_id":7},{}],"x":[1': ("invalid", None, "malformed_body"),
        '{"client_id":7},{}]}': ("invalid", None, "malformed_body"),
        '{"client_id":7,}': ("invalid", None, "malformed_body"),
        '{"client_id":null}': ("invalid", None, "missing_client_id"),
        '{"Client_Id":7}': ("invalid", None, "missing_client_id"),
        '{"client_id":7}}': ("invalid", None, "malformed_body"),
        '[{"client_id":7}]': ("invalid", None, "malformed_body"),
    }
    validated_df = validate_requests(
        create_requests_from_bodies(spark, dict(enumerate(expected)))
    )
    actual = {
        row.body: (row.mode, row.client_ids, row.reason)
        for row in validated_df.collect()
    }
    assert actual == expected


def test_requests_are_resolved_independently(spark, tables):
    bodies = {
        1: '{"client_id":"all"}',
        2: '{"client_id":20}',
        3: '{"client_id":[10,20]}',
        4: "{}",
    }
    resolved_df = resolve_requests(
        validate_requests(create_requests_from_bodies(spark, bodies)), *tables
    )
    expected = [(1, 1), (1, 4), (1, 5), (1, 7), (2, 2), (3, 1)]
    assert values(resolved_df, "request_id", "account_id") == expected
