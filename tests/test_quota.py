"""Tests that per-account quotas are enforced across runs, passes and concurrent jobs."""

from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.marketplace import Quota
from priceloom.sinks.quota_ledger import QuotaLedger, _schedule_account_requests
from priceloom.sources.transport import SimulatedClock
from tests.fakes import FakeClock
from tests.support import NOON, list_data_files, frame, make_page, values

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
QUOTA = Quota(products=50, batch_size=20)


def request(run_id, batch_no, asked, run_ts=NOON, account_id=1):
    batch = {"run_id": run_id, "account_id": account_id, "batch_no": batch_no}
    return batch | {"asked": asked, "run_ts": run_ts}


def requests(spark, run_id, *batch_sizes, **overrides):
    rows = [
        request(run_id, batch_no, size, **overrides)
        for batch_no, size in enumerate(batch_sizes)
    ]
    schema = "run_id STRING, account_id BIGINT, batch_no BIGINT, asked BIGINT, run_ts TIMESTAMP_NTZ"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def brute_force_schedule(queue):
    """Return each request's send time and quota usage, retrying every minute until it fits."""
    sent, now = [], NOON
    for row in queue:
        now = max(now, row["run_ts"])
        while (
            usage := row["asked"]
            + sum(n for sent_at, _, n in sent if now - sent_at < HOUR)
        ) > 50:
            now += MINUTE
        sent.append((now, usage, row["asked"]))
    return [row[:2] for row in sent]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 200), st.integers(1, 20)), max_size=25),
    st.lists(st.integers(0, 500), max_size=4),
)
def test_requests_are_scheduled_at_earliest_time_for_any_pass_cutoffs(
    arrivals, cutoffs
):
    queue = [
        request("r", n, size, NOON + minute * MINUTE) | {"sent_at": None}
        for n, (minute, size) in enumerate(
            sorted(arrivals, key=lambda arrival: arrival[0])
        )
    ]
    entries, now = [], NOON
    for end in [*(NOON + cutoff * MINUTE for cutoff in sorted(cutoffs)), datetime.max]:
        scheduled = _schedule_account_requests(
            [*entries, *queue[len(entries) :]], QUOTA, now, end
        )
        entries += [
            row | {"sent_at": row["due_at"]} for row in scheduled if row["granted"]
        ]
        now = end
    assert [
        (row["sent_at"], row["period_load"]) for row in entries
    ] == brute_force_schedule(queue)


def test_request_larger_than_quota_is_rejected():
    with pytest.raises(ValueError):
        list(
            _schedule_account_requests(
                [request("r", 0, 51) | {"sent_at": None}], QUOTA, NOON, NOON
            )
        )


def test_concurrent_reservation_forces_slower_job_to_reschedule(
    spark, output_dir, monkeypatch
):
    slow_ledger = QuotaLedger(spark, output_dir, QUOTA)
    fast_ledger = QuotaLedger(spark, output_dir, QUOTA)
    clock = SimulatedClock(NOON)
    original_enter = slow_ledger._enter

    def enter_with_conflict(*args):
        monkeypatch.undo()
        assert fast_ledger.book(requests(spark, "asked", 20, 5), clock).granted == 2
        return original_enter(*args)

    monkeypatch.setattr(slow_ledger, "_enter", enter_with_conflict)
    requests_df = requests(spark, "daily", 20, 20).union(
        requests(spark, "daily", 20, 20, account_id=2)
    )
    assert slow_ledger.book(requests_df, clock)[1:] == (3, NOON + HOUR)
    assert values(slow_ledger.read().groupBy("account_id").sum("asked")) == [
        (1, 45),
        (2, 40),
    ]


@pytest.mark.together
def test_unsettled_reservation_is_reused_while_due_and_consumes_quota_afterwards(
    spark, output_dir
):
    ledger = QuotaLedger(spark, output_dir, QUOTA)
    requests_df = requests(spark, "r", 20, 20)
    for _ in range(2):
        assert ledger.book(requests_df, SimulatedClock(NOON))[1:] == (2, None)
    assert ledger.book(requests_df, FakeClock(NOON + MINUTE))[1:] == (0, NOON + HOUR)
    assert values(ledger.read(), "period_load") == [20, 40]


@pytest.mark.together
def test_usage_counts_from_response_time_and_expired_entries_are_not_read(
    spark, output_dir
):
    ledger = QuotaLedger(spark, output_dir, QUOTA)
    clock = FakeClock(NOON)
    schedule = ledger.book(requests(spark, "r1", 20, 20), clock)
    reservation_files = list_data_files(output_dir)
    late_pages = [
        make_page("suggestions", n, "", fetched_at=NOON + 5 * MINUTE) for n in (0, 1)
    ]
    ledger.settle(schedule, frame(spark, "api_pages", late_pages), clock)
    # Deliberately corrupt the reservation files, which must not be read an hour later.
    for file in reservation_files:
        file.write_bytes(b"damaged")
    next_schedule = ledger.book(requests(spark, "r2", 20), FakeClock(NOON + HOUR))
    assert next_schedule[1:] == (0, NOON + HOUR + 5 * MINUTE)
