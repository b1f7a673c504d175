"""Per-account usage of the suggestion quota, persisted across runs.

Before a request is sent, quota is reserved for the earliest time at which the sliding window has
capacity. Reservations are numbered commits with optimistic concurrency control: when two jobs
conflict, the second reads the first's commit and replans. If a job stops after reserving, that
quota is wasted rather than reused.
"""

import heapq
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloom.marketplace import SUGGESTION_QUOTA, Quota
from priceloom.operators.joins import union_all
from priceloom.schemas import BATCH_KEY, FETCH_KEY
from priceloom.sinks.commits import Commit, CommitLog
from priceloom.sinks.landing import read_partitions
from priceloom.sources.transport import Clock
from priceloom.workspace import write_with_metrics

_BOOKINGS_SCHEMA = (
    "run_id STRING, account_id BIGINT, batch_no BIGINT, asked BIGINT, due_at TIMESTAMP_NTZ, "
    "period_load BIGINT"
)
_ENTRIES_SCHEMA = f"{_BOOKINGS_SCHEMA}, sent_at TIMESTAMP_NTZ"
_PLAN_SCHEMA = f"{_BOOKINGS_SCHEMA}, granted BOOLEAN, is_new BOOLEAN"
_REQUESTS_PER_BATCH = 4096


class Schedule(NamedTuple):
    """Requests with ``due_at`` and ``granted`` columns, the granted count and the next due time."""

    requests: DataFrame
    granted: int
    next_due: datetime | None


class QuotaLedger:
    """A ledger of quota reservations. Jobs that call for the same accounts must share its folder.

    Each commit's ``note`` lists the commits whose entries may still count against the quota, and
    only those are read when planning.
    """

    def __init__(
        self, spark: SparkSession, folder: str, quota: Quota = SUGGESTION_QUOTA
    ) -> None:
        self.spark = spark
        self.quota = quota
        self._commits = CommitLog(spark, folder)
        self._booking = StructType.fromDDL(_BOOKINGS_SCHEMA).names

    def read(self) -> DataFrame:
        """Return all reservations with their ``due_at``, ``sent_at`` and resulting ``period_load``."""
        return self._entries(range(1, self._commits.latest().number + 1))

    def book(
        self, requests_df: DataFrame, clock: Clock, until: datetime | None = None
    ) -> Schedule:
        """Grant the requests due by ``until`` (now by default) and schedule the rest.

        Each account's requests are ordered by ``run_ts``, run and batch, and none is scheduled
        before its ``run_ts``. A reserved request without a response keeps its reservation if the
        due time has not passed. Otherwise it may have been sent, so the old reservation still
        counts against the quota and a new one is made.
        """
        is_granted = col("granted")
        while True:
            base, now = self._commits.latest(), clock.now()
            plan_df, metrics = write_with_metrics(
                self._plan(
                    requests_df,
                    self._entries(self._recent(base, now)),
                    now,
                    until or now,
                ),
                granted=count_if(is_granted),
                new=count_if(is_granted & col("is_new")),
                next_due=F.min(when(~is_granted, col("due_at"))),
            )
            reserved_df = plan_df.where(is_granted & col("is_new")).withColumn(
                "sent_at", col("due_at")
            )
            if not metrics["new"] or self._enter(reserved_df, now, [base]):
                scheduled_df = plan_df.select(*self._booking, "granted")
                return Schedule(scheduled_df, metrics["granted"], metrics["next_due"])

    def settle(self, schedule: Schedule, responses_df: DataFrame, clock: Clock) -> None:
        """Count granted requests from their response time, which is slightly after ``due_at``."""
        if clock.real:
            times_df = responses_df.select(*FETCH_KEY, "page_no", "fetched_at").toDF(
                *BATCH_KEY, "sent_at"
            )
            sent_df = schedule.requests.where("granted").join(times_df, list(BATCH_KEY))
            self._enter(sent_df, clock.now(), iter(self._commits.latest, None))

    def _plan(
        self,
        requests_df: DataFrame,
        entries_df: DataFrame,
        now: datetime,
        until: datetime,
    ) -> DataFrame:
        """Schedule each account's narrow rows sequentially, as each request depends on the last."""
        quota_key = FETCH_KEY if self.quota.per_run else ("account_id",)
        combined_df = union_all(
            entries_df, requests_df.select(*BATCH_KEY, "asked", "run_ts")
        )
        sorted_df = combined_df.repartition(*quota_key).sortWithinPartitions(
            *quota_key, isnull("sent_at"), "run_ts", "run_id", "batch_no"
        )
        schema = to_arrow_schema(StructType.fromDDL(_PLAN_SCHEMA))
        schedule_group = partial(
            _schedule_account_requests, quota=self.quota, now=now, until=until
        )

        def schedule_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            groups = groupby(
                (row for b in batches for row in b.to_pylist()), itemgetter(*quota_key)
            )
            scheduled = (
                request for _, group in groups for request in schedule_group(group)
            )
            while chunk := list(islice(scheduled, _REQUESTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

        return sorted_df.mapInArrow(schedule_partition, _PLAN_SCHEMA)

    def _recent(self, commit: Commit, now: datetime) -> dict[str, str]:
        """Map each commit that still counts against the quota to the time of its latest entry."""
        cutoff = now - self.quota.period
        return {
            n: ts
            for n, ts in commit.note.items()
            if datetime.fromisoformat(ts) > cutoff
        }

    def _entries(self, commit_numbers: Iterable[int | str]) -> DataFrame:
        paths = [self._commits.path(int(number)) for number in commit_numbers]
        entries_df = read_partitions(
            self.spark, self._commits.folder, paths, _ENTRIES_SCHEMA
        )
        return entries_df.groupBy(*self._booking).agg(F.max("sent_at").alias("sent_at"))

    def _enter(
        self, entries_df: DataFrame, now: datetime, base_commits: Iterable[Commit]
    ) -> bool:
        """Commit the entries on top of the first of ``base_commits`` that is still the latest."""
        with self._commits.draft() as staging_dir:
            _, metrics = write_with_metrics(
                entries_df.select(*self._booking, "sent_at"),
                lambda df: df.write.parquet(staging_dir),
                last=F.max("sent_at"),
            )
            for base in base_commits:
                number = base.number + 1
                metadata = self._recent(base, now) | {
                    str(number): (metrics["last"] or now).isoformat()
                }
                if self._commits.publish(staging_dir, Commit(number, metadata)):
                    return True
        return False


def _schedule_account_requests(
    rows: Iterable[dict], quota: Quota, now: datetime, until: datetime
) -> Iterator[dict]:
    """Schedule one account's requests, keeping only one quota period of usage in memory.

    ``rows`` must list the account's ledger entries before its requests.
    """
    expiry_heap: list[tuple[datetime, int]] = []
    reservations = {}
    usage = 0
    due_at = now
    get_batch_key = itemgetter(*BATCH_KEY)
    for row in rows:
        if row["sent_at"] is not None:
            heapq.heappush(expiry_heap, (row["sent_at"] + quota.period, row["asked"]))
            usage += row["asked"]
            if row["due_at"] >= now:
                reservations[get_batch_key(row)] = row
        elif reservation := reservations.get(get_batch_key(row)):
            due_at = max(due_at, reservation["due_at"])
            yield reservation | {
                "granted": reservation["due_at"] <= until,
                "is_new": False,
            }
        else:
            due_at = max(due_at, row["run_ts"] or now)
            usage = usage + row["asked"]
            while expiry_heap and (
                expiry_heap[0][0] <= due_at or usage > quota.products
            ):
                expires_at, released = heapq.heappop(expiry_heap)
                due_at = max(due_at, expires_at)
                usage = usage - released
            if usage > quota.products:
                raise ValueError(
                    f"a request for {usage} products can never fit the quota"
                )
            heapq.heappush(expiry_heap, (due_at + quota.period, row["asked"]))
            schedule_fields = {"due_at": due_at, "period_load": usage}
            yield row | schedule_fields | {"granted": due_at <= until, "is_new": True}
