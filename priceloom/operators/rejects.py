"""Build reject records that describe failures by run, account and page.

``detail`` is built from fixed messages and status codes. It never includes a response body or an
error message, since either could leak a token.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    create_map,
    exists,
    lit,
    when,
)

from priceloom.functions.records import record_error_reason
from priceloom.marketplace import CATALOG, DEFAULT_RULES, PAGED_FEEDS, SnapshotRules
from priceloom.operators import pages
from priceloom.operators.joins import join_skewed, union_all
from priceloom.schemas import FETCH_KEY, PAGE_KEY, RECORD_KEY

REJECTS_SCHEMA = (
    "run_id STRING, account_id BIGINT, feed STRING, page_no BIGINT, reason STRING, "
    "occurrences BIGINT, detail STRING"
)

EMPTY_CATALOG = "empty_catalog"
NOT_FETCHED = "not_fetched"
INCOMPLETE_CREDENTIALS = "incomplete_credentials"

_REASON_DETAILS = {
    pages.TRANSPORT_ERROR: "the call got no answer",
    pages.HTTP_ERROR: "the call was answered with HTTP status",
    pages.API_ERROR: "the marketplace reported an error",
    pages.MALFORMED_BODY: "the body is not a complete response",
    "bad_catalog_entry": "catalog entries lack a product id or an offer id",
    "unknown_vat": "price records have a VAT code without a known rate",
    EMPTY_CATALOG: "no usable catalog entry was fetched",
    NOT_FETCHED: "the run selected the account but landed no response for it",
    INCOMPLETE_CREDENTIALS: "the account lacks one of its three credentials",
}
REJECT_REASONS = tuple(_REASON_DETAILS)


def _format_detail() -> Column:
    detail_map = create_map(
        *(lit(text) for pair in _REASON_DETAILS.items() for text in pair)
    )
    status = when(col("reason") == pages.HTTP_ERROR, col("http_status").cast("string"))
    return concat_ws(" ", detail_map[col("reason")], status)


def _to_rejects(*error_dfs: DataFrame) -> DataFrame:
    return union_all(*error_dfs).select(
        *PAGE_KEY,
        "reason",
        coalesce("occurrences", lit(1)).alias("occurrences"),
        _format_detail().alias("detail"),
    )


def _find_failed_responses(decoded_pages: DataFrame) -> DataFrame:
    failed_pages = decoded_pages.filter(pages.is_failure())
    failures = failed_pages.select(
        *PAGE_KEY, "http_status", col("outcome").alias("reason")
    ).distinct()
    return failures.withColumn("occurrences", lit(1).cast("bigint"))


def _count_faults_by_page(decoded_pages: DataFrame, rules: SnapshotRules) -> DataFrame:
    records = pages.extract_page_records(
        pages.filter_by_feeds(decoded_pages, PAGED_FEEDS)
    )
    invalid_records = records.withColumn("reason", record_error_reason(rules)).dropna(
        subset="reason"
    )
    return invalid_records.groupBy(*PAGE_KEY, "reason").agg(
        count_distinct("record_pos").alias("occurrences")
    )


def faulty_records(
    records: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return the typed records that have a missing catalog key or an unknown VAT code."""
    record_reasons = records.select(
        *RECORD_KEY, "feed", record_error_reason(rules).alias("reason")
    )
    return record_reasons.dropna(subset="reason").distinct()


def get_catalog_states(decoded_pages: DataFrame) -> DataFrame:
    """Return the empty-catalog ``cause`` per run and account with responses; null if not empty."""
    is_catalog = col("feed") == CATALOG.name
    is_usable = is_catalog & col("usable")
    has_product = exists(
        "entries", lambda e: e.market_sku.isNotNull() & e.shop_sku.isNotNull()
    )
    cause = (
        when(bool_or(is_usable & has_product), None)
        .when(~bool_or(is_catalog), NOT_FETCHED)
        .when(bool_or(is_catalog & pages.is_failure()), "failed")
        .when(bool_or(is_usable & (col("records") > 0)), "bad_entries")
        .otherwise("empty")
    )
    return decoded_pages.groupBy(*FETCH_KEY).agg(cause.alias("cause"))


def find_empty_catalogs(
    decoded_pages: DataFrame, expected_fetches: DataFrame
) -> DataFrame:
    """Return the expected run/account pairs that produced no products, with the ``cause``."""
    catalog_states = get_catalog_states(decoded_pages).withColumn("_fetched", lit(True))
    cause = when(col("_fetched"), col("cause")).otherwise(NOT_FETCHED)
    return (
        expected_fetches.join(catalog_states, list(FETCH_KEY), "left")
        .select(*expected_fetches.columns, cause.alias("cause"))
        .dropna(subset="cause")
    )


def collect_rejects(
    decoded_pages: DataFrame, selection: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Union rejects for failed calls, invalid records, empty catalogs and incomplete credentials.

    ``selection`` holds the accounts selected by each run. Accounts that are not ``complete`` are
    reported as ``incomplete_credentials``, and complete ones with no responses as ``not_fetched``.
    """
    empty_catalogs = get_catalog_states(decoded_pages).dropna(subset="cause")
    incomplete_accounts = selection.filter(~col("complete"))
    fetched_keys = decoded_pages.select(*FETCH_KEY).distinct()
    unfetched_accounts = selection.filter("complete").join(
        fetched_keys, list(FETCH_KEY), "left_anti"
    )
    return _to_rejects(
        _find_failed_responses(decoded_pages),
        _count_faults_by_page(decoded_pages, rules),
        empty_catalogs.select(*FETCH_KEY, lit(EMPTY_CATALOG).alias("reason")),
        unfetched_accounts.select(*FETCH_KEY, lit(NOT_FETCHED).alias("reason")),
        incomplete_accounts.select(
            *FETCH_KEY, lit(INCOMPLETE_CREDENTIALS).alias("reason")
        ),
    )


def collect_failed_calls(decoded_pages: DataFrame) -> DataFrame:
    """Return reject records for failed responses only."""
    return _to_rejects(_find_failed_responses(decoded_pages))


def find_fatal_faults(
    decoded_pages: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Count the errors that exclude a run/account pair from a strict snapshot.

    These errors indicate data that cannot be interpreted: a JSON object that is not a valid
    response, a catalog entry with a missing key, or an unknown VAT code. An ordinary failed call
    is not fatal; it only truncates its feed.
    """
    malformed_pages = decoded_pages.filter(
        (col("outcome") == pages.MALFORMED_BODY) & col("is_object")
    )
    return (
        union_all(
            _find_failed_responses(malformed_pages),
            _count_faults_by_page(decoded_pages, rules),
        )
        .groupBy(*FETCH_KEY, "reason")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def drop_fetches(snapshot: DataFrame, excluded_fetches: DataFrame) -> DataFrame:
    """Remove all snapshot rows for the run/account pairs in ``excluded_fetches``."""
    return join_skewed(
        snapshot, excluded_fetches.select(*FETCH_KEY), FETCH_KEY, "left_anti"
    )
