"""Parse raw API responses, classify their outcomes and extract records from the usable ones.

A failed page ends its scan, but earlier pages remain usable; any page ingested after a failed or
final page is unusable. A failed lookup batch does not affect other batches. An invalid record
never fails its page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, posexplode, when

from priceloom.functions.json import optimization_barrier, parse_object_sql
from priceloom.marketplace import (
    CATALOG,
    ERROR,
    FEEDS,
    PAGED_FEEDS,
    PRICES,
    READY,
    SUGGESTIONS,
    TARIFFS,
    Feed,
)
from priceloom.operators.joins import MAX_BROADCAST_ROWS, join_skewed, union_all
from priceloom.schemas import FETCH_KEY, PAGE_KEY, RECORD_FIELDS, SCAN_KEY
from priceloom.workspace import checkpoint, materialize

OK = "ok"
TRANSPORT_ERROR = "transport_error"
HTTP_ERROR = "http_error"
API_ERROR = "api_error"
MALFORMED_BODY = "malformed_body"

# ``seq`` reserves room for a maximum-length array in each of a scan's first 2**32 pages.
SEQ_PER_PAGE = 2**31
# Records are numbered in blocks of this many pages.
PAGES_PER_BLOCK = 128
SEQ_PER_BLOCK = PAGES_PER_BLOCK * SEQ_PER_PAGE

_MAX_FILTER_VALUES = 256

# JSON schema of each feed's array elements. A price is parsed as a map because a struct cannot
# distinguish an empty object from one whose fields are null.
_ELEMENT_FIELDS = {
    CATALOG: "offer: STRUCT<shopSku: STRING>, mapping: STRUCT<marketSku: BIGINT>",
    PRICES: "marketSku: BIGINT, price: MAP<STRING, STRING>",
    SUGGESTIONS: f"marketSku: BIGINT, priceSuggestion: {RECORD_FIELDS['price_suggestion']}",
    TARIFFS: f"shopSku: STRING, marketSku: BIGINT, tariffs: {RECORD_FIELDS['tariffs']}",
}

# SQL that maps an array element, ``item``, to record fields. Only ready offers are ever fetched.
_RECORD_SQL = {
    CATALOG: {
        "status": f"'{READY}'",
        "shop_sku": "item.offer.shopSku",
        "market_sku": "item.mapping.marketSku",
    },
    PRICES: {
        "market_sku": "item.marketSku",
        "price": """CASE WHEN size(item.price) > 0 THEN struct(
            try_cast(item.price['value'] AS DOUBLE) AS value,
            try_cast(item.price['discountBase'] AS DOUBLE) AS discount_base,
            try_cast(item.price['vat'] AS INT) AS vat
        ) END""",
    },
    SUGGESTIONS: {
        "market_sku": "item.marketSku",
        "price_suggestion": "item.priceSuggestion",
    },
    TARIFFS: {
        "shop_sku": "item.shopSku",
        "market_sku": "item.marketSku",
        "tariffs": "item.tariffs",
    },
}


def _envelope(feed: Feed, with_entries: bool) -> Column:
    """Parse a feed's body into the schema shared by all feeds; null unless it is a JSON object.

    Unless ``with_entries`` is set, the element schema is empty, so the parser counts and skips them.
    """
    items_path = f"parsed.result.{feed.list_field}"
    element_schema = _ELEMENT_FIELDS[feed] if with_entries else ""
    result_schema = f"{feed.list_field}: ARRAY<STRUCT<{element_schema}>>, paging: STRUCT<nextPageToken: STRING>"
    required_paths = [
        "parsed.status",
        items_path,
        *(["parsed.result.paging"] if feed.paged else []),
    ]
    fields = {
        "status": "parsed.status",
        "whole": " AND ".join(f"{path} IS NOT NULL" for path in required_paths),
        "records": f"CAST(array_size({items_path}) AS BIGINT)",
        "next_token": "nullif(parsed.result.paging.nextPageToken, '')",
    }
    if with_entries:
        null_fields = {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in RECORD_FIELDS.items()
        }
        fields["entries"] = (
            f"transform({items_path}, item -> {_struct_sql(null_fields | _RECORD_SQL[feed])})"
        )
    body_schema = f"status: STRING, result: STRUCT<{result_schema}>"
    return expr(parse_object_sql("body", body_schema, _struct_sql(fields)))


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in fields.items()) + ")"
    )


def filter_by_feeds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the rows that belong to one of ``feeds``."""
    return df.filter(col("feed").isin([feed.name for feed in feeds]))


def filter_by_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows that belong to one of ``runs``.

    Uses an ``isin`` filter for a few runs, which enables file skipping, and a semi join otherwise.
    """
    run_ids = runs.select("run_id").distinct()
    collected_runs = run_ids.take(_MAX_FILTER_VALUES + 1)
    if len(collected_runs) > _MAX_FILTER_VALUES:
        return join_skewed(pages, run_ids, ["run_id"], "left_semi")
    return pages.filter(col("run_id").isin([row.run_id for row in collected_runs]))


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows that match ``wanted`` on ``keys``, without shuffling ``df``.

    Applies an ``isin`` filter for each key column that has few distinct values in ``wanted``.
    """
    distinct_key_dfs = (wanted.select(key).dropna().distinct() for key in keys)
    key_rows = union_all(
        *(key_df.limit(_MAX_FILTER_VALUES + 1) for key_df in distinct_key_dfs)
    ).collect()
    for key in keys:
        key_values = [row[key] for row in key_rows if row[key] is not None]
        if len(key_values) <= _MAX_FILTER_VALUES:
            df = df.filter(col(key).isin(key_values))
    return df


def filter_by_fetches(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the rows that match a run and account pair in ``fetches``."""
    return join_skewed(
        prefilter_by_keys(pages, fetches, FETCH_KEY),
        fetches.select(*FETCH_KEY),
        FETCH_KEY,
        "left_semi",
    )


def prefilter_by_fetches(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return a superset of the rows that match the materialized ``fetches``.

    Intended for steps that drop the extra rows anyway. The result is exact only when ``fetches``
    can be broadcast, since a shuffle would cost as much as it saves.
    """
    prefiltered = prefilter_by_keys(df, fetches, FETCH_KEY)
    if fetches.count() > MAX_BROADCAST_ROWS:
        return prefiltered
    return join_skewed(
        prefiltered, broadcast(fetches.select(*FETCH_KEY)), FETCH_KEY, "left_semi"
    )


def parse_pages(
    pages: DataFrame, feeds: Sequence[Feed] = FEEDS, with_entries: bool = False
) -> DataFrame:
    """Classify each response independently, parsing its body once. Supports streaming DataFrames.

    Adds ``outcome`` and ``is_object`` (the body is one complete JSON object). Successful responses
    also get ``records``, ``next_token`` and, if ``with_entries`` is set, their typed ``entries``.
    """
    envelopes = (
        when(col("feed") == feed.name, _envelope(feed, with_entries)) for feed in feeds
    )
    envelope = col("_envelope")
    is_transport_error = (
        col("transport_error").isNotNull() | col("http_status").isNull()
    )
    outcome = (
        when(is_transport_error, TRANSPORT_ERROR)
        .when(col("http_status") >= 400, HTTP_ERROR)
        .when(envelope["status"] == ERROR, API_ERROR)
        .when(envelope["whole"], OK)
        .otherwise(MALFORMED_BODY)
    )
    payload_fields = ["records", "next_token", *(["entries"] if with_entries else [])]
    return (
        filter_by_feeds(pages, feeds)
        .withColumn("_envelope", optimization_barrier(coalesce(*envelopes)))
        .withColumns({"outcome": outcome, "is_object": envelope.isNotNull()})
        .withColumns(
            {
                name: when(col("outcome") == OK, envelope[name])
                for name in payload_fields
            }
        )
        .drop("_envelope")
    )


def _find_early_scan_ends(parsed: DataFrame) -> DataFrame:
    """Find the rare scans that have pages after their end, the first page without a ``next_token``."""
    return (
        filter_by_feeds(parsed, PAGED_FEEDS)
        .groupBy(*SCAN_KEY)
        .agg(
            F.min(when(col("next_token").isNull(), col("page_no"))).alias("_end"),
            F.max("page_no").alias("_last"),
        )
        .filter(col("_last") > col("_end"))
        .drop("_last")
    )


def _mark_usable(parsed: DataFrame, early_ends: DataFrame) -> DataFrame:
    """Add the ``reached`` and ``usable`` flags.

    If ``early_ends`` is materialized, Spark knows its size and broadcasts it when small, which
    avoids shuffling the pages.
    """
    is_reached = col("_end").isNull() | (col("page_no") <= col("_end"))
    return (
        join_skewed(parsed, early_ends, SCAN_KEY, "left")
        .withColumns(
            {"reached": is_reached, "usable": is_reached & (col("outcome") == OK)}
        )
        .drop("_end")
    )


def _drop_bodies(parsed: DataFrame, distinct: bool) -> DataFrame:
    without_bodies = parsed.drop("body", "transport_error")
    return without_bodies.dropDuplicates(list(PAGE_KEY)) if distinct else without_bodies


def assess_pages(pages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return one narrow row per distinct response, with its outcome and whether snapshots may use it."""
    parsed = checkpoint(_drop_bodies(parse_pages(pages, feeds), distinct=True))
    return _mark_usable(parsed, _find_early_scan_ends(parsed))


def decode_pages(
    pages: DataFrame, feeds: Sequence[Feed] = FEEDS, distinct: bool = False
) -> DataFrame:
    """Like ``assess_pages``, but with typed ``entries``, materialized so consumers share one parse.

    Duplicate responses are kept unless ``distinct`` is set. Deduplication requires a shuffle, and
    duplicates do not affect snapshots or rejects.
    """
    parsed = materialize(
        _drop_bodies(parse_pages(pages, feeds, with_entries=True), distinct)
    )
    return _mark_usable(parsed, materialize(_find_early_scan_ends(parsed)))


def is_failure() -> Column:
    """Return true for an assessed response that was reached but failed, so records were lost."""
    return col("reached") & (col("outcome") != OK)


def extract_page_records(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode usable pages into rows with the record table schema; ``seq`` gives their order."""
    exploded = decoded.filter("usable").select(
        *PAGE_KEY,
        *passthrough_cols,
        posexplode("entries").alias("record_pos", "record"),
    )
    seq = col("page_no") * SEQ_PER_PAGE + col("record_pos")
    return exploded.select(
        *PAGE_KEY, *passthrough_cols, "record_pos", seq.alias("seq"), "record.*"
    )


def usable_records(
    pages: DataFrame, feeds: Sequence[Feed] = FEEDS, distinct: bool = False
) -> DataFrame:
    """Return the records from usable pages, parsing each body once.

    Paginated feeds are materialized after parsing, since a page's usability depends on earlier pages.
    """
    if any(feed.paged for feed in feeds):
        return extract_page_records(decode_pages(pages, feeds, distinct))
    parsed = _drop_bodies(parse_pages(pages, feeds, with_entries=True), distinct)
    return extract_page_records(parsed.withColumn("usable", col("outcome") == OK))
