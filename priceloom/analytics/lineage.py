"""Field-level lineage: the source of each snapshot value, or the reason it is missing.

Like the snapshot itself, lineage is computed without joining feeds. All records are aggregated
together by offer and then by product, and only then exploded into one row per field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    bool_or,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from priceloom.functions import records as record
from priceloom.marketplace import (
    CATALOG,
    DEFAULT_RULES,
    LOOKUP_FEEDS,
    PRICES,
    SUGGESTIONS,
    TARIFFS,
    Feed,
    SnapshotRules,
)
from priceloom.operators.joins import join_skewed
from priceloom.operators.pages import (
    decode_pages,
    is_failure,
    filter_by_runs,
    extract_page_records,
)
from priceloom.operators.snapshot import add_snapshot_metadata
from priceloom.schemas import FETCH_KEY, OFFER_KEY, PRODUCT_KEY, SCAN_KEY

_LINEAGE_COLUMNS = ("page_no", "record_pos", "item_pos", "fetched_at")


def trace_values(
    pages: DataFrame,
    runs: DataFrame,
    campaigns: DataFrame,
    rules: SnapshotRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per snapshot row and ``field``, with its ``value``, ``feed`` and lineage.

    ``candidates`` counts the matching records or list items; the last one supplies the value. It
    is identified by its response's ``page_no`` and ``fetched_at`` and by its list positions.
    ``state`` is ``set``, or the reason the value is missing: ``unknown_vat``, ``feed_incomplete``
    if the feed was not fully fetched or had a failure, and ``not_given`` otherwise.
    """
    decoded = decode_pages(filter_by_runs(pages, runs), distinct=True)
    field_sources = _get_field_sources(rules)
    products = add_snapshot_metadata(
        _fold(extract_page_records(decoded, "fetched_at"), field_sources),
        runs,
        campaigns,
        rules,
    )
    lineage_structs = (
        struct(lit(name).alias("field"), lit(feed.name).alias("feed"), f"{name}.*")
        for name, (feed, _) in field_sources.items()
    )
    state = (
        when(isnotnull("last.value"), "set")
        .when(col("candidates") > 0, "unknown_vat")
        .when(array_contains("whole_feeds", col("feed")), "not_given")
        .otherwise("feed_incomplete")
    )
    return (
        join_skewed(products, _get_complete_feeds(decoded), FETCH_KEY, "left")
        .select(*PRODUCT_KEY, "whole_feeds", inline(array(*lineage_structs)))
        .select("*", "last.*", state.alias("state"))
        .select(
            *PRODUCT_KEY,
            "field",
            "value",
            "feed",
            "state",
            "candidates",
            *_LINEAGE_COLUMNS,
        )
    )


def _get_field_sources(rules: SnapshotRules) -> dict[str, tuple[Feed, Column]]:
    """Map each snapshot column to its source feed and its array of candidates per record."""

    def build_candidate(position: Column, value: Column) -> Column:
        lineage = (
            "page_no",
            "record_pos",
            position.cast("int").alias("item_pos"),
            "fetched_at",
        )
        return struct(*lineage, value.alias("value"))

    def build_record_source(value: Column, condition: Column) -> tuple[Feed, Column]:
        return PRICES, when(condition, array(build_candidate(lit(None), value)))

    def build_item_source(
        feed: Feed, array_col: str, item_type: str, field: str
    ) -> tuple[Feed, Column]:
        def to_candidate(item: Column, position: Column) -> Column:
            is_match = (item["type"] == item_type) & item[field].isNotNull()
            return when(is_match, build_candidate(position, item[field]))

        return feed, array_compact(transform(array_col, to_candidate))

    price, old_price, vat = record.price_columns(rules)
    return {
        "price": build_record_source(price, price.isNotNull()),
        "old_price": build_record_source(old_price, old_price.isNotNull()),
        "vat": build_record_source(vat, isnotnull("price")),
        "recommended_price": build_item_source(
            SUGGESTIONS, "price_suggestion", rules.recommended_type, "price"
        ),
        **{
            name: build_item_source(TARIFFS, "tariffs", *source)
            for name, source in rules.fees.items()
        },
    }


def _fold(
    records: DataFrame, field_sources: dict[str, tuple[Feed, Column]]
) -> DataFrame:
    """Aggregate by catalog product, keeping each field's candidate count and last candidate."""

    def aggregate_by_offer(name: str) -> Column:
        count = zeroifnull(F.sum(array_size(name))).alias("candidates")
        return struct(count, F.max(try_element_at(name, lit(-1))).alias("last")).alias(
            name
        )

    def aggregate_by_product(name: str) -> Column:
        """Take fees from the first offer and other values from the single row with no offer."""
        selected = (
            min_by(name, "first_seq")
            if field_sources[name][0] == TARIFFS
            else F.max(name)
        )
        return selected.alias(name)

    catalog_seq = when(col("feed") == CATALOG.name, col("seq")).alias("first_seq")
    candidate_cols = (
        candidates.alias(name) for name, (_, candidates) in field_sources.items()
    )
    return (
        records.filter(record.is_valid_record())
        .select(
            *FETCH_KEY,
            record.product_id(),
            record.offer_id(),
            catalog_seq,
            *candidate_cols,
        )
        .groupBy(*OFFER_KEY)
        .agg(
            F.min("first_seq").alias("first_seq"),
            *map(aggregate_by_offer, field_sources),
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("first_seq").alias("first_seq"),
            *map(aggregate_by_product, field_sources),
        )
        .dropna(subset="first_seq")
    )


def _get_complete_feeds(decoded: DataFrame) -> DataFrame:
    """Return the feeds that were fully fetched without a failure, per run and account."""
    is_lookup = col("feed").isin([feed.name for feed in LOOKUP_FEEDS])
    is_complete = bool_or(is_lookup | isnull("next_token")) & ~bool_or(is_failure())
    complete_scans = (
        decoded.groupBy(*SCAN_KEY).agg(is_complete.alias("whole")).filter("whole")
    )
    return complete_scans.groupBy(*FETCH_KEY).agg(
        collect_list("feed").alias("whole_feeds")
    )
