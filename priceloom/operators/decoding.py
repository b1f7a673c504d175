"""Flat, typed views of each feed's raw responses, for inspection and downstream loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from priceloom.functions import records as record
from priceloom.functions.numbers import integer_divide
from priceloom.marketplace import (
    CATALOG,
    DEFAULT_RULES,
    PRICES,
    SUGGESTIONS,
    TARIFFS,
    SnapshotRules,
)
from priceloom.operators.ordering import add_prefix_sum
from priceloom.operators.pages import (
    PAGES_PER_BLOCK,
    decode_pages,
    extract_page_records,
    usable_records,
)
from priceloom.schemas import FETCH_KEY

_RECORD_POSITION_KEY = (*FETCH_KEY, "page_no", "record_pos")


def decode_catalog_items(pages: DataFrame) -> DataFrame:
    """Return every entry in the usable catalog pages, numbered from 0 per run and account."""
    pages_with_offsets = add_prefix_sum(
        decode_pages(pages, [CATALOG], distinct=True).filter("usable"),
        "page_start",
        col("records"),
        keys=FETCH_KEY,
        order=["page_no"],
        block=integer_divide(col("page_no"), PAGES_PER_BLOCK),
    )
    return extract_page_records(pages_with_offsets, "page_start").select(
        *FETCH_KEY,
        (col("page_start") + col("record_pos")).alias("position"),
        "page_no",
        record.product_id(),
        record.offer_id(),
        record.has_catalog_keys().alias("valid"),
    )


def decode_price_items(
    pages: DataFrame, rules: SnapshotRules = DEFAULT_RULES
) -> DataFrame:
    """Return every valid record in the usable price pages, with its VAT code and rate."""
    price, old_price, vat = record.price_columns(rules)
    valid_records = usable_records(pages, [PRICES], distinct=True).filter(
        record.is_valid_price()
    )
    return valid_records.select(
        *_RECORD_POSITION_KEY,
        record.product_id(),
        price,
        old_price,
        col("price.vat").alias("vat_code"),
        vat,
    )


def decode_suggestion_items(pages: DataFrame) -> DataFrame:
    """Return one row per suggested price, of any type, in the usable suggestion batches."""
    return (
        usable_records(pages, [SUGGESTIONS], distinct=True)
        .filter(record.is_valid_suggestion())
        .select("*", posexplode("price_suggestion").alias("item_pos", "item"))
        .select(
            *_RECORD_POSITION_KEY,
            "item_pos",
            record.product_id(),
            col("item.type").alias("kind"),
            "item.price",
        )
    )


def decode_tariff_items(pages: DataFrame) -> DataFrame:
    """Return one row per fee, of any type, in the usable tariff batches."""
    return (
        usable_records(pages, [TARIFFS], distinct=True)
        .filter(record.is_valid_tariff())
        .select("*", posexplode("tariffs").alias("item_pos", "item"))
        .select(
            *_RECORD_POSITION_KEY,
            "item_pos",
            record.product_id(),
            record.offer_id(),
            col("item.type").alias("kind"),
            "item.percent",
            "item.amount",
        )
    )
