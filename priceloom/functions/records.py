"""Validation predicates and value expressions for feed records.

Keys and arrays must be non-empty: product id 0, an empty offer id and an empty array are
skipped. Values only have to be non-null, so a price or a fee of zero is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, max_by, try_element_at, when

from priceloom.marketplace import (
    CATALOG,
    DEFAULT_RULES,
    PRICES,
    READY,
    SUGGESTIONS,
    TARIFFS,
    SnapshotRules,
)


def product_id() -> Column:
    """Return the marketplace product id, aliased to its snapshot column name."""
    return col("market_sku").alias("product_id")


def offer_id() -> Column:
    """Return the seller's offer id, aliased to its snapshot column name."""
    return col("shop_sku").alias("offer_id")


def has_product_id() -> Column:
    """Check that the record has a non-null, non-zero product id."""
    return col("market_sku").isNotNull() & (col("market_sku") != 0)


def is_ready() -> Column:
    """Check that the catalog entry is available for sale."""
    return col("status").eqNullSafe(READY)


def has_catalog_keys() -> Column:
    """Check that the catalog entry has non-null product and offer ids; 0 and "" are valid here."""
    return col("market_sku").isNotNull() & col("shop_sku").isNotNull()


def is_valid_catalog_entry() -> Column:
    """Check that the catalog entry qualifies for the snapshot."""
    return is_ready() & has_catalog_keys()


def is_valid_price() -> Column:
    """Check that the record has a product id and a price struct, whose fields may all be null."""
    return has_product_id() & col("price").isNotNull()


def is_valid_suggestion() -> Column:
    """Check that the record has a product id and at least one price suggestion."""
    return has_product_id() & _is_non_empty_array("price_suggestion")


def is_valid_tariff() -> Column:
    """Check that the tariff record has a product id, an offer id and at least one fee."""
    has_offer_id = col("shop_sku").isNotNull() & (col("shop_sku") != "")
    return has_product_id() & has_offer_id & _is_non_empty_array("tariffs")


def is_valid_record() -> Column:
    """Check the record against the validation rule for its ``feed``."""
    feed = col("feed")
    return (
        when(feed == CATALOG.name, is_valid_catalog_entry())
        .when(feed == PRICES.name, is_valid_price())
        .when(feed == SUGGESTIONS.name, is_valid_suggestion())
        .when(feed == TARIFFS.name, is_valid_tariff())
    )


def record_error_reason(rules: SnapshotRules = DEFAULT_RULES) -> Column:
    """Return the error reason for a record of any ``feed``, or null if there is none to report."""
    missing_keys = (col("feed") == CATALOG.name) & is_ready() & ~has_catalog_keys()
    unknown_vat = has_product_id() & ~col("price.vat").isin(*rules.vat_rates)
    return when(missing_keys, "bad_catalog_entry").when(unknown_vat, "unknown_vat")


def vat_rate(code: Column, rules: SnapshotRules = DEFAULT_RULES) -> Column:
    """Map a VAT code to its rate, or to null if the code is not defined in ``rules``."""
    rate = when(code.isNull(), rules.vat_without_code)
    for known_code, value in rules.vat_rates.items():
        rate = rate.when(code == known_code, value)
    return rate


def price_columns(rules: SnapshotRules = DEFAULT_RULES) -> list[Column]:
    """Return the ``price``, ``old_price`` and ``vat`` columns of a price record."""
    return [
        col("price.value").alias("price"),
        col("price.discount_base").alias("old_price"),
        vat_rate(col("price.vat"), rules).alias("vat"),
    ]


def recommended_prices(rules: SnapshotRules = DEFAULT_RULES) -> Column:
    """Return the recommended prices of a suggestion record, in array order."""
    return _values_of_type("price_suggestion", rules.recommended_type, "price")


def recommended_price(rules: SnapshotRules = DEFAULT_RULES) -> Column:
    """Return the last (not the lowest) recommended price of a suggestion record."""
    return _last(recommended_prices(rules)).alias("recommended_price")


def fee_columns(rules: SnapshotRules = DEFAULT_RULES) -> list[Column]:
    """Return the fee columns of a tariff record, using the last non-null value of each type."""
    return [
        _last(_values_of_type("tariffs", fee_type, field)).alias(name)
        for name, (fee_type, field) in rules.fees.items()
    ]


def last_non_null(col_name: str, order_by: Column) -> Column:
    """Aggregate a column to its last non-null value, ordered by ``order_by``."""
    return max_by(col_name, when(col(col_name).isNotNull(), order_by)).alias(col_name)


def _is_non_empty_array(col_name: str) -> Column:
    return col(col_name).isNotNull() & (array_size(col_name) > 0)


def _values_of_type(array_col: str, item_type: str, field: str) -> Column:
    return F.filter(
        array_col, lambda item: (item["type"] == item_type) & item[field].isNotNull()
    )[field]


def _last(values: Column) -> Column:
    return try_element_at(values, lit(-1))
