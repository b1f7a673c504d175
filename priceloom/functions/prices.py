"""Expressions on stored price rows. Predicates return false, never null, for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def is_discounted() -> Column:
    """Check whether the price is positive and below the strikethrough ``old_price``."""
    return ((col("price") > 0) & (col("old_price") > col("price"))).eqNullSafe(True)


def is_comparable() -> Column:
    """Check whether both the price and the recommended price are positive."""
    return ((col("price") > 0) & (col("recommended_price") > 0)).eqNullSafe(True)


def is_above_recommended() -> Column:
    """Check whether the price exceeds a positive recommended price."""
    return is_comparable() & (col("price") > col("recommended_price"))


def price_ratio() -> Column:
    """Return the ratio of price to recommended price, or null if they are not comparable."""
    return when(is_comparable(), try_divide("price", "recommended_price"))
