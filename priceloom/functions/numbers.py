"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when, xxhash64


def integer_divide(dividend: Column, divisor: int | Column) -> Column:
    """Perform integer division, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
