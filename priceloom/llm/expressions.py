"""Column expressions on texts and word lists, for the operators that stay in the JVM."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

from priceloom.functions.numbers import integer_divide

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression that is mentioned inside a lambda is otherwise computed again for every element.
    """
    return transform(array(value), lambda bound: use(bound))[0]


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """All matches of ``pattern``; none for a null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def window_hash(words: Column, start: Column, width: int) -> Column:
    """A 64-bit hash of ``width`` words from ``start`` on, or of as many as there are."""
    return xxhash64(*(get(words, start + offset) for offset in range(width)))


def to_exact_fraction(share: float) -> Fraction:
    """A threshold as the decimal fraction that was written, so that ties are judged exactly."""
    if not 0 < share <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {share}")
    return Fraction(share).limit_denominator(10**6)


def min_count_for_ratio(whole: Column, share: Fraction) -> Column:
    """The smallest integer that is at least ``share`` of ``whole``."""
    scaled = whole.cast("bigint") * share.numerator
    return integer_divide(scaled + (share.denominator - 1), share.denominator)
