"""Strict JSON parsing and sparse JSON serialization."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    json_object_keys,
    lit,
    nanvl,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomized so that input data cannot spoof the sentinel.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"

_FROM_JSON_SQL = """from_json(
    {framed},
    '{mark} ARRAY<STRUCT<{fields}>>, suspect STRING',
    map('columnNameOfCorruptRecord', 'suspect',
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', 'false')
)"""

_PARSE_OBJECT_SQL = """
transform(
    array({typed}),
    frame -> CASE
        WHEN array_size(frame.{mark}) = 2
         AND get(frame.{mark}, 0) IS NOT NULL
         AND get(frame.{mark}, 1).{mark}
         AND (frame.suspect IS NULL OR forall(array({untyped}), again -> again.suspect IS NULL))
        THEN transform(slice(frame.{mark}, 1, 1), parsed -> {result})[0]
    END
)[0]
"""


def parse_object_sql(json_col: str, fields: str, result: str = "parsed") -> str:
    """Build SQL that parses ``json_col`` into a struct of ``fields`` named ``parsed``.

    The expression returns ``result``, or null unless the input is exactly one complete JSON object.
    A field of the wrong type becomes null without affecting the other fields.

    Spark ignores anything after the first object. To detect trailing content, the input is wrapped
    in an array with a trailing sentinel, and that array must parse to exactly these two elements.
    Spark also flags both type mismatches and syntax errors as corrupt records; only flagged records
    are parsed again, without field types, to distinguish the two.
    """
    wrapped_json = f"""concat('{{"{_SENTINEL_KEY}":[', {json_col}, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    typed_sql = _FROM_JSON_SQL.format(
        framed=wrapped_json,
        mark=_SENTINEL_KEY,
        fields=f"{fields}, {_SENTINEL_KEY}: BOOLEAN",
    )
    untyped_sql = _FROM_JSON_SQL.format(
        framed="frame.suspect", mark=_SENTINEL_KEY, fields=""
    )
    return _PARSE_OBJECT_SQL.format(
        typed=typed_sql, untyped=untyped_sql, mark=_SENTINEL_KEY, result=result
    )


def parse_variant(json_col: Column) -> Column:
    """Parse JSON as a variant; null unless a trailing sentinel confirms it is exactly one value."""

    def unwrap_value(wrapper: Column) -> Column:
        is_single_value = try_variant_get(wrapper, "$[1]", "string") == _SENTINEL_KEY
        return when(is_single_value, try_variant_get(wrapper, "$[0]", "variant"))

    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{_SENTINEL_KEY}"]')))
    return transform(array(wrapped), unwrap_value)[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so that predicate pushdown cannot inline and re-evaluate it."""
    return explode(array(value))


def to_sparse_json(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a JSON object, omitting null and NaN but keeping zero and ""."""
    dtypes = dict(df.dtypes)
    fields = [
        nanvl(name, lit(None)).alias(name) if dtypes[name] == "double" else col(name)
        for name in columns
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def count_json_keys(json_object: Column) -> Column:
    """Count the top-level keys in a JSON object string."""
    return array_size(json_object_keys(json_object))
