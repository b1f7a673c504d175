"""Traverse JSON of unknown schema inside the JVM, using the variant type.

The root path is ``$``; object members append a dot and the key, and array elements append ``[]``.
Each pass expands several nesting levels in the same pipeline that reads the documents, and outputs
only counts. The rare documents that are nested more deeply take additional passes.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    when,
)

from priceloom.functions.json import optimization_barrier, parse_variant
from priceloom.operators.joins import union_all
from priceloom.workspace import materialize, write_with_metrics

ROOT_PATH = "$"

_LEVELS_PER_PASS = 7
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def count_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Count JSON ``values`` by ``path``, ``kind`` and the other columns, which must be non-null.

    ``kind`` is object, array, string, number, boolean or null. For duplicate object keys, the last
    value is used. A document is skipped unless it is exactly one JSON object; as elsewhere, Spark's
    parser also requires fewer than 1,000 nesting levels.
    """
    keys = [name for name in df.columns if name != json_col]
    parsed = _bind_to_session(
        df, _clone_session_allowing_duplicate_keys(df.sparkSession)
    ).select(
        *keys,
        lit(ROOT_PATH).alias("path"),
        optimization_barrier(parse_variant(col(json_col))).alias("value")
    )
    nodes = _classify_nodes(parsed, keys).filter(col("kind") == "object")
    partial_counts = []
    while True:
        pass_counts, metrics = write_with_metrics(
            _expand_nodes(nodes, keys)
            .groupBy(*keys, "path", "kind")
            .agg(count("*").alias("values"), count("unopened").alias("unopened")),
            unopened=F.sum("unopened"),
        )
        partial_counts.append(pass_counts.dropna(subset="kind").drop("unopened"))
        if not metrics["unopened"]:
            break
        deep_nodes = nodes.join(
            pass_counts.filter("unopened > 0").select(*keys), keys, "left_semi"
        )
        # These nodes are already counted; a null kind stops the next pass from counting them again.
        frontier = _expand_nodes(deep_nodes, keys).filter(isnotnull("unopened"))
        nodes = materialize(frontier.withColumn("kind", lit(None).cast("string")))
    all_counts = _bind_to_session(union_all(*partial_counts), df.sparkSession)
    if len(partial_counts) == 1:
        return all_counts
    return all_counts.groupBy(*keys, "path", "kind").agg(
        F.sum("values").alias("values")
    )


def _expand_nodes(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nodes and their descendants, up to ``_LEVELS_PER_PASS`` levels deep.

    Objects and arrays at the depth limit are left in the ``unopened`` column.
    """
    unopened = col("unopened")
    should_expand = col("opens")
    expand_flags = when(unopened.isNull(), lit([False])).otherwise(lit([False, True]))
    path_suffix = when(~should_expand, "").otherwise(
        coalesce(concat(lit("."), "key"), lit("[]"))
    )
    for _ in range(_LEVELS_PER_PASS):
        children = nodes.sparkSession.tvf.variant_explode_outer(col("opened").outer())
        expanded = (
            nodes.withColumn("opens", explode(expand_flags))
            .withColumn("opened", when(should_expand, unopened))
            .lateralJoin(children)
            .filter(~should_expand | isnotnull("pos"))
            .withColumn("path", concat("path", path_suffix))
        )
        nodes = _classify_nodes(expanded, keys, col("kind"))
    return nodes


def _classify_nodes(
    df: DataFrame, keys: Sequence[str], default_kind: Column | None = None
) -> DataFrame:
    """Infer the JSON type (``kind``) of each ``value``, using ``default_kind`` for rows without one."""
    value = col("value")
    scalar_kinds = create_map(*map(lit, ("STRING", "string", "BOOLEAN", "boolean")))
    kind = (
        when(value.isNull(), default_kind)
        .when(is_variant_null(value), "null")
        .when(value.try_cast("map<string, variant>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(coalesce(scalar_kinds[schema_of_variant(value)], lit("number")))
    )
    unopened = when(col("kind").isin("object", "array"), value).alias("unopened")
    classified = df.select(
        *keys, "path", value, optimization_barrier(kind).alias("kind")
    )
    return classified.select(*keys, "path", "kind", unopened)


def _clone_session_allowing_duplicate_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys in a cloned session, leaving the caller's other queries unaffected."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if cloned_session.conf.get(key, None) != value:
            # The builder may have left application-level configs that cannot be set on a session.
            with suppress(AnalysisException):
                cloned_session.conf.set(key, value)
    cloned_session.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return cloned_session


def _bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to ``spark``, relying on a union inheriting the session of its left side."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return spark.range(1).select(*null_cols).limit(0).unionByName(df)
