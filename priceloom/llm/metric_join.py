"""An exact set similarity join under Jaccard distance, using recursive Voronoi partitioning.

Some members of a *region* are *probes* (flagged by ``seeks``): every edge between a probe and
another member must be found. Large regions are split by pivots, as in Silva and Reed (SIGMOD 2012).
Each probe is assigned to the region of its nearest pivot. By the triangle inequality, its matches
are at most twice the join radius farther from that pivot than from their own nearest pivot, so the
members within that window are replicated into the region. Members far from all pivots form an outer
region and fall in no window.

Spark splits regions until their probes fit in one task, and the task keeps splitting by the same
rule. If splitting no longer reduces a region's work, it is compared directly in bounded-size tiles.

If only connected components are needed, members within the radius of their pivot are *tied* to it
(``tied_to``) and need not be compared with each other. A dense cluster of any size then costs only
a few comparisons per member.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from priceloom.llm.voronoi import LinkSearch, has_work_decreased
from priceloom.operators.joins import join_skewed, union_all
from priceloom.operators.ordering import top_n_per_group
from priceloom.workspace import materialize

_EDGE_SCHEMA = "node bigint, other bigint, similarity double"
_MEMBER_SCHEMA = (
    "region string, node bigint, shingles array<bigint>, seeks boolean, tied_to bigint,"
    " work_before double"
)
_MIN_SET_WEIGHT = 128


def metric_similarity_join(members: DataFrame, search: LinkSearch) -> DataFrame:
    """Return edges (``node``, ``other``) between similar ``shingles`` sets within each ``region``.

    ``members`` is read more than once, so it should be materialized. The result may contain
    duplicate edges, and ``similarity`` is only guaranteed to be set with ``search.every_link``.
    """
    null_pivot = lit(None).cast("bigint")
    members = members.withColumns(
        {"seeks": lit(True), "tied_to": null_pivot, "work_before": lit(math.inf)}
    )
    is_probe = when(col("untied_seek"), isnull("tied_to")).otherwise(col("seeks"))
    edge_dfs = []
    while True:
        plans = materialize(_plan_regions(members, search.regions.task_shingles))
        planned_members = join_skewed(members, plans, ["region"]).withColumn(
            "seeks", is_probe
        )
        edge_dfs.append(
            materialize(_join_in_tiles(planned_members.filter("NOT divide"), search))
        )
        if plans.filter("divide").isEmpty():
            return union_all(*edge_dfs)
        members = materialize(_split_regions(planned_members.filter("divide"), search))
        edge_dfs.append(members.select("node", col("tied_to").alias("other")).dropna())


def _plan_regions(members: DataFrame, task_shingles: int) -> DataFrame:
    """Return each unfinished region's tile grid size and whether to ``divide`` it instead.

    Edges between tied members are redundant, so the untied members become the probes if they are
    the smaller side.
    """
    weight = greatest(size("shingles"), lit(_MIN_SET_WEIGHT))
    total_weight, probe_weight, untied_weight = (
        F.sum(when(condition, weight).otherwise(0))
        for condition in (lit(True), col("seeks"), isnull("tied_to"))
    )
    min_weight = least(probe_weight, untied_weight)
    work = min_weight.cast("double") * total_weight
    height = ceil(min_weight / task_shingles)
    plans = members.groupBy("region").agg(
        (untied_weight < probe_weight).alias("untied_seek"),
        work.alias("work"),
        height.alias("height"),
        ceil(total_weight / task_shingles).alias("width"),
        ((height > 1) & has_work_decreased(work, F.max("work_before"))).alias("divide"),
    )
    return plans.filter(col("height") > 0)


def _split_regions(planned_members: DataFrame, search: LinkSearch) -> DataFrame:
    """Split regions, replicating sampled probes to every slice so that all pick the same pivots."""
    probes = planned_members.filter("seeks").select(
        "region", "width", "node", "shingles"
    )
    sample_order = [xxhash64("region", "node"), "node"]
    pivot_candidates = top_n_per_group(
        probes, ["region"], sample_order, search.regions.pivots
    )
    slices = union_all(
        planned_members.withColumn("slice", _node_bucket("width")),
        pivot_candidates.withColumn("slice", explode(_all_buckets("width"))),
    ).select("region", "slice", "node", "shingles", "seeks", "place", "work")
    by_slice = slices.groupBy("region", "slice")
    return by_slice.applyInArrow(
        lambda rows: _split_region_slice(rows, search), _MEMBER_SCHEMA
    )


def _split_region_slice(rows: pa.Table, search: LinkSearch) -> pa.Table:
    rows = rows.sort_by("place")
    is_member = rows["place"].is_null().to_numpy()
    sets = rows["shingles"].combine_chunks()
    is_probe = rows["seeks"].fill_null(False).to_numpy()
    subregions = []
    for cell_index, cell in enumerate(
        search.cells(sets, is_probe, np.flatnonzero(~is_member))
    ):
        member_indices = np.flatnonzero(cell.inside & is_member)
        pivot_ids = np.full(
            len(member_indices), rows["node"][cell.pivot].as_py(), np.int64
        )
        columns = {
            "region": pa.repeat(
                f"{rows['region'][0]}/{cell_index}", len(member_indices)
            ),
            "node": rows["node"].take(member_indices),
            "shingles": rows["shingles"].take(member_indices),
            "seeks": cell.seeks[member_indices],
            "tied_to": pa.array(pivot_ids, mask=~cell.tied[member_indices]),
            "work_before": rows["work"].take(member_indices),
        }
        subregions.append(pa.table(columns))
    return pa.concat_tables(subregions)


def _join_in_tiles(planned_members: DataFrame, search: LinkSearch) -> DataFrame:
    """Join each region in tiles, replicating probes to a grid row and all members to a column."""
    width = col("width")
    row = _node_bucket("height")
    column = _node_bucket("width")
    column_tiles = transform(
        _all_buckets("height"), lambda row_index: row_index * width + column
    )
    row_tiles = transform(
        _all_buckets("width"), lambda column_index: row * width + column_index
    )
    tile_ids = when(col("seeks"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    in_own_row = floor(col("tile") / width) == row
    tiles = planned_members.withColumn("tile", explode(tile_ids)).select(
        "region", "tile", "node", "shingles", (col("seeks") & in_own_row).alias("seeks")
    )
    return tiles.groupBy("region", "tile").applyInArrow(
        lambda tile: search.join_tile(tile), _EDGE_SCHEMA
    )


def _node_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("node"), n_buckets_col)


def _all_buckets(n_buckets_col: str) -> Column:
    return sequence(lit(0), col(n_buckets_col) - 1)
