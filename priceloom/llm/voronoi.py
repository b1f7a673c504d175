"""Task-level logic of the metric-space similarity join: Voronoi partitioning and per-tile joins."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from priceloom.llm.set_links import meets_jaccard_threshold, overlaps
from priceloom.llm.words import mix_hashes

# Tolerance added to the triangle inequality bounds so that rounding errors never drop a candidate.
_EPSILON = 1e-9
_OUTER_DISTANCE = 0.5
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class RegionConfig:
    """Tuning parameters for partitioning regions. They do not affect the result.

    Each split samples up to ``pivots`` query sets as candidate pivots. A task processes about
    ``task_shingles`` shingles from query sets and as many from other members. Regions with at most
    ``leaf_seekers`` query sets are compared directly, without splitting.
    """

    pivots: int = 16
    task_shingles: int = 2**19
    leaf_seekers: int = 8


class Cell(NamedTuple):
    """A Voronoi cell, with masks for members (``inside``), queries (``seeks``) and pivot links (``tied``)."""

    pivot: int
    inside: np.ndarray
    seeks: np.ndarray
    tied: np.ndarray


@dataclass(frozen=True)
class LinkSearch:
    """Finds links between sets whose Jaccard similarity is at least ``threshold``.

    Returns all links if ``every_link`` is set, otherwise only enough to form the connected components.
    """

    threshold: Fraction
    every_link: bool = False
    regions: RegionConfig = RegionConfig()

    def cells(
        self, sets: pa.ListArray, seeks: np.ndarray, pivot_candidates: np.ndarray
    ) -> Iterator[Cell]:
        """Yield a cell for each pivot selected from ``pivot_candidates``, followed by the outer cell.

        Two query sets from different cells only need to be compared in one of them, so a query set
        is replicated only to the cells that precede its own.
        """
        radius = float(1 - self.threshold)
        similarities, is_linked = self._compare(sets, pivot_candidates)
        pivots = _select_pivots(1 - similarities[:, pivot_candidates], 2 * radius)
        distances = 1 - similarities[pivots]
        min_distances = distances.min(axis=0)
        outer_index = len(pivots)
        empty_mask = np.zeros_like(seeks)
        assigned_cells = np.where(
            min_distances <= _OUTER_DISTANCE, distances.argmin(axis=0), outer_index
        )
        distance_bounds = (
            np.minimum(min_distances + 2 * radius, _OUTER_DISTANCE + radius) + _EPSILON
        )
        for cell_index, pivot in enumerate(pivots):
            is_member = (distances[cell_index] <= distance_bounds) & (
                ~seeks | (assigned_cells >= cell_index)
            )
            is_linked_to_pivot = empty_mask if self.every_link else is_linked[pivot]
            yield Cell(
                pivot_candidates[pivot],
                is_member,
                seeks & (assigned_cells == cell_index),
                is_linked_to_pivot,
            )
        is_outer_query = seeks & (assigned_cells == outer_index)
        is_near_outer = ~seeks & (min_distances >= _OUTER_DISTANCE - radius - _EPSILON)
        yield Cell(
            pivot_candidates[0],
            is_outer_query | is_near_outer,
            is_outer_query,
            empty_mask,
        )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return links from each query ``node`` (flagged by ``seeks``) to nodes with similar ``shingles``."""
        nodes = tile["node"].to_numpy()
        components = np.arange(len(nodes))
        links = [(nodes[:0], nodes[:0], np.empty(0))]
        for query, neighbors, similarities in self._partners(tile):
            if not self.every_link:
                neighbor_components, first_indices = np.unique(
                    components[neighbors], return_index=True
                )
                spanning_indices = first_indices[
                    neighbor_components != components[query]
                ]
                neighbors = neighbors[spanning_indices]
                similarities = similarities[spanning_indices]
                if len(spanning_indices):
                    components[np.isin(components, neighbor_components)] = components[
                        query
                    ]
            links.append(
                (np.full(len(neighbors), nodes[query]), nodes[neighbors], similarities)
            )
        return pa.table(
            list(map(np.concatenate, zip(*links))), ["node", "other", "similarity"]
        )

    def _partners(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's row index, the indices of its linked rows, and their similarities."""
        sets = tile["shingles"].combine_chunks()
        for members, queries in self._leaves(tile, sets):
            member_sets = sets.take(members)
            for start in range(0, len(queries), _QUERIES_PER_BATCH):
                batch = queries[start : start + _QUERIES_PER_BATCH]
                for query, similarities, is_linked in zip(
                    batch, *self._compare(member_sets, batch)
                ):
                    is_linked[query] = False
                    yield members[query], members[is_linked], similarities[is_linked]

    def _leaves(
        self, tile: pa.Table, sets: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split the tile recursively and yield each leaf's row indices and the query positions among them."""
        shuffled_indices = np.argsort(
            mix_hashes(tile["node"].to_numpy().view(np.uint64))
        )
        stack = [
            (shuffled_indices, tile["seeks"].to_numpy()[shuffled_indices], math.inf)
        ]
        while stack:
            members, is_query, parent_work = stack.pop()
            queries = np.flatnonzero(is_query)
            work = len(queries) * len(members)
            if len(queries) > self.regions.leaf_seekers and has_work_decreased(
                work, parent_work
            ):
                cells = self.cells(
                    sets.take(members), is_query, queries[: self.regions.pivots]
                )
                stack.extend(
                    (members[c.inside], c.seeks[c.inside], work) for c in cells
                )
            elif work > 1:
                yield members, queries

    def _compare(
        self, sets: pa.ListArray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard similarity matrix of ``queries`` against all sets, and its threshold mask."""
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        intersection_sizes = overlaps(sets.flatten().to_numpy(), sizes, queries)
        intersection_sizes[np.arange(len(queries)), queries] = sizes[queries]
        size_sums = sizes[queries, None] + sizes
        return intersection_sizes / (
            size_sums - intersection_sizes
        ), meets_jaccard_threshold(intersection_sizes, size_sums, self.threshold)


def has_work_decreased(work, work_before):
    """Check whether a split reduced a region's work by at least 25%. Accepts Columns or numbers."""
    return work <= 0.75 * work_before


def _select_pivots(distances: np.ndarray, min_separation: float) -> list[int]:
    """Greedily select pivots more than ``min_separation`` apart, starting with the most central candidate.

    Closer pivots would only replicate each other's entire regions.
    """
    pivots: list[int] = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, pivots] > min_separation).all():
            pivots.append(candidate)
    return pivots
