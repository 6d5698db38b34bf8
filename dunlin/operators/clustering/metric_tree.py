"""A metric tree stored in DataFrames, for exact neighbour search without computing all pairwise distances.

Cells are recursively partitioned by pivot until each is a *block* that fits in a task. The number of levels and pivots
is unbounded, and none of them is collected to the driver. A search routes its query points (``seekers``) down the tree:
at each level they are compared with the pivots of their cell and continue to the children that may have points within
their search radius. The same pruning is applied once more inside each block, with leaves of a few dozen points. Pairs
are only materialised within a task.

In high dimensions a query point visits a large fraction of the blocks, too many to replicate it for each. Neighbouring
cells are therefore packed into *regions* of a few dozen blocks. A query point is shuffled to each region once, and the
rest of the traversal happens within the task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame

from dunlin.operators.arrays import (
    rounding_error_bound,
    register_pickle_by_value,
    squared_distances,
    to_matrix,
)
from dunlin.operators.clustering.pivots import (
    FAN_OUT,
    fit_pivots,
    distance_lower_bounds,
    nearest_pivots,
    split_cells,
)
from dunlin.operators.frames import (
    join_lookup,
    broadcast_if_small,
    union_by_name,
    summarise,
    with_sql,
)
from dunlin.operators.tiles import in_tiles, with_arrays
from dunlin.sources.workspace import pin, settle

BLOCK_POINTS = 1024
LEAF_POINTS = 32
REGION_BLOCKS = 32
SKIP_RADIUS = -1.0

# A distance is recomputed if it lies within this many rounding errors of a threshold that needs an exact comparison.
_ROUNDING_ERROR_FACTOR = 1e4


class NeighbourPairs(NamedTuple):
    """Row indices of query points (``seekers``) and candidate points (``hosts``), and the distance of each pair."""

    seekers: np.ndarray
    hosts: np.ndarray
    distances: np.ndarray


class SearchSpec(NamedTuple):
    """The radius, pruning statistics and output of a neighbour search.

    ``reach`` returns the search radius for each query point and cell, or ``SKIP_RADIUS`` to skip the cell. It receives
    one row per cell with that cell's maximum of each SQL expression in ``peaks``. ``report`` converts the query points,
    the candidates and a superset of the pairs within the radius into rows of ``schema``. Distances close to a threshold
    in ``sharp`` are recomputed directly to avoid rounding error.
    """

    reach: Callable[[pa.Table, np.ndarray], np.ndarray | float]
    report: Callable[[pa.Table, pa.Table, NeighbourPairs], pa.Table]
    schema: str
    peaks: Sequence[str] = ("0",)
    sharp: Sequence[float] = ()


class MetricTree:
    """One tree per ``cell`` of a pinned DataFrame with ``node`` and ``vector``. ``meter`` counts distance computations.

    In the ``points`` attribute, ``cell`` is the point's block and ``path`` lists the cells from the root to that block.
    ``cells`` holds the ``size`` of every cell at every level.
    """

    def __init__(
        self,
        points: DataFrame,
        block_points: int = BLOCK_POINTS,
        meter: Accumulator | None = None,
    ):
        self.block_points = block_points
        self._meter = meter
        self._levels = []
        points = with_sql(
            points,
            path="array(cell)",
            offset="aggregate(vector, 0D, (total, x) -> total + x * x)",
        )
        finished, self.cells = [], _census(points)
        cells = self.cells
        while not (oversized := cells.filter(f"size > {block_points}")).isEmpty():
            finished.append(join_lookup(points, oversized, "cell", how="left_anti"))
            points, pivots = split_cells(
                points, with_sql(oversized, parts=f"ceil(2 * size / {block_points})")
            )
            points, cells = with_sql(points, path="array_append(path, cell)"), _census(
                points
            )
            children = cells.selectExpr(
                "cell AS child", "size", "extent", f"size <= {block_points} AS is_block"
            )
            self._levels.append(pivots.join(children, "child"))
            self.cells = union_by_name(self.cells, cells)
        self.points = pin(union_by_name(*finished, points)) if finished else points

    @property
    def is_divided(self) -> bool:
        """Whether any tree has more than one block."""
        return bool(self._levels)

    def search_home(
        self, search: SearchSpec, seekers: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Search the candidates in each query point's own ``cell``. ``seekers`` must be pinned and have a ``vector``."""
        meter = self._meter
        candidates_with_stats = _with_pruning_stats(candidates, search)

        def search_block(queries: pa.Table, residents: pa.Table) -> pa.Table:
            return search.report(
                queries, residents, _find_pairs(queries, residents, search, meter)
            )

        return in_tiles(
            seekers,
            candidates_with_stats,
            search_block,
            search.schema,
            2 * self.block_points,
        )

    def search_abroad(
        self, search: SearchSpec, seekers: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Search all blocks of each query point's tree except its own.

        ``seekers`` must have a ``path``. ``candidates`` is ``points``, optionally with additional columns.
        """
        max_exprs = ", ".join(f"max({expr})" for expr in search.peaks)
        pruning_stats = summarise(
            with_sql(candidates, child="explode(path)"),
            "child",
            peaks=f"array({max_exprs})",
        )
        frontier = with_sql(
            seekers, home="cell", cell="path[0]", has_arrived="false", entries="0L"
        )
        options = {
            "search": search,
            "meter": self._meter,
            "at_once": 2 * self.block_points,
        }
        levels = [branches.join(pruning_stats, "child") for branches in self._regions]
        routed = []
        for branches, level_regions in zip(levels, self._regions):
            frontier = settle(
                in_tiles(
                    frontier,
                    branches.filter("is_entry"),
                    partial(_route_to_children, **options),
                    frontier.schema,
                )
            )
            routed.append(frontier.filter("has_arrived"))
            if level_regions.filter("region IS NULL").isEmpty():
                break
            frontier = frontier.filter("NOT has_arrived")
        blocks = broadcast_if_small(
            union_by_name(*self._regions)
            .filter("is_block")
            .selectExpr("child AS cell", "region")
        )
        region_branches = (
            union_by_name(*levels).filter("region IS NOT NULL").drop("size")
        )
        region_data = union_by_name(
            join_lookup(
                _with_pruning_stats(candidates, search), blocks, "cell", how="inner"
            ),
            region_branches,
        )
        region_data = with_sql(region_data, parent="cell", cell="region")
        queries = union_by_name(*routed)
        # Each slice of queries needs a copy of its region, so use the largest slices that still keep all cores busy.
        queries_per_task = queries.count() // (
            4 * candidates.sparkSession.sparkContext.defaultParallelism
        )
        slice_size = min(
            max(queries_per_task, 2 * self.block_points),
            REGION_BLOCKS * self.block_points,
        )
        return in_tiles(
            queries,
            pin(region_data),
            partial(_search_region, **options),
            search.schema,
            slice_size,
        )

    @cached_property
    def _regions(self) -> list[DataFrame]:
        """The branches of each level with their ``region``, which is null for branches too large to fit in one.

        ``is_entry`` marks a branch whose parent has no region, and ``bit`` is a bitmask that identifies it among its
        siblings.
        """
        max_region_size = REGION_BLOCKS * self.block_points
        levels = []
        offset_sql = f"sum(if(size <= {max_region_size}, size, 0)) OVER (PARTITION BY cell ORDER BY child) - size"
        for branches in self._levels:
            if levels:
                branches = branches.join(
                    levels[-1].selectExpr("child AS cell", "region"), "cell"
                )
            packed = with_sql(
                branches if levels else with_sql(branches, region="string(NULL)"),
                is_entry="region IS NULL",
                bit="shiftleft(1L, int(substring_index(child, '/', -1)))",
                region=f"nvl(region, if(size <= {max_region_size}, concat(cell, '#', ({offset_sql}) DIV {max_region_size}), NULL))",
            )
            levels.append(pin(packed))
        return levels


def _census(points: DataFrame) -> DataFrame:
    return pin(
        summarise(
            points,
            "cell",
            size="count(*)",
            mass="sum(offset)",
            extent="sqrt(max(offset))",
        )
    )


def _with_pruning_stats(candidates: DataFrame, search: SearchSpec) -> DataFrame:
    return with_sql(candidates, peaks=f"array({', '.join(search.peaks)})")


def _compute_search_mask(
    seekers: pa.Table,
    branches: pa.Table,
    search: SearchSpec,
    meter: Accumulator | None,
    at_once: int,
) -> np.ndarray:
    """Return a mask of which branches of one cell may contain a match for each query point."""
    pivots = to_matrix(branches["pivot"])
    extents = branches["extent"].to_numpy()
    pruning_stats = to_matrix(branches["peaks"])
    if meter is not None:
        meter.add(len(seekers) * len(branches))
    batches = (
        seekers.slice(offset, at_once) for offset in range(0, len(seekers), at_once)
    )
    return np.vstack(
        [
            distance_lower_bounds(to_matrix(batch["vector"]), pivots, extents)
            <= search.reach(batch, pruning_stats)
            for batch in batches
        ]
    )


def _route_to_children(seekers: pa.Table, branches: pa.Table, **options) -> pa.Table:
    """Emit each query point once per region or larger cell it must visit, with a bitmask of its ``entries`` there."""
    targets = pc.coalesce(branches["region"], branches["child"])
    _, first_idx, target_ids = np.unique(
        targets.to_numpy(), return_index=True, return_inverse=True
    )
    bits = branches["bit"].to_numpy()[:, None] * (
        target_ids[:, None] == np.arange(len(first_idx))
    )
    own_block_idx = (
        pc.index_in(seekers["home"], branches["child"].chunk(0))
        .fill_null(-1)
        .to_numpy()
    )
    entry_masks = (
        _compute_search_mask(seekers, branches, **options)
        & (own_block_idx[:, None] != np.arange(len(branches)))
    ) @ bits
    rows, columns = np.nonzero(entry_masks)
    cells = targets.take(first_idx[columns])
    is_region = branches["region"].is_valid().take(first_idx[columns])
    return with_arrays(
        seekers.take(rows),
        cell=cells,
        has_arrived=is_region,
        entries=entry_masks[rows, columns],
    )


def _search_region(
    seekers: pa.Table,
    residents: pa.Table,
    search: SearchSpec,
    meter: Accumulator | None,
    at_once: int,
) -> pa.Table | None:
    """Search the blocks of one region and combine the results. ``residents`` holds its branches and candidates."""
    branches = residents.filter(residents["child"].is_valid())
    candidates = residents.filter(residents["child"].is_null())

    def search_branch(rows: np.ndarray, branch: dict) -> Iterator[pa.Table]:
        if branch["is_block"]:
            block = candidates.filter(pc.equal(candidates["parent"], branch["child"]))
            rows = rows[
                pc.not_equal(seekers["home"].take(rows), branch["child"]).to_numpy()
            ]
            for offset in range(0, len(rows), at_once):
                queries = seekers.take(rows[offset : offset + at_once])
                yield search.report(
                    queries, block, _find_pairs(queries, block, search, meter)
                )
        elif len(rows):
            children = branches.filter(pc.equal(branches["parent"], branch["child"]))
            search_mask = _compute_search_mask(
                seekers.take(rows), children, search, meter, at_once
            )
            for child_mask, child in zip(
                search_mask.T, children.select(["child", "is_block"]).to_pylist()
            ):
                yield from search_branch(rows[child_mask], child)

    entry_masks = seekers["entries"].to_numpy()
    results = []
    for entry in (
        branches.filter(branches["is_entry"])
        .select(["child", "is_block", "bit"])
        .to_pylist()
    ):
        results.extend(search_branch(np.flatnonzero(entry_masks & entry["bit"]), entry))
    return pa.concat_tables(results).combine_chunks() if results else None


def _find_pairs(
    seekers: pa.Table,
    candidates: pa.Table,
    search: SearchSpec,
    meter: Accumulator | None,
) -> NeighbourPairs:
    query_vectors = to_matrix(seekers["vector"])
    candidate_vectors = to_matrix(candidates["vector"])
    query_errors = rounding_error_bound(query_vectors)
    candidate_errors = rounding_error_bound(candidate_vectors)
    matches = []
    for rows, radii, members in _iter_leaf_visits(seekers, candidates, search, meter):
        sq_distances = squared_distances(
            query_vectors[rows], candidate_vectors[members]
        )
        in_range = np.nonzero(
            sq_distances - candidate_errors[members]
            <= (radii**2 + query_errors[rows])[:, None]
        )
        matches.append(
            (rows[in_range[0]], members[in_range[1]], sq_distances[in_range])
        )
        if meter is not None:
            meter.add(sq_distances.size)
    query_idx, candidate_idx, sq_distances = map(np.concatenate, zip(*matches))
    margins = _ROUNDING_ERROR_FACTOR * (
        query_errors[query_idx] + candidate_errors[candidate_idx]
    )
    for threshold in search.sharp:
        borderline = np.flatnonzero(np.abs(sq_distances - threshold**2) <= margins)
        for batch in np.array_split(
            borderline, len(borderline) // len(query_vectors) + 1
        ):
            sq_distances[batch] = (
                (
                    query_vectors[query_idx[batch]]
                    - candidate_vectors[candidate_idx[batch]]
                )
                ** 2
            ).sum(axis=1)
    return NeighbourPairs(query_idx, candidate_idx, np.sqrt(sq_distances))


def _iter_leaf_visits(
    seekers: pa.Table,
    candidates: pa.Table,
    search: SearchSpec,
    meter: Accumulator | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each leaf of a block, yield the query rows that must search it, their radii, and its candidate rows."""
    query_vectors = to_matrix(seekers["vector"])
    candidate_vectors = to_matrix(candidates["vector"])
    pruning_stats = to_matrix(candidates["peaks"])
    # Each leaf adds a few distance computations per candidate, which only pays off with enough query points.
    num_leaves = max(
        min(len(candidate_vectors) // LEAF_POINTS, len(query_vectors) // 8, FAN_OUT), 1
    )
    pivots = fit_pivots(
        candidate_vectors,
        np.ones(len(candidate_vectors)),
        candidate_vectors[:: len(candidate_vectors) // num_leaves][:num_leaves],
    )
    non_empty, leaf_ids = np.unique(
        nearest_pivots(candidate_vectors, pivots), return_inverse=True
    )
    leaf_members = [np.flatnonzero(leaf_ids == leaf) for leaf in range(len(non_empty))]
    pivot_distances = np.linalg.norm(
        candidate_vectors - pivots[non_empty][leaf_ids], axis=1
    )
    lower_bounds = distance_lower_bounds(
        query_vectors,
        pivots[non_empty],
        np.array([pivot_distances[members].max() for members in leaf_members]),
    )
    radii = np.broadcast_to(
        search.reach(
            seekers,
            np.array([pruning_stats[members].max(axis=0) for members in leaf_members]),
        ),
        lower_bounds.shape,
    )
    if meter is not None:
        meter.add(lower_bounds.size + 3 * num_leaves * len(candidate_vectors))
    for leaf, members in enumerate(leaf_members):
        rows = np.flatnonzero(lower_bounds[:, leaf] <= radii[:, leaf])
        yield rows, radii[rows, leaf], members


register_pickle_by_value(__name__)
