"""K-means with many concurrent starts, each initialised and iterated on the full dataset.

Spark ML fits one start at a time, each with its own series of passes over the data, which rules out a search over
thousands of starts. Here all starts share every pass: tasks emit a partial result per start, and Spark aggregates them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from dunlin.errors import InputError
from dunlin.functions.vectors import vector_sum
from dunlin.operators.arrays import (
    from_matrix,
    register_pickle_by_value,
    squared_distances,
    to_matrix,
)

MAX_ITERATIONS = 300

# A start has converged when updating its centres would reduce its inertia by less than this fraction.
TOLERANCE = 1e-5

# Task overhead recurs on every iteration, so partitions with fewer (point, start) pairs than this are coalesced.
MIN_ASSIGNMENTS_PER_TASK = 500_000

_POINT_BATCH_SIZE = 256


class KMeansParams(NamedTuple):
    """Parameters for fitting ``k`` clusters as the best of ``n_init`` starts; ``init`` is ``k-means++`` or ``random``."""

    k: int
    init: str
    n_init: int


class KMeansSolution(NamedTuple):
    """Cluster centres in canonical order, and the sum of squared distances from each point to its cluster mean."""

    centres: np.ndarray
    inertia: float


class _InitState(NamedTuple):
    """Initialisation state of one start: the centres so far, the init method, and the ID of its random stream."""

    centres: np.ndarray
    init: str
    number: int


def fit_kmeans(
    points: DataFrame, key: str, param_grid: Sequence[KMeansParams], seed: int
) -> list[KMeansSolution]:
    """Fit a pinned DataFrame of ``key`` and ``vector``, returning the lowest-inertia solution per parameter set.

    Parameter sets that differ only in ``n_init`` share their common starts, and the initial centres for a larger ``k``
    extend those for a smaller one. The number of clusters never exceeds the number of distinct points.
    """
    num_points, num_dims = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_points:
        raise InputError("There are no points to cluster")
    starts = sorted(
        {(k, init, run) for k, init, n_init in param_grid for run in range(n_init)}
    )
    hashed_points = points.select("vector", F.xxhash64(key, F.lit(seed)).alias("luck"))
    hashed_points = hashed_points.coalesce(
        math.ceil(num_points * len(starts) / MIN_ASSIGNMENTS_PER_TASK)
    )

    states = [
        _InitState(np.empty((0, num_dims)), *init_key)
        for init_key in sorted({start[1:] for start in starts})
    ]
    for _ in range(max(params.k for params in param_grid)):
        states = _add_next_centre(hashed_points, states)
    initial_centres = {(state.init, state.number): state.centres for state in states}
    solutions = dict(
        zip(
            starts,
            _run_lloyd(
                hashed_points,
                [initial_centres[init, run][:k] for k, init, run in starts],
            ),
        )
    )
    # Compare inertias at ten significant digits so that floating-point summation order cannot break ties.
    return [
        min(
            (solutions[k, init, run] for run in range(n_init)),
            key=lambda solution: float(f"{solution.inertia:.9e}"),
        )
        for k, init, n_init in param_grid
    ]


def with_cluster_labels(
    points: DataFrame, solutions: Sequence[KMeansSolution]
) -> DataFrame:
    """Add a ``labels`` array with the index of the point's nearest centre in each solution."""
    all_centres = [solution.centres for solution in solutions]

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            nearest = [
                squared_distances(vectors, centres).argmin(axis=1)
                for centres in all_centres
            ]
            yield batch.append_column("labels", from_matrix(np.column_stack(nearest)))

    return points.mapInArrow(
        assign_labels,
        StructType([*points.schema, StructField("labels", ArrayType(LongType()))]),
    )


def _add_next_centre(points: DataFrame, draws: list[_InitState]) -> list[_InitState]:
    samples = _aggregate_in_one_pass(points, draws, _sample_candidates, F.min("result"))
    return [
        (
            state._replace(centres=np.vstack([state.centres, sample[1:]]))
            if np.isfinite(sample[0])
            else state
        )
        for state, sample in zip(draws, samples)
    ]


def _sample_candidates(
    vectors: np.ndarray, luck: np.ndarray, draws: list[_InitState]
) -> list[np.ndarray]:
    return [_sample_candidate(vectors, luck, state) for state in draws]


def _sample_candidate(
    vectors: np.ndarray, luck: np.ndarray, state: _InitState
) -> np.ndarray:
    """Draw one point by weighted sampling, returning its sampling key followed by its coordinates.

    Each key is an exponential variate, derived from the point's hash in ``luck``, divided by the point's weight. The
    point with the smallest key is selected.
    """
    stream_id = state.number << 20 | len(state.centres)
    hashes = (luck.view(np.uint64) | 1) * np.uint64(
        pow(0x9E3779B97F4A7C15, stream_id, 2**64)
    )
    sample_keys = -np.log(((hashes >> 12) + 0.5) * 2.0**-52)
    if len(state.centres):
        min_sq_distances = squared_distances(state.centres, vectors).min(axis=0)
        weights = min_sq_distances if state.init == "k-means++" else 1
        sample_keys = np.divide(
            sample_keys,
            weights,
            out=np.full_like(sample_keys, np.inf),
            where=min_sq_distances > 1e-9,
        )
    return np.append(sample_keys.min(), vectors[sample_keys.argmin()])


def _run_lloyd(
    points: DataFrame, initial_centres: list[np.ndarray]
) -> list[KMeansSolution]:
    """Run Lloyd's algorithm from each set of initial centres, deduplicating starts that reach the same centres."""
    active, solutions = dict(enumerate(initial_centres)), {}
    for _ in range(MAX_ITERATIONS):
        active = {
            start: centres[np.lexsort(centres.round(9).T[::-1])]
            for start, centres in active.items()
        }
        dedup_keys = {
            start: centres.round(9).tobytes() for start, centres in active.items()
        }
        distinct = {dedup_key: active[start] for start, dedup_key in dedup_keys.items()}
        totals = _aggregate_in_one_pass(
            points,
            list(distinct.values()),
            _compute_cluster_totals,
            vector_sum("result"),
        )
        updates = dict(zip(distinct, map(_update_centres, distinct.values(), totals)))
        active, to_reseed = {}, {}
        for start, dedup_key in dedup_keys.items():
            means, inertia, converged = updates[dedup_key]
            solutions[start] = KMeansSolution(distinct[dedup_key], inertia)
            if len(means) < len(distinct[dedup_key]):
                to_reseed[start] = _InitState(means, "k-means++", start)
            elif not converged:
                active[start] = means
        if to_reseed:
            active |= zip(
                to_reseed,
                (
                    state.centres
                    for state in _reseed_empty_clusters(
                        points, to_reseed, initial_centres
                    )
                ),
            )
        if not active:
            break
    return [solutions[start] for start in range(len(initial_centres))]


def _reseed_empty_clusters(
    points: DataFrame, draws: dict[int, _InitState], initial_centres: list[np.ndarray]
) -> list[_InitState]:
    """Sample new centres to replace those of empty clusters."""
    reseeded = list(draws.values())
    for _ in range(
        max(
            len(initial_centres[start]) - len(state.centres)
            for start, state in draws.items()
        )
    ):
        reseeded = _add_next_centre(points, reseeded)
    return [
        state._replace(centres=state.centres[: len(initial_centres[start])])
        for start, state in zip(draws, reseeded)
    ]


def _compute_cluster_totals(
    vectors: np.ndarray, _: np.ndarray, starts: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the count, sum of squared distances and vector sum of the points assigned to each centre of each start.

    Starts with the same number of centres share each matrix product, in batches small enough to fit in the CPU cache.
    """
    totals = {}
    for k in set(map(len, starts)):
        start_ids = [
            start_id for start_id, centres in enumerate(starts) if len(centres) == k
        ]
        stacked = np.stack([starts[start_id] for start_id in start_ids], axis=1)
        batches = np.array_split(vectors, len(vectors) // _POINT_BATCH_SIZE + 1)
        summed = sum(_compute_stacked_totals(batch, stacked) for batch in batches)
        totals |= {
            start_id: summed[:, position].ravel()
            for position, start_id in enumerate(start_ids)
        }
    return [totals[start_id] for start_id in range(len(starts))]


def _compute_stacked_totals(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute cluster totals for ``centres``, indexed by cluster and start. Ties go to the first centre."""
    k, num_starts, num_dims = centres.shape
    distances = squared_distances(centres.reshape(-1, num_dims), vectors).reshape(
        k, num_starts, -1
    )
    is_nearest = distances == distances.min(axis=0)
    for cluster in range(1, k):
        is_nearest[cluster] &= ~is_nearest[:cluster].any(axis=0)
    membership = is_nearest.astype(float)
    sums = (membership.reshape(k * num_starts, -1) @ vectors).reshape(centres.shape)
    return np.dstack(
        [membership.sum(axis=2), np.einsum("ijk,ijk->ij", membership, distances), sums]
    )


def _update_centres(
    centres: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Return the means of the non-empty clusters, the inertia about those means, and whether the start converged."""
    totals = totals.reshape(len(centres), -1)
    has_points = totals[:, 0] > 0.5
    sizes = totals[has_points, :1]
    cost = totals[:, 1].sum()
    sums = totals[has_points, 2:]
    gain = (sizes * (sums / sizes - centres[has_points]) ** 2).sum()
    return sums / sizes, max(float(cost - gain), 0.0), gain <= TOLERANCE * cost + 1e-12


def _aggregate_in_one_pass(
    points: DataFrame, states: list, batch_fn: Callable, agg_expr: Column
) -> list[np.ndarray]:
    """Scan the points once. ``batch_fn`` returns an array per state for each batch, and ``agg_expr`` merges them."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            hashes = batch["luck"].to_numpy()
            results = batch_fn(vectors, hashes, states)
            yield pa.record_batch(
                {"question": np.arange(len(states)), "result": results}
            )

    partial_results = points.mapInArrow(
        map_batches, "question bigint, result array<double>"
    )
    results = (
        partial_results.groupBy("question")
        .agg(agg_expr.alias("result"))
        .toArrow()
        .sort_by("question")
    )
    return list(results["result"].to_numpy())


register_pickle_by_value(__name__)
