"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). Each
of a code's four substrings is indexed. Two codes within Hamming distance 4s + 3 differ by at most s bits in some
substring, so probing each index up to s bits away retrieves every code within that radius. The candidates are then
reranked by exact cosine similarity.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and each task searches one shard for
one block. Each shard learns its own rotation, so no vectors are collected to the driver.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.texts import concat_ranges
from dunlin.operators.arrays import to_matrix
from dunlin.operators.frames import create_small_table, summarise, with_sql
from dunlin.operators.ordered import top_per_group

CODE_BITS = 64
SUBSTRING_BITS = 16
NUM_SUBSTRINGS = CODE_BITS // SUBSTRING_BITS
# Average number of vector components per shard or query block: 32 MB of doubles.
COMPONENTS_PER_TASK = 1 << 22

_RESULT_TYPE = pa.struct(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes unit vectors as binary codes by centring them, projecting onto learned axes and taking the signs."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray) -> "BinaryEncoder":
        """Compute the top principal components and rotate them to minimise quantisation error."""
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -CODE_BITS:
        ]
        reduced = centred @ principal_axes
        rotation = _nearest_orthogonal(
            np.random.default_rng(0).normal(size=(reduced.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_orthogonal(
                reduced.T @ np.sign(reduced @ rotation) + 1e-6 * rotation
            )
        return cls(centre, principal_axes @ rotation)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the real-valued projections whose signs form the code."""
        return (unit_vectors - self.centre) @ self.axes

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one 64-bit code per row."""
        return (
            np.packbits(self.project(unit_vectors) > 0, axis=1).view(np.uint64).ravel()
        )


class MultiIndex:
    """An index of binary codes with one hash table per substring, stored in a single bucket array."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        buckets = self._buckets(codes.view(np.uint16).reshape(-1, NUM_SUBSTRINGS))
        self._rows = np.argsort(buckets, kind="stable") // NUM_SUBSTRINGS
        self._sizes = np.bincount(buckets, minlength=NUM_SUBSTRINGS << SUBSTRING_BITS)
        self._starts = np.cumsum(self._sizes) - self._sizes
        masks = np.arange(2**SUBSTRING_BITS, dtype=np.uint16)
        self._flips = [
            masks[np.bitwise_count(masks) == bits, None]
            for bits in range(SUBSTRING_BITS + 1)
        ]

    def probe(self, code: np.uint64, num_flips: int) -> np.ndarray:
        """Return rows with a substring exactly ``num_flips`` bits from that of ``code``. May contain duplicates."""
        buckets = self._buckets(
            np.array([code]).view(np.uint16) ^ self._flips[num_flips]
        )
        return self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]

    def first_met(self, code: np.uint64, num_flips: int, radius: int) -> np.ndarray:
        """Return the distinct rows within ``radius`` that a probe retrieves at ``num_flips`` but not with fewer flips."""
        rows = self.probe(code, num_flips)
        rows = np.sort(rows[self.distances(rows, code) <= radius])
        rows = rows[np.diff(rows, prepend=-1) > 0]
        substring_distances = np.bitwise_count(
            (self.codes[rows] ^ code).view(np.uint16)
        ).reshape(-1, NUM_SUBSTRINGS)
        return rows[np.minimum.reduce(list(substring_distances.T)) == num_flips]

    def distances(self, rows: np.ndarray, code: np.uint64) -> np.ndarray:
        """Return the Hamming distance from ``code`` to each of ``rows``."""
        return np.bitwise_count(self.codes[rows] ^ code)

    @staticmethod
    def _buckets(substrings: np.ndarray) -> np.ndarray:
        return (substrings + (np.arange(NUM_SUBSTRINGS) << SUBSTRING_BITS)).ravel()


class IndexShard:
    """An index of same-dimension vectors. Search cost depends on the candidates retrieved, not on the shard size."""

    def __init__(self, ids: np.ndarray, unit_vectors: np.ndarray, sample: int):
        self.ids, self.directions = ids, unit_vectors
        self.encoder = BinaryEncoder.fit(
            unit_vectors[
                np.argsort(ids, kind="stable")[:: math.ceil(len(ids) / sample)]
            ]
        )
        self.index = MultiIndex(self.encoder.encode(unit_vectors))

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, recall: float
    ) -> list[tuple[int, float]]:
        """Return the top ``k`` (id, cosine) pairs. A candidate is reranked only once all closer codes are retrieved."""
        (code,) = self.encoder.encode(query[None])
        pending = np.empty(0, int)
        top_rows = np.empty(0, int)
        scores = np.empty(0)
        radius = CODE_BITS
        for num_flips in range(SUBSTRING_BITS + 1):
            pending = np.append(pending, self.index.first_met(code, num_flips, radius))
            covered_radius = NUM_SUBSTRINGS * (num_flips + 1) - 1
            is_ready = self.index.distances(pending, code) <= min(
                covered_radius, radius
            )
            rows = pending[is_ready]
            pending = pending[~is_ready]
            rows = rows[self.ids[rows] != query_id]
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, (self.directions[rows] * query).sum(axis=1))
            top_indices = _top_k_indices(self.ids[top_rows], scores, k)
            top_rows = top_rows[top_indices]
            scores = scores[top_indices]
            if len(top_rows) == k:
                query_proj = self.encoder.project(query)
                neighbour_projs = self.encoder.project(self.directions[top_rows])
                radius = min(
                    radius,
                    _estimate_hamming_radius(query_proj, neighbour_projs, recall),
                )
            if covered_radius >= radius:
                break
        return list(zip(self.ids[top_rows].tolist(), scores.tolist()))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    sample: int = 8192,
    components_per_task: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine similarity: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. Scores are exact, in double
    precision, with ties broken by the smaller id. A query's Hamming radius grows until a vector as close as its k-th
    best match would fall within it with probability ``recall``. Each shard fits its encoder on at most ``sample`` rows
    and indexes all of its rows.

    Rows are skipped if the id is null or the vector is null, zero, non-finite or contains a null. A query searches only
    vectors of the same dimension. Duplicate ids count once, with their best score. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    valid_queries = _filter_valid_vectors(queries)
    plan = _plan_partitions(valid_vectors, valid_queries, components_per_task)
    plan_df = F.broadcast(
        create_small_table(
            vectors.sparkSession, plan, "width int, shards int, blocks int"
        )
    )
    hash_sql = "pmod(hash(id), {})".format
    replicate_sql = "explode(sequence(0, {} - 1))".format
    vector_shards = with_sql(
        valid_vectors.distinct().join(plan_df, "width"),
        shard=hash_sql("shards"),
        block=replicate_sql("blocks"),
    )
    query_blocks = with_sql(
        valid_queries.distinct().join(plan_df, "width"),
        shard=replicate_sql("shards"),
        block=hash_sql("blocks"),
    )

    def search_shard(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        results = []
        if len(shard_rows) and len(query_rows):
            shard = IndexShard(
                shard_rows["id"].to_numpy(),
                _to_unit_vectors(shard_rows["vector"]),
                sample,
            )
            for query_id, query in zip(
                query_rows["id"].to_pylist(), _to_unit_vectors(query_rows["vector"])
            ):
                results += [
                    (query_id, *neighbour)
                    for neighbour in shard.nearest(query_id, query, k, recall)
                ]
        return pa.Table.from_struct_array(pa.array(results, _RESULT_TYPE))

    # An explicit partition count stops adaptive query execution from coalescing partitions that are small but slow.
    group_keys = ["width", "shard", "block"]
    num_partitions = max(2 * sum(shards * blocks for _, shards, blocks in plan), 1)
    inputs = (
        df.select(*group_keys, "id", "vector") for df in (vector_shards, query_blocks)
    )
    grouped = [
        df.repartition(num_partitions, *group_keys).groupBy(group_keys) for df in inputs
    ]
    matches = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    best_scores = summarise(matches, "query_id", "vec_id", score="max(score)")
    ranked = top_per_group(
        best_scores, [F.desc("score"), "vec_id"], ["query_id"], k, "rank"
    )
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    # Spark orders NaN above every other double, and a null component makes array_contains return null.
    return with_sql(typed, width="size(vector)").filter(
        "id IS NOT NULL AND NOT array_contains(vector, double('-Infinity')) AND array_max(vector) < double('Infinity') "
        "AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    )


def _plan_partitions(
    vectors: DataFrame, queries: DataFrame, components_per_task: int
) -> list[tuple[int, int, int]]:
    """Return the shard and block counts per vector dimension. The collect is bounded by the largest dimension."""
    count_sql = f"ceil(sum(width) / {components_per_task})"
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    counts = (
        summarise(vectors, "width", shards=count_sql)
        .join(summarise(queries, "width", blocks=count_sql), "width")
        .collect()
    )
    cores_per_shard = math.ceil(cores / max(sum(row.shards for row in counts), 1))
    return [
        (width, shards, max(blocks, cores_per_shard))
        for width, shards, blocks in counts
    ]


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` distinct ids, in descending order of score."""
    order = np.lexsort((ids, -scores))
    if len(set(ids[order[:k]])) < len(order[:k]):
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return order[:k]


def _estimate_hamming_radius(
    query: np.ndarray, neighbours: np.ndarray, recall: float
) -> int:
    """Estimate the Hamming radius needed to reach ``recall``.

    Each bit differs between two projections with probability angle / pi, so the distance is approximately binomial.
    """
    norms = np.linalg.norm(neighbours, axis=1) * np.linalg.norm(query)
    cosines = np.divide(
        neighbours @ query, norms, out=np.full(len(norms), -1.0), where=norms > 1e-12
    )
    flip_prob = math.acos(np.clip(cosines.min(), -1, 1)) / math.pi
    return math.ceil(
        CODE_BITS * flip_prob
        + NormalDist().inv_cdf(recall)
        * math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
    )


def _to_unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """L2-normalise the vectors, scaling by the largest component first to avoid overflow or underflow when squaring."""
    vectors = to_matrix(column)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
