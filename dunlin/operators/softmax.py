"""Multinomial logistic regression by Newton's method, for tables with many rows and few columns.

Each pass over the data aggregates the loss, its gradient and its Hessian. Gradient methods need dozens of passes when
features are correlated, whereas Newton's method is unaffected and needs only a few when warm-started from the optimum
of a bounded sample. Large tables also use intermediate samples of increasing size, so most iterations read only a
fraction of the data. Sampling affects only the starting point: the final optimum is computed over all rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.vectors import vector_sum
from dunlin.operators.arrays import from_matrix, register_pickle_by_value, to_matrix
from dunlin.sources.workspace import Pin, pin

WARM_START_ROWS = 8192

# Maximum number of partial sums collected to the driver per pass.
_REDUCE_FAN_IN = 16
_CHUNK_ROWS = 1024
# Each intermediate sample is this many times smaller than the next, and several times larger than the warm-start one.
_SUBSAMPLE_FACTOR = 16
_MIN_SUBSAMPLE_ROWS = 4 * WARM_START_ROWS
# A block encodes a matrix whose columns are the intercept term (1), features, label, weight and sampling weight.
_BLOCK_SCHEMA = "values binary, sizes array<int>, codes binary, rows int"
_MAX_DICTIONARY_SIZE = 256


class SoftmaxRegression:
    """Softmax regression on ``size`` rows with a ``vector`` of ``inputs`` features, a 0-based ``label`` and a ``weight``.

    The rows are read once and encoded as compact blocks, which ``keep`` materialises and each pass decodes to NumPy.
    """

    def __init__(
        self, rows: DataFrame, size: int, inputs: int, classes: int, keep: Pin = pin
    ):
        self._inputs, self._classes = inputs, classes
        self._tables = [keep(rows.mapInArrow(_encode_batches, _BLOCK_SCHEMA))]
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        while size // _SUBSAMPLE_FACTOR >= _MIN_SUBSAMPLE_ROWS:
            subsample = self._tables[0].mapInArrow(
                partial(_sample_by_leverage, share=1 / _SUBSAMPLE_FACTOR), _BLOCK_SCHEMA
            )
            self._tables.insert(0, keep(subsample.coalesce(parallelism)))
            size //= _SUBSAMPLE_FACTOR
        self._sample = (
            self._tables[0]
            .mapInArrow(
                partial(_sample_by_leverage, share=WARM_START_ROWS / size),
                _BLOCK_SCHEMA,
            )
            .toArrow()
        )

    def fit(
        self, penalty: float, weighted: bool, max_passes: int, tolerance: float
    ) -> tuple[np.ndarray, int]:
        """Return the intercept and coefficients (one row per class) and the number of passes over the full data.

        Minimises the total log loss plus an L2 term of ``penalty / 2`` times the squared coefficients. Stops after the
        first step whose predicted decrease is at most ``tolerance`` times the objective.
        """
        penalties = np.tile([0, *[penalty] * self._inputs], (self._classes, 1))
        parameters = np.zeros(penalties.shape)
        sample = np.vstack([*_decode_blocks(self._sample.to_batches())])
        if len(np.unique(sample[:, -3])) == self._classes:
            parameters, _ = _minimise(
                lambda x: _compute_loss_terms([sample], x, weighted),
                parameters,
                penalties,
                max_passes,
                tolerance,
            )
        for blocks in self._tables:
            parameters, passes = _minimise(
                partial(_aggregate_loss_terms, blocks, weighted),
                parameters,
                penalties,
                max_passes,
                tolerance,
            )
        return parameters, passes


def _aggregate_loss_terms(
    blocks: DataFrame, weighted: bool, parameters: np.ndarray
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "sums": from_matrix(
                    _compute_loss_terms(_decode_blocks(batches), parameters, weighted)[
                        None
                    ]
                )
            }
        )

    partial_sums = blocks.mapInArrow(aggregate_partition, "sums array<double>")
    if blocks.rdd.getNumPartitions() > _REDUCE_FAN_IN:
        partial_sums = partial_sums.withColumn(
            "lot", F.spark_partition_id() % _REDUCE_FAN_IN
        )
        partial_sums = partial_sums.groupBy("lot").agg(vector_sum("sums").alias("sums"))
    return to_matrix(partial_sums.toArrow()["sums"]).sum(axis=0)


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ones = np.ones(len(batch))
        yield _encode_block(
            np.column_stack(
                [
                    ones,
                    to_matrix(batch["vector"]),
                    batch["label"],
                    batch["weight"],
                    ones,
                ]
            )
        )


def _encode_block(matrix: np.ndarray) -> pa.RecordBatch:
    """Encode a matrix as a block.

    Every pass transfers all blocks, so low-cardinality columns are dictionary-encoded to one byte per row.
    """
    values, codes = [], []
    for column_bits in np.ascontiguousarray(matrix.T).view(np.int64):
        encoded = pa.array(column_bits).dictionary_encode()
        if len(encoded.dictionary) <= _MAX_DICTIONARY_SIZE:
            values.append(encoded.dictionary.to_numpy())
            codes.append(encoded.indices.to_numpy().astype(np.uint8))
        else:
            values.append(column_bits)
    return pa.record_batch(
        {
            "values": [b"".join(values)],
            "sizes": pa.array([list(map(len, values))], pa.list_(pa.int32())),
            "codes": [b"".join(codes)],
            "rows": pa.array([len(matrix)], pa.int32()),
        }
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.to_pylist():
            sizes = np.array(block["sizes"])
            num_rows = block["rows"]
            codes = iter(
                np.frombuffer(block["codes"], np.uint8).reshape(
                    (sizes <= _MAX_DICTIONARY_SIZE).sum(), num_rows
                )
            )
            columns = np.empty((len(sizes), num_rows))
            for column, values in zip(
                columns, np.split(np.frombuffer(block["values"]), sizes.cumsum()[:-1])
            ):
                column[:] = (
                    values.take(next(codes))
                    if len(values) <= _MAX_DICTIONARY_SIZE
                    else values
                )
            yield columns.T


def _sample_by_leverage(
    batches: Iterator[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    """Systematically sample about ``share`` of the rows, weighting each by its inverse inclusion probability.

    Half of the probability mass is proportional to leverage, because a few outliers can determine a coefficient and a
    warm start that misses them is far from the optimum.
    """
    # Offset each partition along the golden-ratio sequence, so that even tiny partitions contribute proportionally.
    offset = TaskContext.get().partitionId() * 0.618033988749895 % 1
    for matrix in filter(len, _decode_blocks(batches)):
        features = matrix[:, :-3]
        leverages = (
            (
                features
                @ np.linalg.pinv(features.T @ features, hermitian=True)
                * features
            )
            .sum(axis=1)
            .clip(0)
        )
        inclusion_probs = np.minimum(share * (1 + leverages / leverages.mean()) / 2, 1)
        cumulative_probs = offset + np.cumsum(inclusion_probs)
        offset = cumulative_probs[-1] % 1
        is_sampled = np.diff(cumulative_probs // 1, prepend=0) > 0
        yield _encode_block(
            np.column_stack(
                [matrix[is_sampled, :-1], (matrix[:, -1] / inclusion_probs)[is_sampled]]
            )
        )


def _minimise(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    penalties: np.ndarray,
    max_passes: int,
    tolerance: float,
) -> tuple[np.ndarray, int]:
    # The loss is invariant to shifting all intercepts equally. The outer product makes the Hessian non-singular and
    # keeps the sum of the intercepts fixed.
    is_intercept = penalties.ravel() == 0
    regulariser = np.diag(penalties.ravel()) + np.outer(is_intercept, is_intercept)
    best = initial
    best_objective = np.inf
    step = np.zeros_like(initial)
    for passes in range(1, max_passes + 1):
        candidate = best + step
        loss, gradient, upper_triangles = np.split(
            loss_terms_fn(candidate), [1, 1 + initial.size]
        )
        if (
            objective := loss[0] + (penalties * candidate**2).sum() / 2
        ) > best_objective:
            step /= 2
            continue
        gradient = gradient + (penalties * candidate).ravel()
        step = -np.linalg.solve(
            _assemble_hessian(upper_triangles, *initial.shape) + regulariser, gradient
        ).reshape(initial.shape)
        best, best_objective = candidate, objective
        if -gradient @ step.ravel() / 2 <= tolerance * objective:
            return best + step, passes
    return best, max_passes


def _compute_loss_terms(
    matrices: Iterable[np.ndarray], parameters: np.ndarray, weighted: bool
) -> np.ndarray:
    """Return the log loss, its gradient and its Hessian components, concatenated into one vector.

    The Hessian is assembled from one symmetric matrix per pair of classes, so only their upper triangles are included.
    """
    (classes, num_features), loss, gradient = (
        parameters.shape,
        0.0,
        np.zeros_like(parameters),
    )
    class_pairs = list(combinations(range(classes), 2))
    gram_matrices = np.zeros((len(class_pairs), num_features, num_features))
    for matrix in matrices:
        for chunk in np.array_split(matrix, len(matrix) // _CHUNK_ROWS + 1):
            features, (labels, weights, sampling_weights) = chunk.T[:-3], chunk.T[-3:]
            weights = weights * sampling_weights if weighted else sampling_weights
            one_hot = labels == np.arange(classes)[:, None]
            logits = parameters @ features
            logits -= logits.max(axis=0)
            log_probs = logits - np.log(np.exp(logits).sum(axis=0))
            probs = np.exp(log_probs)
            loss -= weights @ (log_probs * one_hot).sum(axis=0)
            gradient += (probs - one_hot) * weights @ features.T
            for pair_index, (i, j) in enumerate(class_pairs):
                scaled = features * np.sqrt(weights * probs[i] * probs[j])
                gram_matrices[pair_index] += scaled @ scaled.T
    return np.concatenate(
        [
            [loss],
            gradient.ravel(),
            gram_matrices[:, *np.triu_indices(num_features)].ravel(),
        ]
    )


def _assemble_hessian(
    upper_triangles: np.ndarray, classes: int, num_features: int
) -> np.ndarray:
    hessian = np.zeros(2 * (classes, num_features))
    gram = np.empty((num_features, num_features))
    upper_indices = np.triu_indices(num_features)
    for (i, j), triangle in zip(
        combinations(range(classes), 2),
        upper_triangles.reshape(-1, len(upper_indices[0])),
    ):
        gram[upper_indices] = gram.T[upper_indices] = triangle
        hessian[[i, j], :, [i, j]] += gram
        hessian[[i, j], :, [j, i]] -= gram
    return hessian.reshape(classes * num_features, -1)


register_pickle_by_value(__name__)
