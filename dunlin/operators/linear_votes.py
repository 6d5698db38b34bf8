"""Confusion matrix counts for multiple softmax models over the same features, computed in a single pass.

Reading a row and computing its features costs far more than computing one model's logits, so all models share that work.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.operators.arrays import register_pickle_by_value, to_matrix
from dunlin.operators.frames import summarise

_ROW_BATCH_SIZE = 1024


def count_predicted_classes(
    df: DataFrame, parameters: np.ndarray, preference: Sequence[int], groups: int
) -> DataFrame:
    """Count rows as ``n`` per ``model``, ``group`` and ``winner``. ``df`` needs ``vector`` and a zero-based ``group``.

    ``parameters`` holds, for each model, one row per class with its intercept and coefficients. ``winner`` is the index
    in ``preference`` of the most probable class, with ties going to the first. A -1 in ``preference`` denotes a class
    that is absent from all models.
    """
    count_predictions = partial(
        _count_batch_predictions,
        parameters=parameters,
        preference=list(preference),
        groups=groups,
    )
    counts = df.select("vector", "group").mapInArrow(
        count_predictions, "model bigint, group bigint, winner bigint, n bigint"
    )
    return summarise(counts, "model", "group", "winner", n="sum(n)")


def _count_batch_predictions(
    batches: Iterator[pa.RecordBatch],
    parameters: np.ndarray,
    preference: list[int],
    groups: int,
) -> Iterator[pa.RecordBatch]:
    num_models, num_classes, num_params = parameters.shape
    counts = np.zeros((num_models, groups, len(preference)), np.int64)
    flat_params = parameters.reshape(-1, num_params)
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE)
            logits = (
                flat_params[:, :1] + flat_params[:, 1:] @ to_matrix(rows["vector"]).T
            ).reshape(num_models, num_classes, -1)
            exp_logits = np.pad(
                np.exp(logits - logits.max(axis=1, keepdims=True)),
                ((0, 0), (0, 1), (0, 0)),
            )
            predictions = (
                exp_logits[:, preference] / exp_logits.sum(axis=1, keepdims=True)
            ).argmax(axis=1)
            flat_indices = np.ravel_multi_index(
                (np.arange(num_models)[:, None], rows["group"].to_numpy(), predictions),
                counts.shape,
            )
            counts += np.bincount(flat_indices.ravel(), minlength=counts.size).reshape(
                counts.shape
            )
    model, group, prediction = nonzero_indices = counts.nonzero()
    yield pa.record_batch(
        {
            "model": model.copy(),
            "group": group.copy(),
            "winner": prediction.copy(),
            "n": counts[nonzero_indices],
        }
    )


register_pickle_by_value(__name__)
