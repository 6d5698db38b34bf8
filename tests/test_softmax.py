"""Softmax regression on large inputs sends little data to the driver and needs few full passes."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from dunlin.operators import softmax
from dunlin.operators.arrays import from_matrix


def test_task_result_is_under_a_fifth_of_full_hessian_size():
    features = np.random.default_rng(0).normal(size=(50, 48))
    parameters = np.zeros((4, 48))
    loss_terms = softmax._compute_loss_terms(
        [np.c_[features, np.arange(50) % 4, np.ones((50, 2))]],
        parameters,
        weighted=True,
    )
    expected = np.kron(np.eye(4) / 4 - 1 / 16, features.T @ features)
    assert np.allclose(
        softmax._assemble_hessian(loss_terms[1 + parameters.size :], 4, 48), expected
    )
    assert loss_terms.size < expected.size / 5


def test_fit_with_intermediate_samples_converges_to_full_data_optimum(spark, tmp_path):
    rng, num_rows = np.random.default_rng(1), 600_000
    features = rng.normal(size=(num_rows, 2))
    labels = (features[:, :1] * [-1, 0, 1] + rng.gumbel(size=(num_rows, 3))).argmax(
        axis=1
    )
    table = pa.table(
        {"vector": from_matrix(features), "label": labels, "weight": np.ones(num_rows)}
    )
    pq.write_table(table, tmp_path / "rows.parquet")
    train_df = spark.read.parquet(str(tmp_path))
    coefficients, num_passes = softmax.SoftmaxRegression(
        train_df, num_rows, inputs=2, classes=3
    ).fit(1.0, False, 100, 1e-10)
    exp_logits = np.exp(features @ coefficients[:, 1:].T + coefficients[:, 0])
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[labels]
    assert (
        np.abs(residuals.T @ features + coefficients[:, 1:]).max() < 1e-3
        and num_passes <= 3
    )
