"""Tests for model convergence, scoring input validation and hyperparameter selection."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from dunlin.definitions import load_sql_definition
from dunlin.errors import InputError
from dunlin.models.logistic import LogisticParams
from dunlin.models.registry import get_production_model
from dunlin.models.training import labelled_rows
from dunlin.models.tuning import TrialResult, rank_settings, select_settings
from dunlin.operators.arrays import from_matrix
from dunlin.operators.softmax import SoftmaxRegression
from dunlin.sources.workspace import pin
from tests.support import run_sql


@pytest.fixture(scope="module")
def rows(larger_sample):
    return run_sql(load_sql_definition("labelled_rows"), larger_sample).to_pandas()


def test_fit_converges_with_outliers_and_many_partitions(spark):
    rng, num_rows = np.random.default_rng(0), 30_000
    features = rng.normal(size=(num_rows, 3)) @ [[1, 1, 1], [0, 0.01, 0], [0, 0, 0]]
    labels = (features[:, :1] * [-1, 0, 1] + rng.gumbel(size=(num_rows, 3))).argmax(
        axis=1
    )
    features[:12, 1] = 500
    table = pa.table(
        {"vector": from_matrix(features), "label": labels, "weight": np.ones(num_rows)}
    )
    regression = SoftmaxRegression(
        pin(spark.createDataFrame(table).repartition(70)), num_rows, inputs=3, classes=3
    )
    coefficients, num_passes = regression.fit(
        penalty=2.0, weighted=False, max_passes=100, tolerance=1e-10
    )
    exp_logits = np.exp(features @ coefficients[:, 1:].T + coefficients[:, 0])
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[labels]
    assert (
        np.abs(residuals.T @ features + 2 * coefficients[:, 1:]).max()
        < 1e-3
        > np.abs(residuals.sum(axis=0)).max()
    )
    assert num_passes < 8


def test_scoring_reports_missing_predictor(spark, larger_sample):
    with pytest.raises(InputError, match="ratio_monto"):
        get_production_model(spark, larger_sample).score(
            labelled_rows(spark, larger_sample).drop("ratio_monto")
        )


@pytest.mark.parametrize(("runner_up", "chosen"), [(0.596, 2.0), (0.59, 1.0)])
def test_prefers_converged_params_only_within_score_tolerance(runner_up, chosen):
    trial_results = {
        LogisticParams(c=2.0): TrialResult(0.7, runner_up, 0.5, 0.1, True),
        LogisticParams(): TrialResult(0.7, 0.6, 0.5, 0.1, False),
    }
    assert select_settings(rank_settings(trial_results), trial_results).c == chosen
