"""Grid search scores its models in one batch, with the same confusion counts as scoring each separately."""

from dataclasses import replace

import pytest

from dunlin.models import tuning
from dunlin.models.logistic import LogisticTrainer, LogisticParams, confusions_by_side
from dunlin.models.training import TRAIN, TrainingSet, labelled_rows
from dunlin.sources.workspace import pin
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, sample):
    return pin(labelled_rows(spark, sample))


def test_batched_counts_match_single_models_with_ties_non_finite_inputs_and_unseen_class(
    rows,
):
    trainer = LogisticTrainer(
        TrainingSet(rows.filter(f"{TRAIN} AND target_mora != '+90'"))
    )
    fitted_model = trainer.fit(LogisticParams(c=0.01, class_weight="none", tol=0.001))
    zero_model = replace(
        fitted_model,
        intercepts=[0.0] * 3,
        coefficients=[[0.0] * len(row) for row in fitted_model.coefficients],
    )
    # These non-finite amounts are synthetic test data.
    non_finite_df = rows.withColumn(
        "monto", rows.num_corte.cast("double") * float("inf")
    )
    eval_df = pin(rows.unionByName(non_finite_df))
    batched_counts_df = pin(confusions_by_side([fitted_model, zero_model], eval_df))
    for i, model in enumerate([fitted_model, zero_model]):
        assert_same_rows(
            batched_counts_df.filter(f"model = {i}"),
            model.confusion(eval_df, "conjunto"),
        )


def test_grid_search_scores_all_models_in_one_pass(rows, monkeypatch):
    batch_sizes = []

    def spy_confusions_by_side(models, labelled_df):
        batch_sizes.append(len(models))
        return confusions_by_side(models, labelled_df)

    monkeypatch.setattr(tuning, "confusions_by_side", spy_confusions_by_side)
    assert tuning.run_grid_search(rows.filter(TRAIN)).experiments.count() == 40
    assert batch_sizes and set(batch_sizes) == {20}
