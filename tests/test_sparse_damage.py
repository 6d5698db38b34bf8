"""Sparse perturbation skips rescoring duplicate rows, while each run still counts every row."""

from dunlin.models.perturbation import (
    SCENARIOS,
    apply_perturbations,
    compute_perturbed_confusion,
)
from dunlin.models.registry import get_production_model
from dunlin.models.training import TEST, labelled_rows
from dunlin.sources.workspace import pin
from tests.support import assert_same_rows


def test_sparse_perturbation_matches_dense_confusion_counts_with_fewer_rows(
    spark, sample
):
    model = get_production_model(spark, sample)
    test_df = pin(labelled_rows(spark, sample).filter(TEST))
    seeds = [101, 102, 103]
    confusion_df = compute_perturbed_confusion(
        model, test_df, pin(model.confusion(test_df)), seeds=seeds
    )
    assert_same_rows(
        confusion_df,
        model.confusion(apply_perturbations(test_df, seeds=seeds), "escenario", "seed"),
        tolerance=0,
    )
    assert apply_perturbations(
        test_df, seeds=seeds, sparse=True
    ).count() < 0.65 * test_df.count() * len(SCENARIOS) * len(seeds)
