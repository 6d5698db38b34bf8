"""Tests for the perturbation scenarios used in robustness reports."""

import numpy as np
import pytest

from dunlin.definitions import load_sql_definition
from dunlin.features.predictors import PREDICTORS
from dunlin.models.perturbation import (
    FEATURE_GROUPS,
    SCENARIOS,
    Scenario,
    apply_perturbations,
)
from dunlin.models.registry import get_production_model
from dunlin.models.training import TEST, labelled_rows
from dunlin.plans.robustness.report import robustness_report
from dunlin.sources.workspace import pin
from tests.naive_model import NaiveModel, macro_f1
from tests.support import run_sql


@pytest.fixture(scope="module")
def rows(larger_sample):
    return run_sql(load_sql_definition("labelled_rows"), larger_sample).to_pandas()


@pytest.fixture(scope="module")
def f1_of(spark, larger_sample):
    model = NaiveModel(get_production_model(spark, larger_sample))
    return lambda rows: pytest.approx(macro_f1(rows.target_mora, model.classes(rows)))


def test_perturbations_have_expected_magnitude_and_are_independent_of_partitioning(
    spark, larger_sample
):
    test_df = (
        labelled_rows(spark, larger_sample)
        .where(TEST)
        .dropna(subset=["monto"])
        .where("monto != 0")
    )
    scenarios = [Scenario("clean"), *SCENARIOS]
    perturbed, repartitioned = (
        apply_perturbations(pin(df), scenarios, [101])
        .toArrow()
        .to_pandas()
        .set_index(["escenario", "posicion"])
        .sort_index()
        for df in (test_df, test_df.repartition(3))
    )
    clean = perturbed.loc["clean"]
    assert np.allclose(
        perturbed.select_dtypes("number"),
        repartitioned.select_dtypes("number"),
        equal_nan=True,
    )
    assert all(
        perturbed.loc[name].target_mora.equals(clean.target_mora)
        for name, *_ in SCENARIOS
    )

    scale_factors = (perturbed.loc["outlier_5x_10"].monto / clean.monto).round(9)
    assert scale_factors.value_counts().to_dict() == {
        5: len(clean) // 10,
        1: len(clean) - len(clean) // 10,
    }
    noisy = perturbed.loc["noise_20"]
    assert (noisy.dias_hasta_vence - clean.dias_hasta_vence).std() == pytest.approx(
        0.2 * clean.dias_hasta_vence.std(), 0.1
    )
    assert (
        noisy.friccion_contacto.between(0, 1).all()
        and noisy.dias_mora_observable.min() == 0
    )
    assert noisy.sector_retail.equals(clean.sector_retail)
    assert perturbed.loc["missing_30"].monto.isna().mean() == pytest.approx(
        0.3, abs=0.04
    )
    assert {
        name
        for name in PREDICTORS
        if perturbed.loc["missing_contact"][name].isna().all()
    } == set(FEATURE_GROUPS["contact"])
    assert perturbed.loc["combined"].sin_gestion_previa.isna().mean() == pytest.approx(
        0.5, abs=0.04
    )
