"""The robustness report preprocesses the training data once for both the baseline and tuned models."""

from dunlin.models import registry
from dunlin.plans.robustness.report import robustness_report
from tests.support import create_dataset, read_rows


def test_baseline_model_reuses_preprocessed_training_data(
    spark, sample, tmp_path, monkeypatch
):
    # Use a separate session to distinguish this report's fits from those started by other tests.
    session = spark.newSession()
    fit_logistic = registry.fit_logistic
    same_session_flags = []

    def spy_fit_logistic(train_df):
        same_session_flags.append(train_df.sparkSession is session)
        return fit_logistic(train_df)

    monkeypatch.setattr(registry, "fit_logistic", spy_fit_logistic)
    fresh_data_dir = create_dataset(
        tmp_path, sample, division_facturas=read_rows(sample, "division_facturas")
    )
    scores = dict(
        robustness_report(session, fresh_data_dir)
        .select("escenario", "f1_macro")
        .collect()
    )
    assert not any(same_session_flags)
    assert scores["baseline"] == scores["volumen_10x"] > 0 < scores["modelo_ajustado"]
