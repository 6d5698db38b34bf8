"""Test the quality classifier's accuracy on held-out labels and its scores against the Gaussian density formula."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dunlin.llm.quality import (
    drop_low_quality_documents,
    fit_quality_model,
    compute_text_statistics,
)
from dunlin.llm.queries import quality_scores
from dunlin.operators.frames import create_small_table
from tests.llm.support import documents, make_text
from tests.support import read_rows

HIGH_QUALITY_DOCS = [
    (i, make_text(i, 30 + 9 * i).capitalize() + ".") for i in range(40)
]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_DOCS = [
    (100 + i, (make_text(i, 2 + i % 3).upper() + "!!! ") * 20) for i in range(15)
]
EDGE_CASE_DOCS = [
    (200, None),
    (201, ""),
    (202, "\n"),
    (None, "日本語"),
    *[(203, make_text(1, 150_000))] * 2,
]
LABELS = [
    *((doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS),
    *((doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS),
    (0, 1),
    (200, None),
    (None, 0),
]


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels(spark, larger_sample):
    scored_pdf = quality_scores(spark, larger_sample).toArrow().to_pandas()
    assert (
        len(scored_pdf) == len(read_rows(larger_sample, "documents"))
        and scored_pdf.score.between(0, 1).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.DataFrame(read_rows(larger_sample, "labels"))
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_class_densities_match_numpy_reference(spark):
    model = fit_quality_model(
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS),
        labels(spark, LABELS),
        pooling=0,
        shrinkage=0.5,
    )
    good_features, poor_features = (
        compute_text_statistics(pa.array([text for _, text in rows]))
        for rows in (HIGH_QUALITY_DOCS, LOW_QUALITY_DOCS)
    )
    all_features = np.vstack([good_features, poor_features])
    for density, class_features in (
        (model.good, good_features),
        (model.poor, poor_features),
    ):
        covariance = (
            np.cov(class_features.T, bias=True)
            + np.diag(all_features.var(axis=0) + 0.01)
        ) / 2
        deviations = all_features - class_features.mean(axis=0)
        mahalanobis = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        expected = (
            np.log(len(class_features) / len(all_features))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis) / 2
        )
        assert density.log_joint(all_features) == pytest.approx(expected)


def test_scores_edge_cases_and_keeps_high_quality_documents(spark):
    docs_df = documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    model = fit_quality_model(docs_df, labels(spark, LABELS))
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[200] == scores[201] == scores[202] < 0.3
    )
    filtered_df = drop_low_quality_documents(docs_df.where("doc_id IS NOT NULL"), model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [*range(40), 203, 203]
    assert drop_low_quality_documents(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], HIGH_QUALITY_DOCS])
def test_returns_neutral_probability_when_a_class_is_missing(spark, rows):
    model = fit_quality_model(documents(spark, rows), labels(spark, LABELS))
    assert set(
        model.probabilities(
            compute_text_statistics(
                pa.array([HIGH_QUALITY_DOCS[0][1], LOW_QUALITY_DOCS[0][1]])
            )
        )
    ) == {0.5}
