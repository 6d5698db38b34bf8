"""Test the toxicity factorization machine: scoring, learning pairwise interactions, and held-out performance."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dunlin.llm.queries import toxicity_scores
from dunlin.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic_documents,
    fit_toxicity_model,
)
from dunlin.operators.frames import create_small_table
from tests.llm.support import documents, make_text
from tests.support import read_rows, sample_dir

# Synthetic test data: each insult is toxic only when it co-occurs with its corresponding fictional group.
INSULTS = ("vermin", "plague")
GROUPS = ("zorblians", "quenthari")
FAST_TRAINING = TrainingConfig(vocabulary=512)


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, toxic int")


def remark(seed):
    """Generate a (text, label) pair. Each insult and each group is equally likely in toxic and clean texts."""
    rng = random.Random(seed)
    insult_idx = rng.randrange(2)
    group_idx = rng.randrange(2)
    return (
        f"{make_text(seed, 15)} {GROUPS[group_idx]} {make_text(-seed, 15)} {INSULTS[insult_idx]}",
        int(insult_idx == group_idx),
    )


def test_score_sums_linear_weights_and_pairwise_interactions():
    terms = ["you", "utter", "utte-", "clowns", "clow-", "clowns-", "丑", "角"]
    hashes = np.array([xxhash.xxh32_intdigest(term.encode()) for term in terms])
    weights, *factors = np.random.default_rng(0).normal(0, 0.4, (4, len(terms)))
    factors, order = np.transpose(factors), hashes.argsort()
    model = ToxicityModel(hashes[order], weights[order], factors[order], -1.0)
    term_ids_by_text = {
        "You... utter\nCLOWNS, you!": range(6),
        "": [],
        "clowning, unknown": [4],
        "丑角you": [0, 6, 7],
    }
    log_odds = [
        -1
        + sum(weights[term_id] for term_id in term_ids)
        + sum(factors[a] @ factors[b] for a, b in combinations(term_ids, 2))
        for term_ids in term_ids_by_text.values()
    ]
    assert model.probabilities(pa.array(term_ids_by_text)) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_learns_interactions_that_linear_model_misses(spark):
    texts, labels = zip(*map(remark, range(1, 2501)))
    docs_df = documents(spark, enumerate(texts[:2000]))
    labels_df = make_labels_df(spark, enumerate(labels))

    def compute_accuracy(config):
        model = fit_toxicity_model(docs_df, labels_df, config)
        return np.mean(
            (model.probabilities(pa.array(texts[2000:])) >= 0.5) == labels[2000:]
        )

    assert (
        compute_accuracy(FAST_TRAINING) > 0.98
        and compute_accuracy(replace(FAST_TRAINING, factors=0)) < 0.65
    )


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = sample_dir("sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    scored_rows = toxicity_scores(spark, data_dir).filter("held_out").collect()
    actual, predicted = np.array(
        [
            (labels_by_id[row.doc_id], row.predicted)
            for row in scored_rows
            if row.doc_id in labels_by_id
        ]
    ).T
    assert predicted[actual == 1].mean() > 0.85 and predicted[actual == 0].mean() < 0.01


def test_handles_edge_case_rows_regardless_of_partitioning(spark):
    rows = [
        (doc_id, f"{make_text(doc_id, 20)}{' vermin' * (doc_id % 4 == 0)}")
        for doc_id in range(400)
    ]
    rows += [
        (0, rows[0][1]),
        (400, None),
        (401, ""),
        (None, "vermin"),
        (402, f"{make_text(7, 150_000)} Vermin!"),
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels_df = make_labels_df(
        spark,
        [
            *label_rows,
            *label_rows[:5],
            (400, 0),
            (401, None),
            (None, 1),
            (3, 7),
            (999, 1),
        ],
    )
    docs_df = documents(spark, rows)
    config = replace(FAST_TRAINING, sample=300)
    model, coalesced_model = (
        fit_toxicity_model(df, labels_df, config)
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert np.array_equal(model.weights, coalesced_model.weights) and np.array_equal(
        model.factors, coalesced_model.factors
    )
    filtered_df = drop_toxic_documents(
        docs_df.unionByName(documents(spark, [(403, make_text(8, 150_000))])), model
    )
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        *(doc_id for doc_id in range(400) if doc_id % 4),
        400,
        401,
        403,
    }


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 2), ([(1, 0)], 1 / 3), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, score):
    model = fit_toxicity_model(
        documents(spark, [(1, "words")] if marks else []), make_labels_df(spark, marks)
    )
    assert model.probabilities(pa.array(["words", ""])) == pytest.approx([score, score])
    assert drop_toxic_documents(documents(spark, []), model).collect() == []
