"""Tests for language identification accuracy on held-out documents and Viterbi span decoding."""

import numpy as np
import pandas as pd
import pytest

from dunlin.errors import InputError
from dunlin.llm.languages import viterbi_decode, fit_language_model, identify_languages
from dunlin.llm.queries import document_languages
from tests.llm.support import documents
from tests.support import read_rows

ENGLISH = "The weather was fine that morning and the children walked through the woods with their brother"
GERMAN = "Das Wetter war an diesem Morgen schön und die Kinder gingen mit ihrem Bruder durch den Wald"
RUSSIAN = "Погода в то утро была хорошей и дети шли через лес со своим братом"


def test_accuracy_on_held_out_documents(spark, larger_sample):
    predictions = document_languages(spark, larger_sample).toArrow().to_pandas()
    held_out = predictions[predictions.held_out].merge(
        pd.DataFrame(read_rows(larger_sample, "documents"))
    )
    assert (
        0.2 < predictions.held_out.mean() < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


@pytest.mark.parametrize("penalty", [0, 30, 5000])
def test_span_scores_match_naive_viterbi(penalty):
    scores = np.random.default_rng(0).integers(-20, 0, (3, 2000), dtype=np.int32)
    bounds = np.array([0, 0, 1, 64, 700, 700, 2000])
    for doc_start, doc_end, spans in zip(
        bounds, bounds[1:], viterbi_decode(scores, bounds, penalty)
    ):
        best = np.zeros(3)
        for word_scores in scores.T[doc_start:doc_end]:
            best = np.maximum(best, best.max() - penalty) + word_scores
        assert [doc_start, *(end for _, _, end in spans)] == [
            *(start for _, start, _ in spans),
            doc_end,
        ]
        assert (
            sum(scores[lang, start:end].sum() for lang, start, end in spans)
            - penalty * len(spans[1:])
            == best.max()
        )


def test_mixed_language_and_edge_case_texts(spark):
    train = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, RUSSIAN, "ru"),
        (4, None, "xx"),
    ]
    model = fit_language_model(
        documents(
            spark, [*train, (5, "123", "yy"), (None, GERMAN, None)], "lang string"
        )
    )
    mixed = f"🙂 {GERMAN}. {ENGLISH}, {ENGLISH.upper()}: лес!"
    texts = [
        mixed,
        None,
        "",
        "12 + 3 🙂",
        "日本語",
        f"{GERMAN} " * 10_000 + ENGLISH,
        mixed,
    ]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "en",
        "und",
        "und",
        "und",
        "de",
        "de",
        "en",
    ]
    spans = [(span.lang, mixed[span.start : span.end]) for span in predictions[0].spans]
    assert spans == [
        ("de", GERMAN),
        ("en", f"{ENGLISH}, {ENGLISH.upper()}"),
        ("ru", "лес"),
    ]
    assert (
        0.6 < predictions[0].score < 0.7
        and predictions[1].score == 0
        and predictions[4].score == pytest.approx(1 / 3)
    )
    assert [span.lang for span in predictions[5].spans] == ["de", "en"]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_language_limit_is_configurable(spark):
    docs = documents(spark, [(i, ENGLISH, f"l{i}") for i in range(257)], "lang string")
    with pytest.raises(InputError, match="more than 256"):
        fit_language_model(docs)
    assert len(fit_language_model(docs, most_languages=257).languages) == 257


def test_empty_model_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], "lang string"))
    assert (
        identify_languages(documents(spark, [(1, ENGLISH)]), model).first().lang_pred
        == "und"
    )
