"""Test PII patterns against reference regexes and the tagger on non-standard formats. All PII here is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    detect_personal_data_spans,
    train_personal_data_tagger,
    extract_training_windows,
)
from dunlin.llm.personal_examples import generate_synthetic_mention
from dunlin.llm.personal_patterns import (
    KINDS,
    fails_validation,
    passes_luhn,
    pattern_spans,
)
from dunlin.llm.queries import personal_data
from dunlin.llm.tables import read_corpus_table
from dunlin.llm.tagger import WINDOW_SIZE, Tagger, to_symbols
from tests.llm.support import documents, make_text
from tests.support import read_rows

PII_FORMAT_VARIANTS = [
    ("email", "maria.lopez [at] example [dot] org"),
    ("email", "jsmith(at)example.com"),
    ("ip", "2001:db8:85a3::8a2e:370:7334"),
    ("card", "3782 822463 10005"),
    ("phone", "(212) 555-0147"),
    ("phone", "020 7946 0958"),
    ("secret", "ghp_Zq81LmXw4Tb0RkVy7HcN2sDf9GaE3uJp"),
]


def naive_pii_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return train_personal_data_tagger(read_corpus_table(spark, sample, "documents"))


def test_optimized_patterns_match_reference_on_random_text():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@...+- (é\nab0",
        "25",
        "256",
        "1.2",
        "a.b",
        "+1",
        "4111",
        "1111 1111",
        "4111111111111111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert pattern_spans(text) == (expected := naive_pii_spans(text)), text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert (
        seen_kinds == set(KINDS)
        and passes_luhn("4111111111111111")
        and not passes_luhn("4111111111111112")
    )
    assert pattern_spans("7" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(
        *(
            weights.astype(np.float64)
            for weights in vars(Tagger.untrained(3, rng)).values()
        )
    )
    symbols = rng.integers(40, 60, (7, 4))
    tags = rng.integers(3, size=(7, 4))
    for name, gradient in vars(model.gradients(symbols, tags)[1]).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            Tagger(
                **vars(model) | {name: getattr(model, name) + sign * perturbation}
            ).gradients(symbols, tags)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_viterbi_and_marginals_match_exhaustive_path_enumeration():
    rng = np.random.default_rng(1)
    model = Tagger.untrained(3, rng)
    emissions = 4 * rng.normal(size=(6, 3))

    def score_path(path):
        return (
            emissions[range(6), path].sum()
            + model.transitions[(0, *path), (*path, 0)].sum()
        )

    paths = np.array(list(product(range(3), repeat=6)))
    weights = np.exp([score_path(path) for path in paths])
    assert model.best_path(emissions) == paths[weights.argmax()].tolist()
    expected = (
        np.array([np.bincount(tags, weights) for tags in paths.T]) / weights.sum()
    )
    assert model.marginals(emissions) == pytest.approx(expected, abs=1e-6)


def test_windowed_tagging_matches_single_pass_tagging(tagger):
    text = (
        " ".join(
            f"{make_text(seed, 17)} {value}"
            for seed, (_, value) in enumerate(PII_FORMAT_VARIANTS * 4)
        )
        + " ends"
    )
    symbols = to_symbols(np.array([[ord(character)] for character in f"\n{text}\n"]))
    windowed_tags = np.zeros(len(text), int)
    for tag, start, end, _ in tagger.spans([text])[0]:
        windowed_tags[start:end] = tag
    single_pass_tags = tagger.best_path(tagger.emissions(symbols)[1:-1, :, 0])
    assert (
        len(text) > 5 * WINDOW_SIZE
        and windowed_tags.any()
        and np.mean(windowed_tags == single_pass_tags) > 0.99
    )


def test_detects_full_span_across_window_boundaries(tagger):
    filler = make_text(1, 200)
    address = PII_FORMAT_VARIANTS[2][1]
    spans_by_text = tagger.spans(
        [f"{filler[:start]} {address} {filler}" for start in range(WINDOW_SIZE + 20)]
    )
    ip_spans = [
        [(start, end) for tag, start, end, _ in spans if tag == KINDS.index("ip") + 1]
        for spans in spans_by_text
    ]
    assert ip_spans == [
        [(start + 1, start + 1 + len(address))] for start in range(WINDOW_SIZE + 20)
    ]


def test_detects_format_variants_without_false_positives(spark, tagger):
    non_pii_text = "on 2021-03-15 at 10:30:00, v1.2.3 cost $1,234.56; 999.1.1.1 and 4111 1111 1111 1112 are no secret"
    texts = [
        *(
            f"{make_text(1, 9)} {value} {make_text(2, 9)}"
            for _, value in PII_FORMAT_VARIANTS
        ),
        non_pii_text,
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        *[(None, f"{make_text(3, 100_000)} é🙂 ann@example.org")] * 2,
    ]
    actual = (
        find_personal_data(documents(spark, rows), tagger)
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )
    spans = [
        [
            (span.kind, row.text[span.start : span.end], span.by_pattern)
            for span in row.spans
        ]
        for row in actual
    ]
    pattern_matches = [("email", "ann@example.org", True)]
    assert spans == [
        *([(*variant, False)] for variant in PII_FORMAT_VARIANTS),
        [],
        [],
        [],
        pattern_matches,
        pattern_matches,
    ]
    assert find_personal_data(documents(spark, []), tagger).collect() == []


def test_precision_and_recall_on_held_out_mentions(tagger):
    rng = random.Random(99)
    texts = []
    expected = set()
    for i in range(1500):
        (mention, spans), prefix = (
            generate_synthetic_mention(rng),
            make_text(i, 8) + " ",
        )
        texts.append(f"{prefix}{mention} {make_text(i + 5000, 8)}")
        valid_spans = (
            span
            for span in spans
            if not fails_validation(span[0], mention[span[1] : span[2]])
        )
        expected.update(
            (i, kind, len(prefix) + start, len(prefix) + end)
            for kind, start, end in valid_spans
        )
    predicted = {
        (i, *span[:3])
        for i, spans in enumerate(detect_personal_data_spans(texts, tagger))
        for span in spans
    }
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        predicted & expected
    ) > 0.93 * len(expected)


@pytest.mark.parametrize("length", [40, 900])
def test_detects_secret_of_any_length_as_single_span(tagger, length):
    secret = "".join(
        random.Random(length).choices("ABCDEFGHJKLMnpqrstuvwxyz0123456", k=length)
    )
    (spans,) = detect_personal_data_spans(
        [f'set api_key = "{secret}" and go on'], tagger
    )
    assert [span[:4] for span in spans] == [("secret", 15, 15 + length, False)]


def test_training_windows_cover_all_labelled_characters():
    text = (
        "".join(f"user{i}@example.org {make_text(i, 30)} " for i in range(40))
        + "x" * 500
        + "@example.org"
    )
    spans = pattern_spans(text)
    windows = list(extract_training_windows(text, spans, 80))
    labelled_text = "".join(
        character for window in windows for character, tag in zip(*window) if tag
    )
    assert len(spans) == 41 and labelled_text == "".join(
        text[start:end] for _, start, end in spans
    )
    assert max(len(window) for window, _ in windows) == 80


def test_masking_merges_overlapping_spans(spark, tagger):
    docs_df = documents(
        spark,
        [(1, "ask root@10.0.0.1 or call (212) 555-0147 today"), (2, None), (3, "")],
    )
    masked_rows = mask_personal_data(docs_df, tagger).orderBy("doc_id").collect()
    assert [row.text for row in masked_rows] == [
        "ask <email> or call <phone> today",
        None,
        "",
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "ring 555 0147", [("phone", 5, 13), None, ("pet", 0, 4)]), (2, "x", None)],
    ],
)
def test_training_accepts_custom_or_missing_labels(spark, rows):
    docs_df = documents(
        spark, rows, "marked array<struct<kind string, start int, end int>>"
    )
    assert np.isfinite(
        train_personal_data_tagger(docs_df, F.col("marked"), steps=3).recurrent
    ).all()


def test_sample_pattern_spans_match_reference_and_tagger_detects_secrets(
    spark, larger_sample
):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(larger_sample, "documents")
    }
    tagger_spans = set()
    secret_spans = set()
    for row in personal_data(spark, larger_sample).collect():
        spans = naive_pii_spans(text := texts.pop(row.doc_id))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(kind == span[0] for span in spans) for kind in KINDS]
        assert list(row[1:-1]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert row.spans.startswith(serialized_spans)
        tagger_spans.update(
            (row.doc_id, span)
            for span in row.spans.removeprefix(serialized_spans).split(",")
            if span
        )
        token_matches = re.finditer(r'token = "(\w+)"', text, re.IGNORECASE)
        secret_spans.update(
            (row.doc_id, f"secret:{match.start(1)}:{match.end(1)}")
            for match in token_matches
        )
    assert not texts and secret_spans
    assert len(tagger_spans & secret_spans) >= 0.8 * max(
        len(tagger_spans), len(secret_spans)
    )
