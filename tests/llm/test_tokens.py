"""Test token spans against Hugging Face tokenizers offsets, and token attribution against a reference loop."""

import random
from collections import Counter
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.llm.queries import token_counts
from dunlin.llm.tokens import (
    ATTRIBUTION_RULES,
    Tokenizer,
    attribute_field_tokens,
    attribute_tokens,
    get_default_vocabulary_path,
)
from tests.llm.support import documents, make_text
from tests.support import read_rows

TEXTS = [
    "Internationalisation isn't\n\n  straightforward.\n",
    "naïve 日本語 🙂🙂 <|endoftext|> end",
    " ",
    "",
    make_text(1, 300),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(get_default_vocabulary_path())


@pytest.fixture(scope="module")
def offsets():
    reference = tokenizers.Tokenizer.from_file(
        str(Path(get_default_vocabulary_path()).with_suffix(".json"))
    )
    reference.encode_special_tokens, reference.post_processor = (
        True,
        tokenizers.processors.ByteLevel(trim_offsets=False),
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize(
    "text", [*TEXTS, f"é {make_text(2, 60_000)}", " " * 1_200_000 + "x"], ids=len
)
def test_spans_match_reference_tokenizer_offsets(tokenizer, offsets, text):
    assert list(zip(*(bounds.tolist() for bounds in tokenizer.spans(text)))) == offsets(
        text
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_reference_for_each_rule(
    spark, tokenizer, offsets, rule
):
    rng, rows = random.Random(3), []
    for doc_id, text in enumerate(TEXTS):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=len(text) // 3 + 2))
        rows.append(
            (
                doc_id,
                text,
                [
                    (str(n), *bounds)
                    for n, bounds in enumerate(zip(boundaries, boundaries[1:]))
                    if n % 5
                ],
            )
        )
    docs_df = documents(
        spark, rows, "parts array<struct<name string, start int, end int>>"
    )
    for row in attribute_tokens(docs_df, tokenizer, F.col("parts"), rule).collect():
        counts, n_crossing = Counter(), 0
        for start, end in offsets(row.text):
            overlaps = {
                name: size
                for name, low, high in row.parts
                if (size := min(end, high) - max(start, low)) > 0
            }
            by_overlap = sorted(overlaps, key=lambda name: -overlaps[name])
            candidates_by_rule = {
                "overlap": by_overlap,
                "first": overlaps,
                "last": reversed(overlaps),
            }
            assigned_section = next(iter(candidates_by_rule[rule]), None)
            counts[assigned_section] += 1
            n_crossing += (
                assigned_section is not None
                and overlaps[assigned_section] < end - start
            )
        assert (row.n_tokens, row.n_crossing, row.n_outside) == (
            counts.total(),
            n_crossing,
            counts[None],
        )
        assert [tuple(section) for section in row.sections] == [
            (*part, counts[part.name]) for part in row.parts
        ]


def test_malformed_sections_are_sorted_and_clipped(spark, tokenizer):
    parts = [
        ("late", 4, 99),
        None,
        ("early", -5, 7),
        ("open", 2, None),
        ("inside", 5, 6),
    ]
    rows = [
        (1, "one two three", parts),
        *[(None, None, parts[:1])] * 2,
        (3, "one", None),
    ]
    docs_df = documents(
        spark, rows, "parts array<struct<name string, start int, end int>>"
    )
    actual = (
        attribute_tokens(docs_df, tokenizer, F.col("parts")).orderBy("doc_id").collect()
    )
    assert [
        (row.n_tokens, row.n_outside, list(map(tuple, row.sections))) for row in actual
    ] == [
        *[(0, 0, [("late", 0, 0, 0)])] * 2,
        (3, 0, [("early", 0, 7, 2), ("late", 7, 13, 1), ("inside", 13, 13, 0)]),
        (1, 1, []),
    ]


def test_fields_are_concatenated_before_tokenization(spark, tokenizer):
    docs_df = documents(
        spark, [(1, "national", "inter", None)], "title string, note string"
    )
    (row,) = attribute_field_tokens(
        docs_df, tokenizer, ["title", "note", "text"], separator=""
    ).collect()
    assert (row.text, row.n_tokens, row.n_crossing) == ("international", 1, 1)
    assert {section.name: section.n_tokens for section in row.sections} == {
        "title": 0,
        "note": 0,
        "text": 1,
    }


def test_token_counts_reports_one_section_per_non_empty_line(spark, sample, offsets):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    for row in token_counts(spark, sample).collect():
        text = texts.pop(row.doc_id)
        assert (
            row.n_tokens
            == len(offsets(text))
            == row.n_outside + sum(line.n_tokens for line in row.sections)
        )
        assert [text[line.start : line.end] for line in row.sections] == [
            line for line in text.split("\n") if line
        ]
    assert not texts


def test_accepts_empty_input_and_rejects_unknown_rule(spark, tokenizer):
    assert attribute_tokens(documents(spark, []), tokenizer).collect() == []
    with pytest.raises(InputError):
        attribute_tokens(documents(spark, []), tokenizer, rule="split")
