"""Tests that the multi-pattern contamination search matches a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from dunlin.definitions import load_sql_definition
from dunlin.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from dunlin.llm.queries import benchmark_contamination
from dunlin.operators.frames import create_small_table
from tests.llm.support import documents, make_text, run_corpus_sql
from tests.support import assert_same_rows


def make_coin_flip_text(seed, count):
    return " ".join(random.Random(seed).choices(["heads", "tails"], k=count))


BENCHMARK_ITEMS = [
    *((str(i), make_coin_flip_text(i, 12)) for i in range(8, 14)),
    ("long", make_text(1, 40)),
    ("long", make_text(1, 40)),
    ("shared", make_text(1, 10)),
    ("short", "Été, CHAUD_2"),
    ("word", "xylophone"),
    ("echo", "la " * 30),
    ("blank", " ... "),
    ("null", None),
    (None, "an item without a name"),
]
ROWS = [
    *((i, make_coin_flip_text(100 + i, 40 * i)) for i in range(20)),
    (20, None),
    (21, "?!"),
    (22, make_text(1, 9)),
    (23, make_text(1, 10).split(" ", 9)[-1]),
    (24, f"{make_text(2, 200_000)} {make_text(1, 11).upper().replace(' ', '; ')}"),
    (25, "Été chaud 2 but not été chaud 2, nor xylophones"),
    *[(26, "XYLOPHONE")] * 2,
    (None, "An item, without a name."),
    (27, "la " * 500),
]


def naive_contamination(text):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def benchmark(spark, items):
    return create_small_table(spark, items, "item_id string, text string")


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 250])
def test_hits_match_brute_force_on_edge_cases(spark, shard_bytes):
    rows = find_contamination(
        documents(spark, ROWS),
        benchmark(spark, BENCHMARK_ITEMS),
        shard_bytes=shard_bytes,
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(n for hit in row.hits for n in range(*hit)),
            tuple(row["items"]),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *naive_contamination(text)) for doc_id, text in ROWS
    )


def test_drop_contaminated_preserves_clean_documents(spark):
    docs = documents(spark, ROWS[20:])
    clean = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean.columns == docs.columns and sorted(
        row.doc_id for row in clean.collect()
    ) == [20, 21, 22, 23]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)


def test_matches_sql_definition_on_sample(spark, sample):
    expected = run_corpus_sql(load_sql_definition("benchmark_contamination"), sample)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample), expected)
