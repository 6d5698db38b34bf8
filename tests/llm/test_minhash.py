"""Test MinHash near-duplicate groups against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dunlin.definitions import load_sql_definition
from dunlin.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from dunlin.llm.queries import near_duplicates
from dunlin.llm.shingles import NUM_PERMUTATIONS, Shingling, match_threshold
from tests.llm.support import (
    documents,
    replace_words,
    naive_connected_components,
    make_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows

NUMBERED_WORDS = " ".join(f"w{i}" for i in range(30))
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "",
            "One",
            "one",
            "one one",
            "one one one",
            "ÄB cd",
            "äB CD",
            "Äb\x0bCD",
            "a\xa0b",
        ]
    ),
    # With word bigrams, a Jaccard similarity of 8/10 is exactly at the threshold and 8/11 is below it.
    (20, "a b c d e f g h i j k"),
    (21, "a b c d e f g h i"),
    (22, "p q r s t u v w x y z zz"),
    (23, "p q r s t u v w x"),
    # A transitive chain of near-duplicates whose endpoints are dissimilar.
    *(
        (60 - step, replace_words(make_text(1, 200), *range(0, 9 * step, 3)))
        for step in range(20)
    ),
    *((100 + i, replace_words(make_text(2, 150), i, 149 - i // 2)) for i in range(70)),
    # A large cluster in which most pairs fall just below the threshold.
    *(
        (
            1000 + i,
            replace_words(
                make_text(9, 100), *random.Random(i).sample(range(100), 3 + i % 3)
            ),
        )
        for i in range(150)
    ),
    *((200 + i, make_text(3, 60)) for i in range(70)),
    *((300 + i, f"{make_text(4, 60)} {make_text(10 + i, 2 + i)}") for i in range(30)),
    (400, make_text(5, 60_000)),
    (401, replace_words(make_text(5, 60_000), 59_000)),
    (402, make_text(5, 40_000) + make_text(6, 20_000)),
    (500, NUMBERED_WORDS),
    (500, NUMBERED_WORDS),
    (500, make_text(7, 30)),
    (None, NUMBERED_WORDS),
    (None, make_text(8, 30)),
]


def naive_near_duplicates(shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [get_shingles(text) for _, text in rows]

    def are_near_duplicates(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    roots = naive_connected_components(range(len(rows)), are_near_duplicates)
    return [
        (row, len(shingles), rows[roots[i]])
        for i, (row, shingles) in enumerate(zip(rows, shingle_sets))
    ]


def test_groups_match_reference_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr("dunlin.llm.minhash.TILE_DOCUMENTS", 40)
    actual = find_near_duplicate_groups(
        documents(spark, ROWS), shingle_words=2
    ).collect()
    expected = [
        (row[0], size, canonical[0], row[0] == canonical[0])
        for row, size, canonical in naive_near_duplicates(2)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert {(21, 8, 20, False), (23, 8, 23, True)} < set(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        {canonical for _, _, canonical in naive_near_duplicates(5)}
    )


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        near_duplicates(spark, sample),
        run_corpus_sql(load_sql_definition("near_duplicates"), sample),
    )


def test_tile_links_are_verified_against_text_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(Shingling, "_hashes", lambda *_: np.arange(9, dtype=np.uint64))
    texts = [NUMBERED_WORDS, make_text(1, 30), f"{NUMBERED_WORDS} more"]
    rows = [
        {
            "asks": is_query,
            "settled": False,
            "root": root,
            "text": text,
            "signature": [0] * NUM_PERMUTATIONS,
        }
        for root, text in enumerate(texts)
        for is_query in (True, False)
    ]
    assert Shingling.of(2, 0.8).links_in_tile(
        pa.Table.from_pylist(rows)
    ).to_pylist() == [{"root": 2, "other_root": 0}]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("similarity", "low", "high"),
    [(1.0, NUM_PERMUTATIONS, NUM_PERMUTATIONS), (0.8, 70, 85), (0.01, 1, 1)],
)
def test_match_threshold_allows_for_sampling_error(similarity, low, high):
    assert low <= match_threshold(similarity) <= high
