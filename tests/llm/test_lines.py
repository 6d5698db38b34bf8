"""Tests that line deduplication matches a brute-force comparison of all pairs of lines."""

import random
from collections import Counter

import numpy as np
import pytest
import regex

from dunlin.llm.line_prints import (
    BLOCK_BITS,
    NUM_BLOCKS,
    WORD_BITS,
    compute_fingerprints,
    repeats,
)
from dunlin.llm.line_segments import (
    LARGE_BUCKET_THRESHOLD,
    EditTolerance,
    find_segment_matches,
)
from dunlin.llm.lines import deduplicate_lines
from dunlin.operators.frames import create_small_table
from tests.llm.support import (
    documents,
    replace_words,
    naive_connected_components,
    make_text,
)

LONG_LINE = make_text(1, 400)
ROWS = [
    (1, f"Hello, World!\n\n----\n{make_text(2, 100)}\nhello   world"),
    (
        2,
        f"HELLO - WORLD\r\n----\n{replace_words(make_text(2, 100), 50)}\nÉté à Paris\n",
    ),
    (3, f"été\tÀ paris.\n{LONG_LINE}"),
    (4, f"one more word {LONG_LINE}"),
    # The same words in a different order are not a duplicate.
    (5, " ".join(reversed(LONG_LINE.split()))),
    (6, None),
    (7, ""),
    (8, "\n \n"),
    (9, "twice\ndelivered"),
    (9, "twice\ndelivered"),
    (9, "one id, another text"),
    (None, "twice\nnameless"),
    (10, make_text(3, 40_000)),
    (11, replace_words(make_text(3, 40_000), 39_999)),
    (12, f"inserted {make_text(3, 40_000)}"),
    *(
        (
            100 + n,
            f"{replace_words(make_text(4, 120), n)}\n{make_text(100 + n, 8)}\nAll rights reserved",
        )
        for n in range(60)
    ),
]


def words_of(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def is_within_edit_distance(first, second, max_edits):
    """Check whether the edit distance is at most ``max_edits``, tracking the furthest row on each DP matrix diagonal."""
    furthest = {0: -1}
    for _ in range(max_edits + 1):
        deltas = (-1, 0, 1) if furthest[0] >= 0 else (0,)
        steps = [
            (diagonal + delta, row + (delta < 1))
            for diagonal, row in furthest.items()
            for delta in deltas
        ]
        for diagonal, row in steps:
            if 0 <= row + diagonal <= len(second) and row <= len(first):
                while (
                    row < min(len(first), len(second) - diagonal)
                    and first[row] == second[row + diagonal]
                ):
                    row += 1
                furthest[diagonal] = max(furthest.get(diagonal, 0), row)
        if furthest.get(len(second) - len(first)) == len(first):
            return True
    return False


def are_similar(first, second, percent=80):
    max_edits = (100 - percent) * max(len(first), len(second)) // 100
    return abs(len(first) - len(second)) <= max_edits and is_within_edit_distance(
        first, second, max_edits
    )


def get_removed_line_ids(spark, lines, **options):
    """Deduplicate the lines as one document each, and return the indices of those removed."""
    deduplicated = deduplicate_lines(documents(spark, enumerate(lines)), **options)
    return {
        row.doc_id
        for row in deduplicated.filter("size(removed_lines) > 0")
        .select("doc_id")
        .collect()
    }


def apply_edits(line, positions, edit_type):
    templates = {"replace": "new{place}", "insert": "new{place} {word}", "delete": ""}
    indexed_words = enumerate(line.split())
    return " ".join(
        templates[edit_type].format(place=i, word=word) if i in positions else word
        for i, word in indexed_words
    )


def assert_near_duplicates_removed(spark, cases, trials):
    originals, near_duplicates = [], []
    for seed, (size, num_edits, edit_type) in enumerate(cases * trials):
        originals.append(make_text(seed, size))
        near_duplicates.append(
            apply_edits(
                originals[-1],
                random.Random(seed).sample(range(size), num_edits),
                edit_type,
            )
        )
    assert get_removed_line_ids(spark, originals + near_duplicates) == set(
        range(len(originals), 2 * len(originals))
    )


def test_removes_only_near_duplicates_of_long_lines(spark):
    few_edit_cases = [(20, 1), (30, 1), (40, 1), (40, 2), (57, 3), (100, 1), (300, 4)]
    words_per_edit = {"replace": 5, "delete": 5, "insert": 4}
    max_edit_cases = [
        (size, size // step, edit_type)
        for size in (16, 20, 59, 300)
        for edit_type, step in words_per_edit.items()
    ]
    assert_near_duplicates_removed(
        spark,
        [(size, num_edits, "replace") for size, num_edits in few_edit_cases]
        + max_edit_cases,
        trials=200,
    )


def test_removes_only_near_duplicates_of_short_lines(spark):
    cases = [
        (size, size // 5, edit_type)
        for size in range(5, 16)
        for edit_type in ("replace", "insert", "delete")
    ]
    assert_near_duplicates_removed(
        spark,
        [*cases, (4, 1, "insert"), (10, 1, "replace"), (15, 1, "replace")],
        trials=200,
    )


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_matches_exact_edit_distance_near_threshold(spark, percent):
    rng, lines = random.Random(percent), []
    for seed in range(60):
        line = make_text(seed, rng.randint(4, 45))
        for _ in range(4):
            lines.append(words_of(line))
            for _ in range(rng.randint(1, len(lines[-1]) * (100 - percent) // 100 + 2)):
                edit_type = rng.choice(["replace", "insert", "delete"])
                line = (
                    apply_edits(
                        line, [rng.randrange(len(line.split()))], edit_type
                    ).strip()
                    or line
                )
    components = naive_connected_components(
        range(len(lines)), lambda i, j: are_similar(lines[i], lines[j], percent)
    )
    expected = {line_id for line_id, root in components.items() if line_id != root}
    assert (
        get_removed_line_ids(spark, map(" ".join, lines), similarity=percent / 100)
        == expected
    )


def test_finds_near_duplicates_whose_only_intact_segments_are_in_a_common_passage(
    spark,
):
    lines = [
        f"{make_text(0, 20)} {make_text(seed, 20)}"
        for seed in range(1, 17 * LARGE_BUCKET_THRESHOLD)
    ]
    near_duplicates = [
        replace_words(line, 20, 23, 26, 29, 32, 35, 37, 39) for line in lines[:20]
    ]
    near_duplicates += [
        apply_edits(line, range(20, 40, 2), "insert") for line in lines[20:40]
    ]
    assert get_removed_line_ids(spark, lines + near_duplicates) == set(
        range(len(lines), len(lines) + 40)
    )


def test_uses_skew_join_for_segment_shared_by_all_lines(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    ids = session.range(3000, numPartitions=6)
    lines = ids.selectExpr(
        "id AS node", "40 AS n_words", "array_repeat(int(id DIV 3000), 40) AS words"
    )
    match_stats = find_segment_matches(lines, EditTolerance(0.9), turn=0).selectExpr(
        "count(DISTINCT node)", "max(owner)"
    )
    assert tuple(match_stats.collect()[0]) == (3000, 0)
    assert (
        "ShuffledHashJoin(skew=true)"
        in match_stats._jdf.queryExecution().executedPlan().toString()
    )


def test_fingerprint_bits_are_majority_vote_of_word_hashes(spark):
    rng = random.Random(0)
    lines = [
        (size, size, rng.choices(range(2**WORD_BITS), k=size))
        for size in (1, 8, 21, 300, 250_000)
    ]
    df = create_small_table(spark, lines, "node bigint, n_words int, words array<int>")
    hashes = (
        df.selectExpr("node", "transform(words, word -> xxhash64(word)) AS ballots")
        .toArrow()
        .to_pydict()
    )
    expected = {}
    for (node, _, words), line_hashes in zip(lines, hashes["ballots"]):
        hashes_by_block = [
            {
                word_hash
                for word, word_hash in zip(words, line_hashes)
                if word % NUM_BLOCKS == block
            }
            for block in range(NUM_BLOCKS)
        ]
        bit_matrices = (
            np.array(list(block_hashes), np.int64)[:, None] >> np.arange(BLOCK_BITS) & 1
            for block_hashes in hashes_by_block
        )
        powers = 2 ** np.arange(BLOCK_BITS)
        expected[node] = [
            (bits.mean(axis=0) > 0.5) @ powers if len(bits) > 2 else None
            for bits in bit_matrices
        ]
    assert dict(compute_fingerprints(df).select("node", "blocks").collect()) == expected


def test_computes_bin_frequencies_only_for_repetitive_lines(spark):
    texts = [
        [63] * 50_000,
        random.Random(0).choices(range(50, 150), range(100), k=900),
        [1, 65, 2] * 3,
        [1, 2, 3],
    ]
    lines = [(node, len(words), words) for node, words in enumerate(texts)]
    expected = []
    for node, size, words in lines[:-1]:
        frequencies = {
            bin_id: min(64 * n // size, 15)
            for bin_id, n in Counter(word % 64 for word in words).items()
        }
        bit_planes = (
            sum(
                (frequency >> bit & 1) << bin_id
                for bin_id, frequency in frequencies.items()
            )
            for bit in range(4)
        )
        expected.append([node, *bit_planes])
    actual = repeats(
        create_small_table(spark, lines, "node bigint, n_words int, words array<int>")
    ).collect()
    assert sorted([value % 2**64 for value in row] for row in actual) == expected


def test_keeps_one_line_per_connected_component(spark):
    distinct_lines = {
        words
        for _, text in ROWS
        for words in map(words_of, (text or "").split("\n"))
        if words
    }
    components = naive_connected_components(sorted(distinct_lines), are_similar)
    seen = set()
    expected = {}
    for doc_id, text in sorted(
        set(ROWS), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, words in enumerate(map(words_of, lines)):
            if words:
                removed += [line_number] * (components[words] in seen)
                seen.add(components[words])
        remaining_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        expected[doc_id, text] = (
            doc_id,
            text and remaining_text,
            len(lines),
            tuple(removed),
        )

    docs = documents(spark, ROWS)
    deduplicated = deduplicate_lines(docs)
    actual = [
        (row.doc_id, row.text, row.n_lines, tuple(row.removed_lines))
        for row in deduplicated.collect()
    ]
    assert deduplicated.columns == [*docs.columns, "n_lines", "removed_lines"]
    assert Counter(actual) == Counter(expected[row] for row in ROWS)
    removed = {doc_id: lines for doc_id, _, _, lines in actual}
    assert (removed[1], removed[3], removed[5], removed[11], removed[None]) == (
        (4,),
        (0,),
        (),
        (0,),
        (0,),
    )
    assert sum(0 in removed[doc_id] for doc_id in range(100, 160)) == 59


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
