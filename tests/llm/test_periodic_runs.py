"""Test suffix-tree detection of periodic runs against a brute-force word comparison at every period."""

import random
import re
from collections import Counter
from itertools import combinations, takewhile

import numpy as np
import pytest

from dunlin.errors import InputError
from dunlin.llm.periodic_runs import find_periodic_runs, most_repetitive_run
from dunlin.llm.suffix_trees import END, SuffixForest, build_ukkonen_tree
from tests.llm.support import (
    documents,
    naive_periodic_runs,
    make_text,
    collapse_repeats,
)


def make_fibonacci_text(length):
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


def make_random_sequences(seed, count):
    rng = random.Random(seed)
    return [
        rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(0, 50))
        for _ in range(count)
    ]


def assert_runs_match_reference(spark, rows, **thresholds):
    def build_expected_row(doc_id, text):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = naive_periodic_runs(words, **thresholds)
        return doc_id, len(words), tuple(runs), collapse_repeats(words, runs)

    docs_df = documents(spark, rows)
    result_df = find_periodic_runs(docs_df, **thresholds)
    assert result_df.columns == [*docs_df.columns, "n_words", "runs", "collapsed"]
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)
    return {doc_id: runs for doc_id, _, runs, _ in actual}


def test_internal_nodes_are_right_branching_substrings():
    for sequence in make_random_sequences(1, 100):
        symbols = [*sequence, END]
        successors = {}
        for start, stop in combinations(range(len(symbols)), 2):
            successors.setdefault(tuple(symbols[start:stop]), set()).add(symbols[stop])
        depths, label_starts = build_ukkonen_tree(symbols, [0] * 2 * len(symbols))
        path_labels = sorted(
            tuple(symbols[start : start + depth])
            for depth, start in zip(depths, label_starts)
        )
        assert path_labels == sorted(
            [
                (),
                *(
                    substring
                    for substring, next_symbols in successors.items()
                    if len(next_symbols) > 1
                ),
            ]
        )


def test_suffix_ranks_and_longest_common_extensions_match_reference():
    sequences = make_random_sequences(2, 40)
    suffixes = [
        (seq_id, seq[start:])
        for seq_id, seq in enumerate(sequences)
        for start in range(len(seq) + 1)
    ]
    forest = SuffixForest(
        np.array([symbol for seq in sequences for symbol in [*seq, END]])
    )
    assert [suffixes[position] for position in forest.ranks.argsort()] == sorted(
        suffixes
    )
    pairs = [
        pair
        for pair in combinations(range(len(suffixes)), 2)
        if suffixes[pair[0]][0] == suffixes[pair[1]][0]
    ]
    common_prefixes = (
        takewhile(lambda pair: pair[0] == pair[1], zip(suffixes[a][1], suffixes[b][1]))
        for a, b in pairs
    )
    assert forest.common_extensions(*np.array(pairs).T).tolist() == [
        len(list(prefix)) for prefix in common_prefixes
    ]


def test_finds_all_tandem_repeats_over_small_alphabets(spark):
    texts = [" ".join(map(str, seq)) for seq in make_random_sequences(3, 600)] + [
        make_fibonacci_text(1000)
    ]
    assert_runs_match_reference(
        spark, list(enumerate(texts)), min_length=2, min_exponent=2
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    phrase = f"{make_text(1, 9)} "
    nested_repeat = f"{'la ' * 30}end "
    rows = [
        (1, "x " * 23),
        (2, "x " * 24),
        (3, f"start {phrase * 3}stop"),
        (4, (phrase * 3).rsplit(" ", 2)[0]),
        (5, nested_repeat * 3),
        (6, "\tyes\x0bno\r\n" * 12),
        # Neither a no-break space nor the \x1c control character is a word delimiter, and matching is case-sensitive.
        (7, "a a\x1c" * 40 + " Go go" * 11),
        (8, None),
        (9, ""),
        (10, " \n "),
        (None, "ñ 😀 " * 20),
        (11, "twice " * 30),
        (11, "twice " * 30),
        (12, f"{make_text(2, 9000)} {f'{make_text(3, 5000)} ' * 3}{'over ' * 6000}"),
    ]
    runs = assert_runs_match_reference(spark, rows)
    assert [runs[doc_id] for doc_id in (1, 2, 3, 4, 6, 7)] == [
        (),
        ((0, 24, 1),),
        ((1, 27, 9),),
        (),
        ((0, 24, 2),),
        (),
    ]
    assert runs[5] == ((0, 30, 1), (0, 93, 31), (31, 30, 1), (62, 30, 1))


def test_most_repetitive_run_returns_first_run_with_highest_exponent(spark):
    rows = [
        (1, "a b " * 12 + "c d e " * 12 + "c"),
        (2, "a b " * 12 + "c d e " * 12),
        (3, "none"),
    ]
    top_runs_df = find_periodic_runs(documents(spark, rows)).select(
        "doc_id", most_repetitive_run("runs")
    )
    assert dict(top_runs_df.collect()) == {1: (24, 37, 3), 2: (0, 24, 2), 3: None}


def test_overwrites_existing_output_columns(spark):
    result_df = find_periodic_runs(
        documents(
            spark, [(1, "a " * 24, "old", "old")], "runs string, collapsed string"
        )
    )
    assert tuple(result_df.select("runs", "collapsed").first()) == ([(0, 24, 1)], "a")


def test_handles_empty_input_and_rejects_min_exponent_below_two(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(InputError):
        find_periodic_runs(documents(spark, []), min_exponent=1.5)
