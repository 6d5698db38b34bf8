"""Detect periodic runs: spans of consecutive verbatim repetition, typical of looping text generators and spam.

Every run contains a copy of its period that is the longest Lyndon word starting at that position, under either the word
ordering or its reverse (Bannai et al., 2017). That Lyndon word ends where the next smaller suffix starts, so each
position yields two candidate periods. Longest common extension queries on the suffix trees of the text and its reversal
then give how far each candidate extends in both directions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.llm.suffix_trees import END, RangeMinimumTable, SuffixForest
from dunlin.llm.tables import with_struct_fields
from dunlin.llm.texts import make_text_udf

MIN_LENGTH = 24
MIN_EXPONENT = 3

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``, the text with every run reduced to a single period.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal span with smallest
    ``period`` q whose ``length`` is at least ``min_length`` and at least ``min_exponent`` times q. Runs may nest and
    overlap, and are sorted by ``start``, then period. ``collapsed`` omits every word that falls after the first period
    of any run containing it, and joins the remaining words with single spaces.

    Null, empty or blank texts have no words, no runs and an empty collapsed text. Rows are processed independently, so
    duplicate rows get identical results and no shuffle is needed. Texts of any length are searched in full, using a few
    hundred bytes of memory per word of the longest text.
    """
    if min_exponent < 2:
        raise InputError(
            f"A run repeats its period at least twice, so min_exponent cannot be {min_exponent}"
        )
    find_runs_udf = make_text_udf(
        lambda texts: _find_runs_in_batch(texts, min_length, min_exponent),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, find_runs_udf("text"))


def most_repetitive_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def find_symbol_runs(
    symbols: np.ndarray, min_length: int, min_exponent: float
) -> np.ndarray:
    """Return sorted (start, period, length) rows for the runs in concatenated, ``END``-terminated sequences."""
    forward_forest = SuffixForest(symbols)
    reverse_forest = SuffixForest(np.roll(symbols[::-1], -1))
    is_end = symbols == END
    last_index = len(symbols) - 1
    sequence_ends = np.flatnonzero(is_end)[np.cumsum(is_end) - is_end]
    runs = []
    for ranks in (forward_forest.ranks, -forward_forest.ranks):
        lyndon_stops = RangeMinimumTable(ranks, forward_forest.longest).next_smaller()
        starts = np.flatnonzero(lyndon_stops <= sequence_ends)
        stops = lyndon_stops[starts]
        periods = stops - starts
        left_extensions = reverse_forest.common_extensions(
            last_index - starts, last_index - stops
        )
        lengths = (
            left_extensions + periods + forward_forest.common_extensions(starts, stops)
        )
        is_run = lengths >= np.maximum(min_length, min_exponent * periods)
        runs.append(
            np.column_stack(
                [(starts - left_extensions)[is_run], periods[is_run], lengths[is_run]]
            )
        )
    return np.unique(np.concatenate(runs), axis=0)


def _find_runs_in_batch(
    texts: pa.Array, min_length: int, min_exponent: float
) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(row_indices, minlength=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(word_counts + 1)])
    symbols = np.full(text_starts[-1], END)
    positions = np.arange(len(words)) + row_indices
    symbols[positions] = END + 1 + words.dictionary_encode().indices.to_numpy()

    starts, periods, lengths = find_symbol_runs(symbols, min_length, min_exponent).T
    run_offsets = np.searchsorted(starts, text_starts)
    local_starts = starts - np.repeat(text_starts[:-1], np.diff(run_offsets))
    runs = pa.ListArray.from_arrays(
        run_offsets,
        pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS),
    )

    repeat_starts, repeat_stops = (
        np.bincount(starts + offsets, minlength=len(symbols))
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_stops)[positions] == 0
    remaining_words = pa.ListArray.from_arrays(
        np.searchsorted(positions[keep_mask], text_starts), words.filter(keep_mask)
    )
    collapsed = pc.binary_join(remaining_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [word_counts, runs, collapsed], ["n_words", "runs", "collapsed"]
    )
