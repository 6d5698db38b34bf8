"""Detect benchmark contamination in a corpus with word-level Wu-Manber multi-pattern search (Wu and Manber, 1994).

The block of words ending at a cursor determines how far the cursor can shift without skipping a match. When the shift
is zero, the block's hash selects a bucket of candidate patterns, which are filtered by prefix hash and then verified
word by word.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.scratch import materialize
from dunlin.llm.tables import join_to_documents, row_key, with_struct_fields
from dunlin.llm.texts import to_utf8_bytes, concat_ranges, runs, make_text_udf
from dunlin.operators.frames import union_by_name, summarise
from dunlin.operators.ordered import with_running_totals

SHARD_BYTES = 8 << 20

_MATCHES_SCHEMA = "struct<n_words bigint, hits array<struct<start bigint, end bigint>>, items array<string>>"
_HASH_BITS = 22
_WORDS_PER_CURSOR = 128
# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate documents with spans matching ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is a single pattern, and an item with no words matches nothing. Adds ``n_words``; ``hits``, the maximal
    runs of matched words as ``start`` and exclusive ``end``; ``n_hit``, the number of matched words; and ``items``, the
    sorted ids of the matched items, as strings.

    Null text has no words, and text is never truncated. Benchmark items are deduplicated; an item with a null id
    produces hits but is not listed in ``items``. Each row of ``docs_df`` gets its own result. The benchmark is sent to
    tasks in shards of ``shard_bytes`` of text, plus at most one item; each additional shard costs another corpus scan.
    """
    items_df = (
        benchmark_df.selectExpr("string(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_shards = math.ceil(
        (items_df.agg(F.sum(_item_size_bytes())).first()[0] or 0) / shard_bytes
    )
    if num_shards <= 1:
        matches_df = with_struct_fields(
            docs_df, _make_search_udf(items_df, window)("text")
        )
    else:
        matches_df = join_to_documents(
            docs_df,
            _search_in_shards(docs_df, items_df, window, shard_bytes, num_shards),
        )
    return matches_df.withColumn(
        "n_hit",
        F.expr("aggregate(hits, 0L, (words, hit) -> words + hit.end - hit.start)"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, for which ``find_contamination`` reports no hits."""
    nested_df = docs_df.select(F.struct("*").alias("row"), "doc_id", "text")
    return (
        find_contamination(nested_df, benchmark_df, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


class PatternSet:
    """Wu-Manber tables for distinct patterns of equal length, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(2, self.length)
        self._bits = min(_HASH_BITS, (64 * patterns.size).bit_length())
        pattern_ends = np.arange(len(patterns)) * self.length + self.length - 1
        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(2**self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._hash(patterns.ravel(), pattern_ends - shift)] = shift
        keys = self._bucket_keys(patterns.ravel(), pattern_ends)
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]

    def occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in ``word_ids`` as batches of (start positions, pattern indices)."""
        ends = self._possible_ends(word_ids)
        keys = self._bucket_keys(word_ids, ends)
        bucket_pos = np.searchsorted(self._keys, keys)
        bucket_end = np.searchsorted(self._keys, keys, side="right")
        while (has_candidates := bucket_pos < bucket_end).any():
            ends = ends[has_candidates]
            bucket_pos = bucket_pos[has_candidates]
            bucket_end = bucket_end[has_candidates]
            starts = ends - self.length + 1
            pattern_ids = self._order[bucket_pos]
            is_match = (
                sliding_window_view(word_ids, self.length)[starts]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            yield starts[is_match], pattern_ids[is_match]
            bucket_pos = bucket_pos + 1

    def _possible_ends(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the positions with a shift of 0. The scan is vectorized, with one cursor per chunk of words."""
        cursors = np.arange(self.length - 1, len(word_ids), _WORDS_PER_CURSOR)
        stops = np.minimum(cursors + _WORDS_PER_CURSOR, len(word_ids))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(word_ids, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the hashes of each window's last block (high bits) and first block (low bits) into one key."""
        return self._hash(word_ids, ends) << self._bits | self._hash(
            word_ids, ends - self.length + self._block
        )

    def _hash(self, word_ids: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        block = word_ids[block_ends - self._block + 1].astype(
            np.uint64
        ) << 27 ^ word_ids[block_ends].astype(np.uint64)
        return (block * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)).astype(
            np.int64
        )


class BenchmarkIndex:
    """An index of benchmark n-grams. Each length has its own tables, so a short item cannot reduce every shift."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words, text_offsets = _tokenize(texts)
        encoded_words = words.dictionary_encode()
        self._item_ids = item_ids
        self._vocabulary = encoded_words.dictionary
        ngrams_by_length = defaultdict(list)
        for item_idx, word_ids in enumerate(
            np.split(encoded_words.indices.to_numpy(), text_offsets[1:-1])
        ):
            if length := min(window, len(word_ids)):
                ngrams_by_length[length].append(
                    np.insert(
                        sliding_window_view(word_ids, length), length, item_idx, axis=1
                    )
                )
        self._tables = []
        for ngrams in ngrams_by_length.values():
            postings = np.unique(np.concatenate(ngrams), axis=0)
            posting_starts = np.flatnonzero(
                np.diff(postings[:, :-1], axis=0, prepend=-1).any(axis=1)
            )
            self._tables.append(
                (
                    PatternSet(postings[posting_starts, :-1]),
                    np.append(posting_starts, len(postings)),
                    postings[:, -1].copy(),
                )
            )

    def search(self, texts: pa.Array) -> list[dict]:
        """Return ``n_words``, ``hits`` and ``items`` for each text."""
        words, text_offsets = _tokenize(to_utf8_bytes(texts))
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        items_by_doc = defaultdict(set)
        for patterns, posting_offsets, posting_items in self._tables:
            for starts, pattern_ids in patterns.occurrences(word_ids):
                doc_indices = np.searchsorted(text_offsets, starts, side="right") - 1
                is_within_doc = (
                    starts + patterns.length <= text_offsets[doc_indices + 1]
                )
                is_hit[starts[is_within_doc, None] + np.arange(patterns.length)] = True
                doc_indices, pattern_ids = np.unique(
                    [doc_indices[is_within_doc], pattern_ids[is_within_doc]], axis=1
                )
                item_counts = (
                    posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
                )
                for doc_idx, item_idx in zip(
                    doc_indices.repeat(item_counts).tolist(),
                    posting_items[
                        concat_ranges(posting_offsets[pattern_ids], item_counts)
                    ],
                ):
                    items_by_doc[doc_idx].add(self._item_ids[item_idx])
        results = [
            {"n_words": count, "hits": [], "items": []}
            for count in np.diff(text_offsets).tolist()
        ]
        for doc_idx, matched_ids in items_by_doc.items():
            hits = list(
                zip(*runs(is_hit[text_offsets[doc_idx] : text_offsets[doc_idx + 1]]))
            )
            results[doc_idx].update(hits=hits, items=sorted(matched_ids - {None}))
        return results


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and each text's offset into it followed by the total word count."""
    normalized = np.frombuffer(b" ".join(texts).translate(_CASE_FOLD_TABLE), np.uint8)
    is_word_byte = normalized != 0x20
    starts, ends = runs(is_word_byte)
    byte_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(normalized[is_word_byte])]
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), text_offsets


def _make_search_udf(shard_df: DataFrame, window: int):
    items = shard_df.toArrow()
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), to_utf8_bytes(items["text"]), window
    )
    return make_text_udf(index.search, _MATCHES_SCHEMA)


def _search_in_shards(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int,
    shard_bytes: int,
    num_shards: int,
) -> DataFrame:
    """Search the corpus once per benchmark shard and merge the matches by document ``key``."""
    item_offsets_df = materialize(
        with_running_totals(items_df, [], ["item_id", "text"], reach=_item_size_bytes())
    )
    search_udfs = (
        _make_search_udf(
            item_offsets_df.filter(f"(reach - 1) DIV {shard_bytes} = {shard}"), window
        )
        for shard in range(num_shards)
    )
    shard_results = [
        materialize(
            docs_df.select(row_key().alias("key"), search_udf("text").alias("found"))
        )
        for search_udf in search_udfs
    ]
    extend_hit_template = "concat(slice(merged, 1, size(merged) - 1), array(struct({0}.start, greatest({0}.end, hit.end) AS end)))"
    last_hit = "try_element_at(merged, -1)"
    return summarise(
        union_by_name(*shard_results).distinct().select("key", "found.*"),
        "key",
        n_words="max(n_words)",
        hits=f"""aggregate(
            sort_array(flatten(collect_list(hits))),
            CAST(array() AS array<struct<start bigint, end bigint>>),
            (merged, hit) -> if(hit.start <= {last_hit}.end, {extend_hit_template.format(last_hit)}, array_append(merged, hit)))""",
        items="sort_array(array_distinct(flatten(collect_list(items))))",
    )


def _item_size_bytes():
    return F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("bigint") + 1
