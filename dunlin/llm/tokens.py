"""Per-section token counts computed from a single encoding of the whole document.

Encoding sections separately produces different tokens at their boundaries than a model would see. Instead, the document
is encoded once, each token's character span is joined to the sections it overlaps, and an attribution rule assigns
tokens that cross a boundary.
"""

import base64
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.llm.tables import with_struct_fields
from dunlin.llm.texts import concat_ranges, make_text_udf

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
ATTRIBUTION_RULES = ("overlap", "first", "last")

_TOKEN_COUNTS_SCHEMA = (
    "struct<n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "sections array<struct<name string, start bigint, end bigint, n_tokens bigint>>>"
)
# tiktoken's built-in pre-tokenizer overflows its stack on a run of about a million characters of the same class.
_MAX_SAFE_TEXT_LENGTH = 250_000


class Tokenizer:
    """A byte-level BPE tokenizer that reports the character span of each token.

    ``path`` is a ``.tiktoken`` rank file on the driver; its contents are serialised with the tasks. Special token
    strings are treated as ordinary text.
    """

    def __init__(self, path: str, split_pattern: str = SPLIT_PATTERN):
        self._rank_file = Path(path).read_bytes()
        self._split_pattern = split_pattern

    def __getstate__(self) -> dict:
        return {"_rank_file": self._rank_file, "_split_pattern": self._split_pattern}

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end in code points. Tokens that split a character all include it."""
        byte_lengths = self._token_bytes[self._encode(text)]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def _encode(self, text: str) -> np.ndarray:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        encoded_pieces = (
            self._merging.encode_ordinary(match[0])
            for match in regex.finditer(self._split_pattern, text)
        )
        return np.fromiter(
            (token for piece in encoded_pieces for token in piece), np.uint32
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "text",
            pat_str=self._split_pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "piece", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        byte_lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return byte_lengths


def get_default_vocabulary_path() -> str:
    """Return the path of the default vocabulary in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError("Pass the path of a vocabulary, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def attribute_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: str = "overlap",
) -> DataFrame:
    """Add the total ``n_tokens`` of each ``text``, and ``sections`` with the ``n_tokens`` attributed to each section.

    ``sections`` is an array of (``name``, ``start``, ``end``) with code point offsets. It defaults to the non-empty
    lines, named by zero-based line number. Sections are returned in text order, clipped to the text and trimmed to
    start no earlier than the previous section's end. Sections with a null bound are dropped.

    ``rule`` assigns a token that overlaps several sections to the one containing most of its characters (``overlap``;
    ties go to the earlier section), or to the ``first`` or ``last``. ``n_crossing`` counts tokens that extend beyond
    their section. ``n_outside`` counts tokens that overlap no section, so it and the section counts sum to ``n_tokens``.

    Null text is treated as empty and has no tokens. Each row is counted in full and independently, including duplicates.
    """
    if rule not in ATTRIBUTION_RULES:
        raise InputError(
            f"The rule for crossing tokens must be one of {', '.join(ATTRIBUTION_RULES)}"
        )

    def count_tokens(texts: pa.Array, given: pa.Array | None = None) -> list[dict]:
        strings = texts.to_pylist()
        sections_by_doc = (
            map(_split_line_sections, strings)
            if given is None
            else map(_make_sections_disjoint, given.to_pylist(), map(len, strings))
        )
        return [
            _count_section_tokens(*tokenizer.spans(text), doc_sections, rule)
            for text, doc_sections in zip(strings, sections_by_doc)
        ]

    return with_struct_fields(
        docs,
        make_text_udf(count_tokens, _TOKEN_COUNTS_SCHEMA)(
            "text", *([] if sections is None else [sections])
        ),
    )


def attribute_field_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "overlap",
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and run ``attribute_tokens`` with a section per field. Nulls become empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    start, sections = F.lit(0), []
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    concatenated_df = df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*sections)}
    )
    return attribute_tokens(concatenated_df, tokenizer, F.col("sections"), rule)


def _split_line_sections(text: str) -> list[tuple[str, int, int]]:
    sections, start = [], 0
    for line_number, line in enumerate(text.split("\n")):
        if line:
            sections.append((str(line_number), start, start + len(line)))
        start += len(line) + 1
    return sections


def _make_sections_disjoint(
    given: list[dict | None] | None, length: int
) -> list[tuple[str, int, int]]:
    valid_sections = [
        section
        for section in given or []
        if section and section["start"] is not None and section["end"] is not None
    ]
    sections, last_end = [], 0
    for section in sorted(valid_sections, key=lambda s: (s["start"], s["end"])):
        start = min(max(section["start"], last_end), length)
        last_end = min(max(section["end"], start), length)
        sections.append((section["name"], start, last_end))
    return sections


def _count_section_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    sections: list[tuple[str, int, int]],
    rule: str,
) -> dict:
    """Count tokens per section with an interval join. Both are sorted, so a section overlaps a contiguous token range."""
    section_starts, section_ends = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    first_token_idx = np.searchsorted(token_ends, section_starts, side="right")
    match_counts = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_token_idx,
        0,
    )
    token_idx = concat_ranges(first_token_idx, match_counts)
    section_idx = np.arange(len(sections)).repeat(match_counts)
    overlap_lengths = np.minimum(
        token_ends[token_idx], section_ends[section_idx]
    ) - np.maximum(token_starts[token_idx], section_starts[section_idx])
    is_partial = overlap_lengths < (token_ends - token_starts)[token_idx]

    partial_matches = np.flatnonzero(is_partial)
    sort_key = {
        "overlap": -overlap_lengths,
        "first": section_idx,
        "last": -section_idx,
    }[rule]
    partial_matches = partial_matches[
        np.lexsort((sort_key[partial_matches], token_idx[partial_matches]))
    ]
    best_matches = partial_matches[np.diff(token_idx[partial_matches], prepend=-1) > 0]
    counts = np.bincount(
        np.append(section_idx[~is_partial], section_idx[best_matches]),
        minlength=len(sections),
    ).tolist()
    return {
        "n_tokens": len(token_starts),
        "n_crossing": len(best_matches),
        "n_outside": len(token_starts) - sum(counts),
        "sections": [(*section, count) for section, count in zip(sections, counts)],
    }
