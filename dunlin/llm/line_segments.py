"""Segment-based blocking that puts any two similar lines in a common bucket, using only DataFrame operations.

A line whose length allows k edits is split into k + 1 segments. An edit changes at most one segment, so every similar
line of equal or shorter length contains one of them intact. More precisely, it contains a segment that has shifted by
no more words than there are segments between it and either end (Li, Deng, Wang and Feng, 2011). Unrelated lines often
share four words but rarely five, so the few segments that must be narrow are placed at the ends, where only a few
positions need to be probed. All other segments have the full width.

Input lines have the columns ``node``, ``n_words`` and ``words``, an array of word hashes.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from dunlin.llm.scratch import Scratch
from dunlin.operators.frames import union_by_name, summarise, with_sql

FULL_SEGMENT_WIDTH = 5
# The search shuffles one row per word. Segments are processed in this many passes to limit peak disk usage.
NUM_PASSES = 6
# A segment shared by more lines than this is not selective, so those lines are bucketed by their other words instead.
LARGE_BUCKET_THRESHOLD = 64

# Each position is packed into one integer, with three bits each for the width and the rank.
_RANK_UNIT, _START_UNIT = 8, 64


class _SegmentPosition(NamedTuple):
    """A segment's position. ``start`` is 1-based, or negative from the end. ``rank`` is 1-based if narrow, else 0."""

    start: int
    width: int
    rank: int

    def code(self) -> int:
        return self.start * _START_UNIT + self.rank * _RANK_UNIT + self.width


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance limits and segment positions for a ``similarity`` threshold. Most methods return SQL."""

    similarity: float

    def edits(self, longer_length: str) -> str:
        """Return SQL for the maximum edit distance between two lines, given the word count of the longer one."""
        return f"int({1 - self.similarity}D * {longer_length} + 1e-9)"

    def most_edits(self) -> str:
        """Return SQL for the maximum edit distance between a line and the longest line that can be similar to it."""
        return f"int({(1 - self.similarity) / self.similarity}D * n_words + 1e-6)"

    def own_places(self) -> str:
        """Return SQL for the encoded positions of a line's own segments."""
        width = self._width
        num_segments = f"({self.edits('n_words')} + 1)"
        layouts = [
            [self._narrow(count, missing) for missing in range(width + 1)]
            for count in range(1, width + 1)
        ]
        layout_index = f"[least({num_segments}, {width}) - 1][greatest({num_segments} * {width} - n_words, 0)]"
        narrow_codes = (
            _array_literal_sql(
                [[[pos.code() for pos in layout] for layout in row] for row in layouts],
                3,
            )
            + layout_index
        )
        prefix_widths = [
            [sum(pos.width for pos in layout[::2]) for layout in row] for row in layouts
        ]
        prefix_width = _array_literal_sql(prefix_widths, 2) + layout_index
        return f"concat({narrow_codes}, {self._full(f'{prefix_width} + 1', f'{num_segments} - size({narrow_codes})', width)})"

    def sought_places(self) -> str:
        """Return SQL for the encoded positions to probe for segments of a similar line that is at least as long."""
        width = self._width
        # From this length on, every segment is within one word of the full width.
        length_cap = width * (width + 1)
        codes_by_length = [self._sought_in(n_words) for n_words in range(length_cap)]
        codes_by_length.append(
            [
                pos.code()
                for segment in self._narrow(width, width)
                if segment.width
                for pos in _get_shifted_positions(segment)
            ]
        )
        narrow_codes = (
            f"{_array_literal_sql(codes_by_length, 2)}[least(n_words, {length_cap})]"
        )
        return (
            f"concat({narrow_codes}, {self._full('1L', f'n_words - {width - 1}', 1)})"
        )

    @cached_property
    def _width(self) -> int:
        return int(1 / max(1 - self.similarity, 1 / FULL_SEGMENT_WIDTH) + 1e-9)

    def _narrow(self, num_segments: int, missing_words: int) -> list[_SegmentPosition]:
        """Return the narrow segments of a line ``missing_words`` short of full width, alternating start and end."""
        widths = [
            self._width - len(range(rank, missing_words, num_segments))
            for rank in range(min(num_segments, missing_words))
        ]
        return [
            _SegmentPosition(
                (
                    -sum(widths[1 : rank + 1 : 2])
                    if rank % 2
                    else 1 + sum(widths[:rank:2])
                ),
                width,
                rank + 1,
            )
            for rank, width in enumerate(widths)
        ]

    def _sought_in(self, n_words: int) -> list[int]:
        positions = set()
        for longer_length in range(n_words, int(n_words / self.similarity) + 2):
            max_edits = int((1 - self.similarity) * longer_length + 1e-9)
            if max_edits >= max(longer_length - n_words, 1):
                segments = self._narrow(
                    max_edits + 1, (max_edits + 1) * self._width - longer_length
                )
                positions.update(
                    pos
                    for segment in segments
                    for pos in _get_shifted_positions(segment)
                )
        required_length = {
            pos: pos.start + pos.width - 1 if pos.start > 0 else -pos.start
            for pos in positions
        }
        return sorted(
            pos.code() for pos in positions if required_length[pos] <= n_words
        )

    def _full(self, start: str, count: str, step: int) -> str:
        first_code = f"({start}) * {_START_UNIT} + {self._width}"
        stride = f"{step * _START_UNIT}L"
        return f"if({count} > 0, sequence({first_code}, {first_code} + ({count} - 1) * {stride}, {stride}), array())"


def build_segment_postings(
    lines: DataFrame, tolerance: EditTolerance, scratch: Scratch
) -> DataFrame:
    """Return postings that map each segment's ``bucket`` to every ``node`` of compatible length that contains it."""
    with Scratch(lines.sparkSession) as pass_scratch:
        matches = union_by_name(
            *(
                pass_scratch.keep(find_segment_matches(lines, tolerance, turn))
                for turn in range(NUM_PASSES)
            )
        )
        return scratch.keep(
            matches.selectExpr(
                "bucket", "explode(array(node, owner)) AS node"
            ).distinct()
        )


def find_segment_matches(
    lines: DataFrame, tolerance: EditTolerance, turn: int
) -> DataFrame:
    """Return each ``node`` that contains another line's segment, with that ``bucket`` and its first ``owner``.

    Only the segments of pass ``turn`` are processed. The join key is skewed, as one segment may occur in a third of all
    lines. Owners are partially aggregated before the shuffle, and adaptive query execution splits the probe side.
    """
    max_edits = tolerance.edits("n_words")
    segments = _hash_segments(
        lines.filter(f"{max_edits} > 0"), tolerance.own_places(), turn
    )
    # A skewed join is split only if both sides are shuffled for it, so aggregate on a key other than the join key.
    segment_stats = summarise(
        with_sql(segments, complement="~bucket"),
        "complement",
        owner="min(node)",
        last_owner="max(node)",
        shortest=f"min(n_words - {max_edits})",
        longest="max(n_words)",
    )
    owners = with_sql(segment_stats, bucket="~complement", shared="owner < last_owner")
    matches = _hash_segments(lines, tolerance.sought_places(), turn).join(
        owners.hint("shuffle_hash"), "bucket"
    )
    valid_matches = matches.filter(
        "(shared OR node != owner) AND n_words BETWEEN shortest AND longest"
    )
    return valid_matches.select("bucket", "node", "owner")


def telling_words(members: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Build prefix-filter postings within each ``crowd``: one ``bucket`` for each of a line's first k + 1 words.

    Here k is the line's maximum edit distance. Every word missing from the other line costs an edit, so under any fixed
    ordering the first word that two similar lines share is in this prefix. Long words sort first and the words of the
    group's reference line, ``usual``, sort last, which keeps buckets small.
    """
    sorted_words = "concat(sort_array(array_except(words, usual)), sort_array(array_intersect(words, usual)))"
    postings = with_sql(
        members,
        word=f"explode_outer(slice({sorted_words}, 1, {tolerance.most_edits()} + 1))",
    )
    return with_sql(postings, bucket="xxhash64(crowd, word)")


def _hash_segments(lines: DataFrame, positions_sql: str, turn: int) -> DataFrame:
    """Hash the words at each position in ``positions_sql`` to a ``bucket``, for the segments of pass ``turn``."""
    exploded = lines.selectExpr(
        "node", "n_words", "words", f"explode({positions_sql}) AS place"
    )
    decoded = with_sql(
        exploded,
        kind=f"pmod(place, {_START_UNIT})",
        width=f"int(pmod(place, {_RANK_UNIT}))",
    )
    decoded = with_sql(decoded, start=f"int((place - kind) DIV {_START_UNIT})")
    pass_segments = decoded.filter(
        f"(element_at(words, start) + element_at(words, start + width - 1)) % {NUM_PASSES} = {turn}"
    )
    return pass_segments.selectExpr(
        "xxhash64(slice(words, start, width), kind) AS bucket", "node", "n_words"
    )


def _get_shifted_positions(position: _SegmentPosition) -> list[_SegmentPosition]:
    max_shift = (position.rank - 1) // 2
    return [
        position._replace(start=position.start + shift)
        for shift in range(-max_shift, max_shift + 1)
    ]


def _array_literal_sql(values: list, depth: int) -> str:
    return f"from_json('{json.dumps(values)}', '{'array<' * depth}bigint{'>' * depth}')"
