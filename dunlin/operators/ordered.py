"""Skew-tolerant ranks, running totals and running state over groups of any size.

A window function sorts each group in a single task, which fails for a client with a third of the ledger or for a global
ranking. This module uses a fixed-size sample to detect oversized groups and range-partition them into consecutive
blocks. Windows then run per block, and one summary row per block carries the state to the next. The sample only
determines the block boundaries; results are exact for any boundaries.

These operators read their input more than once, so pin it first unless it is a plain scan.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dunlin.operators.frames import join_lookup, get_shuffle_partitions, with_sql
from dunlin.sources.workspace import pin

BLOCK_COLUMN = "_block"
SAMPLE_PER_BLOCK = 24

# Target a few blocks per task. Tiny blocks are not worth their overhead, but even in a small table
# any group with much more than a fifth of the rows is split.
BLOCKS_PER_TASK = 4
MIN_BLOCK_ROWS = 25_000
MIN_BLOCKS = 5
MAX_BLOCKS = 8192

ScanStep = Callable[[DataFrame, WindowSpec], DataFrame]


class Share(NamedTuple):
    """A group's subtotals before, inside and after one of its blocks."""

    before: int
    inside: int
    after: int


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class RangeBlocks:
    """Range partitioning of the oversized groups of ``rows`` into blocks, sorted ascending by ``order_by``.

    Blocks of split groups are numbered from 1; every unsplit group is block 0 of its own key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys, self.order = list(keys), list(order_by)
        sort_keys = rows.select(F.struct(*keys, *order_by).alias("place"))
        self._place_type = sort_keys.schema["place"].dataType
        self._starts: list[dict] = []
        self._groups: list[range] = []
        for key, group_sample in groupby(
            _collect_sorted_sample(sort_keys),
            lambda sort_key: {name: sort_key.get(name) for name in keys},
        ):
            if boundaries := list(group_sample)[SAMPLE_PER_BLOCK::SAMPLE_PER_BLOCK]:
                first_block = len(self._starts) + 1
                # The group key alone has null order columns, so it sorts before every row of its group.
                self._starts += [key, *boundaries]
                self._groups.append(range(first_block, len(self._starts) + 1))

    def place(self, rows: DataFrame) -> DataFrame:
        """Add each row's block ID, found by binary search over the block boundaries."""
        if not self._starts:
            return rows.withColumn(BLOCK_COLUMN, F.lit(0))
        starts = F.from_json(
            F.lit(json.dumps(self._starts)), ArrayType(self._place_type)
        )
        search_df = rows.withColumns(
            {
                "_starts": starts,
                "_place": F.struct(*self.keys, *self.order),
                "_at": F.lit(0),
            }
        )
        for bit in reversed(range(len(self._starts).bit_length())):
            search_df = with_sql(
                search_df,
                _at=f"_at + if(get(_starts, _at + {2**bit - 1}) <= _place, {2**bit}, 0)",
            )
        is_same_group = " AND ".join(
            ["true", *(f"get(_starts, _at - 1).{key} <=> {key}" for key in self.keys)]
        )
        # Emit the block ID from a generator so that Spark does not inline the search into downstream filters.
        return search_df.selectExpr(
            *rows.columns, f"stack(1, if({is_same_group}, _at, 0)) AS {BLOCK_COLUMN}"
        )

    def shares(
        self, blocked_df: DataFrame, amounts: Mapping[str, Column]
    ) -> dict[str, list[Share]]:
        """Return one ``Share`` per block for each integer amount. Only one row per block is collected."""
        sums = {}
        if self._starts:
            aggregates = [F.sum(amount).alias(name) for name, amount in amounts.items()]
            sums = {
                row[BLOCK_COLUMN]: row
                for row in blocked_df.groupBy(BLOCK_COLUMN).agg(*aggregates).collect()
            }
        shares = {name: [Share(0, 0, 0)] for name in amounts}
        for name in amounts:
            for group in self._groups:
                subtotals = [
                    (sums[block][name] or 0) if block in sums else 0 for block in group
                ]
                before, total = 0, sum(subtotals)
                for subtotal in subtotals:
                    shares[name].append(
                        Share(before, subtotal, total - before - subtotal)
                    )
                    before += subtotal
        return shares

    def accumulate(
        self, amount: Column, shares: Sequence[Share]
    ) -> tuple[Column, Column]:
        """Return the running total and group total of ``amount``, as columns over the output of ``place``."""
        window = self._window()
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_total = F.sum(amount).over(cumulative_frame(window)) + _lookup_by_block(
            [share.before for share in shares]
        )
        group_total = F.sum(amount).over(full_frame) + _lookup_by_block(
            [share.before + share.after for share in shares]
        )
        return running_total, group_total

    def scan(
        self, rows: DataFrame, step: ScanStep, descending: bool = False
    ) -> DataFrame:
        """Run ``step`` as if its window covered each entire group. ``rows`` need not be the rows that were sampled.

        ``step`` must overwrite its state columns with their running values, so that a processed row summarises all
        rows up to it: sums, extrema and latest values all qualify. It may also add other columns and look back one
        row.
        """
        blocked_df = self.place(rows)
        block_window = self._window(descending)
        if not self._starts:
            return step(blocked_df, block_window).drop(BLOCK_COLUMN)
        group_id = _lookup_by_block(
            [0, *(blocks[0] for blocks in self._groups for _ in blocks)]
        )
        group_window = Window.partitionBy(group_id).orderBy(
            F.desc(BLOCK_COLUMN) if descending else BLOCK_COLUMN
        )
        block_summaries = (
            step(blocked_df.filter(F.col(BLOCK_COLUMN) > 0), block_window)
            .withColumn("_is_end", F.lead(BLOCK_COLUMN).over(block_window).isNull())
            .filter("_is_end")
            .selectExpr(*blocked_df.columns)
        )
        carry_rows = (
            step(block_summaries, group_window)
            .withColumn(BLOCK_COLUMN, F.lead(BLOCK_COLUMN).over(group_window))
            .filter(F.col(BLOCK_COLUMN).isNotNull())
            .selectExpr(*blocked_df.columns, "true AS _carried")
        )
        seeded_df = blocked_df.withColumn("_carried", F.lit(False)).unionByName(
            carry_rows
        )
        return (
            step(seeded_df, block_window)
            .filter("NOT _carried")
            .drop(BLOCK_COLUMN, "_carried")
        )

    def join(self, scanned_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join scanned rows to a lookup table with one row per key, without sending a split group to a single task."""
        return (
            join_lookup(scanned_df, lookup_df, *self.keys, how="inner")
            if self._starts
            else scanned_df.join(lookup_df, self.keys)
        )

    def _window(self, descending: bool = False) -> WindowSpec:
        partition_by = [*self.keys, BLOCK_COLUMN] if self._starts else self.keys
        return Window.partitionBy(*partition_by).orderBy(
            *map(F.desc if descending else F.asc, self.order)
        )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add ``<name>`` (running total) and ``<name>_total`` (group total) for each integer amount."""
    blocks = RangeBlocks(rows, keys, order_by)
    blocked_df = blocks.place(rows)
    columns = {}
    for name, shares in blocks.shares(blocked_df, amounts).items():
        columns[name], columns[f"{name}_total"] = blocks.accumulate(
            amounts[name], shares
        )
    return blocked_df.withColumns(columns).drop(BLOCK_COLUMN)


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "posicion",
) -> DataFrame:
    """Add the 1-based row number within each group as ``name``, and the group size as ``<name>_total``.

    Rows are sorted ascending with nulls first; negate a numeric column to sort it descending.
    """
    sort_keys = {
        f"_order_{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(order_by)
    }
    return with_running_totals(
        rows.withColumns(sort_keys), partition_by, list(sort_keys), **{name: F.lit(1)}
    ).drop(*sort_keys)


def with_random_row_number(rows: DataFrame) -> DataFrame:
    """Number rows that have no key in a pseudo-random order that depends only on their content.

    Duplicate rows are interchangeable, so breaking their ties arbitrarily does not affect the result.
    """
    hashed = pin(
        rows.selectExpr(
            "*", "xxhash64(*) AS _hash", "monotonically_increasing_id() AS _copy"
        )
    )
    return with_row_number(hashed, ["_hash", "_copy"]).drop("_hash", "_copy")


def top_per_group(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str],
    count: int,
    name: str = "posicion",
) -> DataFrame:
    """Return the first ``count`` rows of each group, sorted ascending by ``order_by`` and numbered from 1."""
    if count < int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold Spark applies the group limit before the shuffle, so no task receives an entire group.
        numbered = rows.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
        return numbered.filter(F.col(name) <= count)
    numbered = with_row_number(rows, order_by, partition_by, name).drop(f"{name}_total")
    return numbered.filter(F.col(name) <= count).withColumn(
        name, F.col(name).cast("int")
    )


def last_per_group(
    rows: DataFrame, order_by: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``. Spark applies the group limit before the shuffle."""
    reverse_row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*map(F.desc, order_by))
    )
    return (
        rows.withColumn("_from_end", reverse_row_number)
        .filter("_from_end = 1")
        .drop("_from_end")
    )


def paginate(numbered: DataFrame, page_size: int, page: int | None = None) -> DataFrame:
    """Add ``pagina`` and ``total_paginas`` to rows numbered by ``with_row_number``; keep only ``page`` if given."""
    source_columns = {"pagina": "posicion", "total_paginas": "posicion_total"}
    paged = numbered.withColumns(
        {
            name: F.ceil(F.col(source) / page_size)
            for name, source in source_columns.items()
        }
    )
    return paged if page is None else paged.filter(F.col("pagina") == page)


def scan_aggregates(
    rows: DataFrame,
    window: WindowSpec,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    latest: Sequence[str] = (),
    marks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite columns with their running sum, maximum or latest non-null value. This is the standard scan step.

    ``marks`` is used to measure trailing streaks. It maps a marker column to the ``sums`` column that counts items. On
    input, the marker holds the position of the last streak-breaking item within the row's items (0 or null if none); on
    output, it holds that position among all items so far.
    """
    frame = cumulative_frame(window)
    marks = marks or {}
    totals = {name: F.sum(name).over(frame) for name in sums}
    columns = {name: F.coalesce(total, F.lit(0)) for name, total in totals.items()}
    columns |= {name: F.max(name).over(frame) for name in maxima}
    columns |= {name: F.last(name, ignorenulls=True).over(frame) for name in latest}
    for marker_col, count_col in marks.items():
        columns[marker_col] = F.when(
            F.col(marker_col) > 0,
            totals[count_col] - F.col(count_col) + F.col(marker_col),
        )
    result = rows.withColumns(columns)
    for marker_col in marks:
        result = result.withColumn(
            marker_col, F.coalesce(F.max(marker_col).over(frame), F.lit(0))
        )
    return result


def scan_top_k(
    rows: DataFrame, window: WindowSpec, rank_columns: Sequence[str]
) -> DataFrame:
    """Keep the running top-k values in ``rank_columns``, largest first. For use as a scan step.

    A value is demoted to a lower rank when compared with larger ones, so each rank is itself a running maximum.
    """
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    for rank, name in enumerate(rank_columns):
        comparisons = zip(
            (f"_before_{higher}" for higher in rank_columns[:rank]),
            reversed(rank_columns[:rank]),
        )
        demoted = [
            f"if({old} IS NULL OR {new} IS NULL, NULL, least({old}, {new}))"
            for old, new in comparisons
        ]
        rank_max = F.max(
            F.expr(f"greatest({name}, {', '.join(demoted)})" if demoted else name)
        )
        rows = rows.withColumns(
            {
                f"_now_{name}": rank_max.over(cumulative_frame(window)),
                f"_before_{name}": rank_max.over(preceding_frame),
            }
        )
    temp_columns = [
        f"_{stage}_{name}" for name in rank_columns for stage in ("now", "before")
    ]
    return rows.withColumns(
        {name: F.col(f"_now_{name}") for name in rank_columns}
    ).drop(*temp_columns)


def _collect_sorted_sample(sort_keys: DataFrame) -> list[dict]:
    num_rows = sort_keys.count()
    num_blocks = min(
        num_rows // MIN_BLOCK_ROWS,
        BLOCKS_PER_TASK * get_shuffle_partitions(sort_keys.sparkSession),
        MAX_BLOCKS,
    )
    sample_size = SAMPLE_PER_BLOCK * max(num_blocks, MIN_BLOCKS)
    sample = (
        sort_keys.sample(sample_size / max(num_rows, sample_size), seed=0)
        .orderBy("place")
        .limit(2 * sample_size)
    )
    return [json.loads(text) for (text,) in sample.select(F.to_json("place")).collect()]


def _lookup_by_block(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col(BLOCK_COLUMN)]
