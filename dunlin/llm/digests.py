"""Compute digests of groups that may be too large to collect in memory."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.operators.frames import summarise, with_sql

# A group's ids are serialized in ranges of this many consecutive values, so the work can be spread across tasks.
ID_RANGE_SIZE = 256

_GROUPS_PER_BATCH = 8192


def compute_id_digests(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Compute each group's hex ``sha256`` over its distinct integer ids, sorted ascending and joined by commas.

    The hash cannot be parallelized, so one task streams all of a group's id ranges, holding only one batch at a time.
    """
    bucketed_df = with_sql(df, stretch=f"{id_col} - pmod({id_col}, {ID_RANGE_SIZE})")
    serialized_df = summarise(
        bucketed_df,
        group_col,
        "stretch",
        ids=f"array_join(sort_array(collect_set({id_col})), ',')",
    )

    def digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_ranges = (
            row
            for batch in batches
            for row in zip(batch[group_col].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            (key, _hash_id_ranges(ids for _, ids in group_rows))
            for key, group_rows in groupby(id_ranges, lambda row: row[0])
        )
        while output_rows := list(islice(digests, _GROUPS_PER_BATCH)):
            keys, hashes = zip(*output_rows)
            yield pa.record_batch(
                {group_col: pa.array(keys, pa.int64()), "sha256": pa.array(hashes)}
            )

    sorted_df = serialized_df.repartition(group_col).sortWithinPartitions(
        group_col, "stretch"
    )
    return sorted_df.mapInArrow(digest_groups, f"{group_col} bigint, sha256 string")


def _hash_id_ranges(id_ranges: Iterator[str]) -> str:
    digest = hashlib.sha256(next(id_ranges).encode())
    for ids in id_ranges:
        digest.update(f",{ids}".encode())
    return digest.hexdigest()
