"""Cogroup query rows with the reference rows of the same cell, in salted tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlin.operators.arrays import register_pickle_by_value
from dunlin.operators.frames import (
    join_lookup,
    get_shuffle_partitions,
    broadcast_if_small,
    union_by_name,
    summarise,
    with_sql,
)
from dunlin.sources.workspace import pin

QUERY_BATCH_ROWS = 2048

Kernel = Callable[[pa.Table, pa.Table], pa.Table | None]

_TILE_KEYS = ("cell", "_slice", "_page")


def in_tiles(
    visitors: DataFrame,
    hosts: DataFrame,
    kernel: Kernel,
    schema: str | StructType,
    most_visitors: int = QUERY_BATCH_ROWS,
    most_hosts: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to the query rows (``visitors``) and reference rows (``hosts``) of each ``cell``.

    A cell's query rows are salted into slices of about ``most_visitors`` rows, so a skewed cell is spread across tasks.
    Its reference rows are replicated to every slice, so they must be few unless ``most_hosts`` is set, which also salts
    them into pages of about that size. Both inputs are read twice, so materialise them with ``pin`` first.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    tagged_cells = union_by_name(
        visitors.selectExpr("cell", "true AS visits"),
        hosts.selectExpr("cell", "false AS visits"),
    )
    page_count_expr = (
        f"ceil(count_if(NOT visits) / {most_hosts})"
        if most_hosts
        else "bigint(bool_or(NOT visits))"
    )
    tile_counts = summarise(
        tagged_cells,
        "cell",
        _slice=f"ceil(count_if(visits) / {most_visitors})",
        _page=page_count_expr,
    )
    tile_counts = broadcast_if_small(pin(tile_counts.where("_slice > 0 AND _page > 0")))

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        joined = join_lookup(df, tile_counts, "cell", how="inner")
        tile_exprs = {
            salt_col: f"pmod(xxhash64(*), {salt_col})",
            replica_col: f"explode(sequence(0, {replica_col} - 1))",
        }
        salted = with_sql(joined, **tile_exprs)
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased = salted.toDF(*salted.columns)
        # Fix the partition count, because a tile needs far more compute than its size in bytes suggests.
        return aliased.repartition(
            get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    def apply_kernel(queries: pa.Table, references: pa.Table) -> pa.Table:
        if not (queries.num_rows and references.num_rows):
            return arrow_schema.empty_table()
        kernel_inputs = (
            table.drop_columns(["_slice", "_page"]).combine_chunks()
            for table in (queries, references)
        )
        result = kernel(*kernel_inputs)
        return (
            arrow_schema.empty_table()
            if result is None
            else result.select(arrow_schema.names).cast(arrow_schema)
        )

    return (
        group_by_tile(visitors, "_slice", "_page")
        .cogroup(group_by_tile(hosts, "_page", "_slice"))
        .applyInArrow(apply_kernel, schema)
    )


def with_arrays(table: pa.Table, **columns) -> pa.Table:
    """Add columns to an Arrow table, replacing any existing columns with the same names."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


register_pickle_by_value(__name__)
