"""Helpers for creating, combining and repartitioning DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlin.sources.workspace import pin

Item = TypeVar("Item")
Result = TypeVar("Result")
KeyFilter = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_KEYS = 500_000
# A Bloom filter uses one 64-bit word per four keys, up to this limit.
MAX_BLOOM_FILTER_WORDS = 500_000


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or fitted statistics whose exact size Spark knows, so it can be broadcast."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_sql(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns of ``rows``."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def summarise(rows: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. With no keys, return a single row."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def explode_labels(
    rows: DataFrame, name: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Emit each row once per SQL condition it satisfies, with the condition's label in column ``name``."""
    labels = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return rows.selectExpr("*", f"stack({len(conditions)}, {labels}) AS {name}").where(
        f"{name} IS NOT NULL"
    )


def explode_variants(
    rows: DataFrame,
    variants: Iterable[Mapping],
    schema: str,
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Emit each row once per entry in a short list of settings, adding the entry's fields as columns.

    If ``predicate`` is given, a row is emitted only for the entries that satisfy it.
    """
    variant_array = F.from_json(
        F.lit(json.dumps(list(variants))), f"array<struct<{schema}>>"
    )
    return rows.select(
        "*",
        F.inline(F.filter(variant_array, predicate) if predicate else variant_array),
    )


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def join_lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed or null, to a lookup table with one row per key.

    A salt column spreads null-key rows across partitions. It also forces Spark to reshuffle ``table`` even if it is
    already partitioned by the key; otherwise adaptive query execution (AQE) cannot split a hot key's partition.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted = with_sql(rows, _scatter=f"if({has_null_key}, hash(*), 0)")
    return salted.join(
        with_sql(table, _scatter=f"int({has_null_key})"), [*keys, "_scatter"], how
    ).drop("_scatter")


def merged(table: DataFrame | None, changes: DataFrame, *keys: str) -> DataFrame:
    """Upsert ``changes`` into ``table`` by ``keys``. If ``table`` is None, return ``changes``.

    Pin ``changes`` unless it is cheap to read. If it is small enough to broadcast, ``table`` is not shuffled.
    """
    if table is None:
        return changes
    if changes.count() <= MAX_BROADCAST_KEYS:
        unchanged = table.join(
            F.broadcast(changes.select(*keys)), list(keys), "left_anti"
        )
    else:
        unchanged = join_lookup(
            table, changes.select(*keys).distinct(), *keys, how="left_anti"
        )
    return unchanged.select(table.columns).unionByName(changes.select(table.columns))


def narrowed(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter ``table`` to the rows matching a pinned batch's ``keys``, before joining it with that batch.

    A small batch uses a broadcast semi-join, which filters the table during the scan and avoids a full shuffle. A batch
    too large to broadcast uses ``build_bloom_filter`` instead, so the result may include false positives.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return build_bloom_filter(keys)(table)
    return table.join(F.broadcast(keys), keys.columns, "left_semi").selectExpr(
        *table.columns
    )


def build_bloom_filter(keys: DataFrame) -> KeyFilter:
    """Build a Bloom filter that keeps all rows matching ``keys`` (null-safe) and drops most other rows.

    The filter has a bounded size, so applying it does not shuffle the table. The false positive rate grows with the
    number of keys. Pin ``keys`` unless it is cheap to read.
    """
    num_words = min(keys.count() // 4 + 1, MAX_BLOOM_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(f'string({name})' for name in keys.columns)})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52)
    )

    def with_bloom_bits(rows: DataFrame) -> DataFrame:
        return with_sql(
            with_sql(rows, _digest=hash_sql),
            _word=f"pmod(_digest, {num_words})",
            _bits=bitmask_sql,
        )

    words = F.broadcast(
        pin(summarise(with_bloom_bits(keys), "_word", _set="bit_or(_bits)"))
    )
    return (
        lambda table: with_bloom_bits(table)
        .join(words, "_word")
        .where("_set & _bits = _bits")
        .selectExpr(*table.columns)
    )


def broadcast_if_small(table: DataFrame, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint to a pinned table if its row count does not exceed ``most``.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    return F.broadcast(table) if table.count() <= most else table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a large shuffle."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Ensure a stored or pinned table has at least one partition per core, before work that far exceeds its size."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores)
    )


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that cores left idle by one job can be used by the others."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run ``steps`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
