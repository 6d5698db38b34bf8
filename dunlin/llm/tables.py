"""Corpus table schemas and helpers for reading, keying, joining and sampling their rows."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.frames import get_shuffle_partitions, summarise, with_sql
from dunlin.session import apply_defaults
from dunlin.sources.tables import require_columns

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

_SAMPLE_BUCKETS = 2**40


def read_corpus_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting and casting the columns of ``schema`` or its declared schema."""
    apply_defaults(spark)
    df, schema = (
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        schema or SCHEMAS[name],
    )
    require_columns(df, schema, f"table {name}")
    return df.select(
        *(F.col(column).cast(data_type) for column, data_type in schema.items())
    )


def row_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return F.unhex(
        F.concat(
            *(F.lpad(F.hex(F.xxhash64(name)), 16, "0") for name in ("doc_id", "text"))
        )
    )


def pack_one_row_per_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deduplicate by ``key``, keeping an arbitrary row for each value in the struct column ``row``."""
    return docs.groupBy(key.alias("key")).agg(F.first(F.struct("*")).alias("row"))


def pack_row_without_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full ``row`` as a struct, with its text nulled to avoid shuffling it twice."""
    return docs.select(
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row"),
        "doc_id",
        "text",
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, replacing existing columns with the same names."""
    struct_col = _temp_column_name()
    return _flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def join_to_documents(
    docs: DataFrame, results_df: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``results_df`` to ``docs``, matching its ``key`` column to the ``key`` expression (default ``row_key``)."""
    struct_col = _temp_column_name()
    join_key_col = _temp_column_name()
    packed_df = results_df.select(
        F.col("key").alias(join_key_col),
        F.struct(*results_df.drop("key").columns).alias(struct_col),
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the document texts.
    joined_df = docs.join(
        packed_df.hint("shuffle_hash"),
        (row_key() if key is None else key) == F.col(join_key_col),
        how,
    )
    return _flatten_struct(joined_df.drop(join_key_col), struct_col)


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates grouped by ``key`` to each row. ``key`` must not be null, and ``df`` is read twice.

    Unlike a window function, this avoids shuffling a whole group to one partition: rows are salted by ``salt_by``, and
    each group's aggregates are replicated to every salt value that occurs in the group.
    """
    salted_df = with_sql(
        df,
        _salt=f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(df.sparkSession)})",
    )
    aggregated_df = summarise(salted_df, key, _salt="collect_set(_salt)", **aggregates)
    return salted_df.join(
        with_sql(aggregated_df, _salt="explode(_salt)"), [key, "_salt"]
    ).drop("_salt")


def sample_by_hash(df: DataFrame, share: float) -> DataFrame:
    """Sample roughly the fraction ``share`` of rows by content hash, so the result is independent of partitioning."""
    return df.filter(
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_BUCKETS))
        < share * _SAMPLE_BUCKETS
    )


def limit_by_hash(df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` distinct rows with the smallest hashes, giving a fixed-size sample."""
    return df.distinct().orderBy(F.xxhash64(*df.columns)).limit(count)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
