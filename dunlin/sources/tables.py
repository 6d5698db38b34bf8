"""Readers that load input tables and enforce their declared schemas.

An input location holds each table as ``<name>.parquet``, ``<name>.csv`` or ``<name>.json`` (a file or a directory of
files). It can also be the output store of an upstream job, so that jobs can be chained.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dunlin.errors import InputError
from dunlin.operators.frames import map_concurrently, with_sql
from dunlin.session import apply_defaults
from dunlin.sources import files
from dunlin.sources.schemas import (
    LEGACY_COLUMN_NAMES,
    PARTITION_COLUMNS,
    SCHEMAS,
    to_ddl,
)
from dunlin.sources.store import Store

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "mode": "FAILFAST"},
    "json": {"primitivesAsString": True, "mode": "FAILFAST"},
}


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    newer: Store | None = None,
    optional: Sequence[str] = (),
) -> list[DataFrame]:
    """Read the named tables and conform them to their schemas, keeping any ``optional`` columns that are present.

    Tables in the ``newer`` store take precedence. All missing tables and columns are reported in one ``InputError``.
    """
    apply_defaults(spark)
    stores = [store for store in (newer, Store(spark, data_dir)) if store is not None]
    tables = map_concurrently(
        spark, lambda name: _open(spark, data_dir, name, stores), names
    )
    errors = []
    for name, df in zip(names, tables):
        if df is None:
            errors.append(f"table {name} is missing")
        elif missing := [
            column for column in SCHEMAS[name] if column not in df.columns
        ]:
            errors.append(f"table {name} lacks {', '.join(missing)}")
    if errors:
        raise InputError(f"In {data_dir}: {'; '.join(errors)}")
    return [conform_to_schema(df, name, optional) for name, df in zip(names, tables)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table and conform it to its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_file(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and cast ``columns`` from ``path``, filling missing ones with the SQL expressions in ``defaults``.

    The format is inferred from the file extension and defaults to Parquet.
    """
    df = _load(
        spark,
        path,
        next(
            (
                file_format
                for file_format in _FORMAT_OPTIONS
                if path.endswith(f".{file_format}")
            ),
            "parquet",
        ),
    )
    df = with_sql(
        df,
        **{
            name: sql
            for name, sql in (defaults or {}).items()
            if name not in df.columns
        },
    )
    require_columns(df, columns, path)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly added files."""
    apply_defaults(spark)
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"In {data_dir}: table {name} is missing")
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob.
    return reader.parquet(
        path if files.is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )


def table_signature(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever the stored table changes."""
    store = Store(spark, data_dir)
    if name in store:
        return f"{store.root}:{store.entries[name]}"
    file_format = _detect_format(spark, data_dir, name)
    return (
        files.signature(spark, f"{data_dir}/{name}.{file_format}")
        if file_format
        else ""
    )


def conform_to_schema(
    df: DataFrame, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the declared columns of table ``name`` in schema order, plus any ``optional`` columns present.

    Partition columns are also kept, so that readers benefit from partition pruning.
    """
    if df.dtypes == list(SCHEMAS[name].items()):
        return df
    cast_exprs = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in SCHEMAS[name].items()
    )
    extra_columns = dict.fromkeys((*optional, *PARTITION_COLUMNS.get(name, ())))
    return df.selectExpr(
        *cast_exprs, *(column for column in extra_columns if column in df.columns)
    )


def require_columns(df: DataFrame, required: Iterable[str], purpose: str) -> None:
    """Raise an ``InputError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    if missing := [column for column in required if column not in present]:
        raise InputError(f"Missing columns for {purpose}: {', '.join(missing)}")


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    return next(
        (
            file_format
            for file_format in _FORMAT_OPTIONS
            if files.exists(spark, f"{data_dir}/{name}.{file_format}")
        ),
        None,
    )


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Detect multiline CSV fields by looking for a line with unbalanced quotes.

    The extra scan is worthwhile because ``multiLine`` mode forces each file to be read by a single task.
    """
    return (
        not spark.read.text(path)
        .filter("""(length(value) - length(replace(value, '"'))) % 2 = 1""")
        .isEmpty()
    )


def _load(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    options = (
        {"multiLine": _has_multiline_fields(spark, path)}
        if file_format == "csv"
        else {}
    )
    return spark.read.load(path, file_format, **_FORMAT_OPTIONS[file_format], **options)


def _open(
    spark: SparkSession, data_dir: str, name: str, stores: list[Store]
) -> DataFrame | None:
    for store in stores:
        if name in store:
            return store.read(name)
    file_format = _detect_format(spark, data_dir, name)
    if file_format is None:
        return None
    df = _load(spark, f"{data_dir}/{name}.{file_format}", file_format)
    renames = {
        old: new
        for new, old in LEGACY_COLUMN_NAMES.items()
        if old in df.columns and new not in df.columns
    }
    return df.withColumnsRenamed(renames) if renames else df
