"""Shared test helpers."""

import inspect
import json
import math
import os
from collections.abc import Callable
from concurrent.futures import Executor, Future
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dunlin.cli import discover_jobs
from dunlin.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    """Return the path of the sample dataset for a scale factor under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect a small DataFrame or Arrow table into a list of dicts."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match on the columns of ``expected``, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(records(table.select(columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatched_columns = [
            name
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{[(name, actual_row[name], expected_row[name]) for name in mismatched_columns]} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def write_table(data_dir: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Write rows as one Parquet part file using the table's declared schema. Missing columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
    )


def make_request_row(
    request_id: int, request_type: str, resource: str | None = None, **body
) -> dict:
    """Build a row for the request table (``solicitudes``)."""
    sent_at = datetime(2023, 4, 1, tzinfo=UTC) + timedelta(minutes=request_id)
    return dict(
        zip(
            SCHEMAS["solicitudes"],
            (request_id, sent_at, request_type, resource, json.dumps(body)),
        )
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a small input table into a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_dataset(target_dir: Path, base_dir: str, **tables: list[dict]) -> str:
    """Write the given tables to ``target_dir``, symlink the rest from ``base_dir``, and return the dataset path."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if name in tables:
            write_table(target_dir, name, tables[name])
        else:
            (target_dir / f"{name}.parquet").symlink_to(f"{base_dir}/{name}.parquet")
    return str(target_dir)


class JobResult(NamedTuple):
    """A job's result table and output directory."""

    table: pa.Table
    output_dir: str

    @property
    def frame(self) -> pd.DataFrame:
        """Return the result as a pandas DataFrame."""
        return self.table.to_pandas()


class JobRunner:
    """Run each job once per dataset and cache the result. Jobs run concurrently, as small inputs leave most cores idle."""

    def __init__(self, spark: SparkSession, executor: Executor, output_root: Path):
        self._spark = spark
        self._pool = executor
        self._folder = output_root
        self._jobs, self._runs = discover_jobs(), {}

    def start(self, name: str, data_dir: str) -> Future:
        """Submit a job in the background unless already submitted for this dataset, and return its future."""
        if (name, data_dir) not in self._runs:
            output_dir = str(self._folder / f"{name}-{len(self._runs)}")
            self._runs[name, data_dir] = self._pool.submit(
                self._run, self._jobs[name], data_dir, output_dir
            )
        return self._runs[name, data_dir]

    def __call__(self, name: str, data_dir: str) -> JobResult:
        return self.start(name, data_dir).result()

    def _run(self, job: Callable, data_dir: str, output_dir: str) -> JobResult:
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return JobResult(job(self._spark, data_dir, **options).toArrow(), output_dir)


def _sort_key(row: dict) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row.values()
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
