"""Materialize intermediate tables in the shared checkpoint directory so they survive executor loss.

Parquet suits the corpus better than ``checkpoint()``: it is computed once, compressed, and supports column pruning.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.workspace import new_scratch_dir, passing_dir

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table and read it back. The table is retained, so returned results may depend on it."""
    return _write_and_reload(rows, new_scratch_dir(rows.sparkSession))


class Scratch:
    """Context manager for one computation's intermediate tables, stored in a temporary directory deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._passing = passing_dir(spark)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._folder = self._passing.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        self._passing.__exit__(*exc_info)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and read it back."""
        return _write_and_reload(rows, f"{self._folder}/{next(self._numbers)}")

    def measure(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """Like ``keep``, but also return the named SQL aggregates observed during the write (0 for empty input)."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(
                observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
            )
        )
        return materialized_df, {
            name: value or 0 for name, value in observation.get.items()
        }


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # Hashes and texts are high-cardinality, so dictionary encoding would only add overhead.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the setting is already configured.

    Shuffle files are never read again once the table is written, so there is no need to wait for garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
