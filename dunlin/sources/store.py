"""A versioned output store with atomic multi-table commits.

Every write goes to a new Parquet directory, ``<root>/<table>/release=<id>``. Once all writes in a run have succeeded, a
manifest in ``<root>/_releases`` records the directories that make up each table. A failed run therefore leaves the
previous tables in place, readers never see partial results, and nothing is ever overwritten or deleted. Only one run
may write to a location at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dunlin.errors import InputError
from dunlin.sources import files
from dunlin.sources.workspace import new_scratch_dir

CONCURRENT_WRITES = 8


class Store:
    """The published tables and documents under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_dir(spark)
        manifest_path = files.find_last_match(spark, f"{self.root}/_releases", "*.json")
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.entries: dict[str, dict] = manifest.get("entries", {})
        self.progress: dict[str, int] = manifest.get("progress", {})

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return _open_table(self, name, self._entry(name))

    def get(self, name: str) -> DataFrame | None:
        """Read the latest published version of a table, or return None if there is none."""
        return self.read(name) if name in self else None

    def path(self, name: str) -> str:
        """Return the path of a published document or model directory."""
        return f"{self.root}/{self._entry(name)['path']}"

    def document(self, name: str) -> Any:
        """Load the latest published version of a JSON document."""
        return json.loads(files.read_text(self.spark, self.path(name)))

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Open a release and commit it atomically if the ``with`` block and all of its writes succeed."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            release = Release(self, pool)
            yield release
            entries = self.entries | release.finish()
        manifest = {
            "version": self.version + 1,
            "entries": entries,
            "progress": release.progress,
        }
        draft_path = f"{self.root}/_releases/{release.id}.draft"
        files.create_text(self.spark, draft_path, json.dumps(manifest, indent=1))
        files.rename_no_overwrite(
            self.spark,
            draft_path,
            f"{self.root}/_releases/{self.version + 1:010d}.json",
        )
        self.version, self.entries, self.progress = (
            self.version + 1,
            entries,
            release.progress,
        )

    def publish(self, **tables: DataFrame) -> "Store":
        """Atomically replace the given tables."""
        with self.release() as release:
            release.replace(**tables)
        return self

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise InputError(f"{self.root} holds no {name}")
        return self.entries[name]


class Release:
    """The writes of a single run. Each is submitted immediately and runs concurrently with the others."""

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self.id = f"{store.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        self.progress = dict(store.progress)
        self._store = store
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def replace(self, partition_by: Sequence[str] = (), /, **tables: DataFrame) -> None:
        """Write a new version of each table, replacing its contents."""
        for name, df in tables.items():
            self._start(name, self._write, name, df, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        start: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        searched_by: Sequence[str] = (),
    ) -> None:
        """Append rows to a table, seeding it with ``start`` if it does not exist yet.

        Parquet Bloom filters are enabled for the ``searched_by`` columns.
        """
        entry = self._store.entries.get(name)
        if entry is None and start is not None:
            df = start.unionByName(df)
        self._start(
            name,
            self._write,
            name,
            df,
            partition_by,
            searched_by,
            entry["folders"] if entry else (),
        )

    def document(self, name: str, content: Any) -> None:
        """Write a new version of a JSON document."""
        text = json.dumps(content, indent=1, default=str)
        self.artifact(
            name,
            lambda path: files.create_text(self._store.spark, path, text),
            suffix=".json",
        )

    def artifact(
        self, name: str, save_fn: Callable[[str], None], suffix: str = ""
    ) -> None:
        """Write a non-table artifact, such as a Spark ML model, by calling ``save_fn`` with a new path."""
        path = f"{name}/release={self.id}{suffix}"

        def write_artifact() -> dict:
            save_fn(f"{self._store.root}/{path}")
            return {"path": path}

        self._start(name, write_artifact)

    def read(self, name: str) -> DataFrame:
        """Wait for a table's write to finish and read it back, for validation or reporting before the commit."""
        return _open_table(self._store, name, self._writes[name].result())

    def finish(self) -> dict[str, dict]:
        """Wait for all writes and return their manifest entries, raising the first failure."""
        return {name: future.result() for name, future in self._writes.items()}

    def _start(self, name: str, write_fn: Callable[..., dict], *args) -> None:
        self._writes[name] = self._pool.submit(
            inheritable_thread_target(self._store.spark)(write_fn), *args
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        searched_by: Sequence[str] = (),
        existing_dirs: Sequence[str] = (),
    ) -> dict:
        release_dir = f"{name}/release={self.id}"
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{column}": True for column in searched_by
        }
        writer = df.write.option("parquet.bloom.filter.adaptive.enabled", True).options(
            **bloom_filter_options
        )
        writer.partitionBy(*partition_by).parquet(f"{self._store.root}/{release_dir}")
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return {
            "schema": schema,
            "columns": df.columns,
            "folders": [*existing_dirs, release_dir],
        }


def open_separate_output_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open an output store that must differ from ``data_dir``, for jobs that always start from the original inputs."""
    store = Store(spark, output_dir)
    if store.root == Store(spark, data_dir).root:
        raise InputError(
            "This job starts from the tables as given, so it needs its own output location"
        )
    return store


def _open_table(store: Store, name: str, entry: dict) -> DataFrame:
    reader = store.spark.read.schema(entry["schema"]).option(
        "basePath", f"{store.root}/{name}"
    )
    df = reader.parquet(
        *(f"{store.root}/{release_dir}" for release_dir in entry["folders"])
    )
    return df.selectExpr(*(f"`{column}`" for column in entry["columns"]))
