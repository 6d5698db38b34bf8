"""Micro-batch processing into an output store, with exactly-once semantics across restarts.

Rows must be processed however late they arrive, so no watermark can be used to evict state. The history needed to
handle late rows is kept in tables instead, with Bloom filters on the key, and is read only when a late row arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.frames import join_lookup, narrowed, create_small_table
from dunlin.sources.store import Release, Store
from dunlin.sources.workspace import passing_dir, pin

# Maximum number of keys to push down to the scan, where Parquet checks them against its statistics and Bloom filters.
MAX_PUSHDOWN_KEYS = 1000

BatchHandler = Callable[[DataFrame, Release], None]


def process_available(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    mode: str = "append",
) -> Store:
    """Process all data that has arrived since the last run, committing each micro-batch as one release.

    Spark may replay a batch after a failure. The batch ID is committed atomically with the batch's output, so a batch
    that was already committed is detected and skipped.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch even if it will be skipped, because stateful operators only commit when it is consumed.
        # Reading it back outside the stream's session gives it a known size and enables adaptive query execution.
        with passing_dir(spark) as staging_dir:
            batch_df.write.parquet(staging_dir)
            if batch_id > store.progress.get(name, -1):
                with store.release() as release:
                    handler(
                        spark.read.schema(batch_df.schema).parquet(staging_dir), release
                    )
                    release.progress[name] = batch_id

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.root}/_progress/{name}"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    if name not in store.progress:
        with store.release() as release:
            handler(create_small_table(spark, [], stream.schema), release)
    return store


def process_available_requests(
    stream: DataFrame, store: Store, name: str, handler: BatchHandler
) -> Store:
    """Like ``process_available``, but deduplicate requests across batches and checkpoint them for ``handler``.

    Each request is handled once, however often or late it is delivered. IDs above the high-water mark are always new,
    so only the others are looked up in the table of seen IDs.
    """
    seen_ids_table = f"{name}_ids"

    def process_new_requests(batch_df: DataFrame, release: Release) -> None:
        new_requests = batch_df.dropDuplicates(["solicitud_id"])
        if seen_ids_table in store:
            duplicate_ids = lookup_stored_rows(
                store,
                seen_ids_table,
                get_late_requests(batch_df, store, name),
                "solicitud_id",
            )
            new_requests = new_requests.join(duplicate_ids, "solicitud_id", "left_anti")
        new_requests = pin(new_requests)
        release.append(
            seen_ids_table,
            new_requests.select("solicitud_id"),
            searched_by=["solicitud_id"],
        )
        if (max_id := new_requests.agg(F.max("solicitud_id")).first()[0]) is not None:
            release.progress[seen_ids_table] = max(
                max_id, store.progress.get(seen_ids_table, max_id)
            )
        handler(new_requests, release)

    return process_available(stream, store, name, process_new_requests)


def get_late_requests(batch_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Return the requests whose ID is at or below the committed high-water mark of stream ``name``."""
    high_water_mark = store.progress.get(f"{name}_ids")
    return (
        batch_df.limit(0)
        if high_water_mark is None
        else batch_df.filter(F.col("solicitud_id") <= high_water_mark)
    )


def lookup_stored_rows(
    store: Store, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``table`` matching the keys in ``batch_df``, or no rows if the table does not exist yet."""
    if table not in store:
        return batch_df.limit(0)
    keys_df = batch_df.select(key).dropna().distinct()
    if len(key_rows := keys_df.head(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
        return store.read(table).filter(F.col(key).isin([row[key] for row in key_rows]))
    return join_lookup(
        narrowed(store.read(table), keys_df), keys_df, key, how="left_semi"
    )
