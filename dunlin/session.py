"""Spark session configuration tuned for these jobs. The jobs also run in any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings applied when this library creates the session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Late records must always be counted, so aggregation state is never evicted. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A single job generates more classes than the default codegen cache holds, and recompiled classes lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Window functions and scoring cost far more per byte than a plain join, so keep small shuffles spread across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The plan description is regenerated after every stage, which is slow in the default explain mode.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site dominates the time taken to build each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime settings that affect performance only, never results.
RUNTIME_DEFAULTS = {
    # One client may account for a third of the ledger, so splitting its skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so large scoring expressions would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override ``STARTUP_SETTINGS``."""
    builder = SparkSession.builder.appName("dunlin").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults that are not already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
