"""Shared scratch storage for checkpoints and other intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from dunlin.errors import InputError

Pin = Callable[[DataFrame], DataFrame]

_SETUP_LOCK = threading.Lock()


def work_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise InputError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{work_dir(spark)}/output-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary scratch directory path and delete the directory on exit."""
    path = new_scratch_dir(spark)
    try:
        yield path
    finally:
        _delete_dir(spark, path)


def pin(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint so that it can be reused without recomputation."""
    work_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. In a loop the
    # number of digits doubles on every iteration, until planning takes longer than execution. An estimate printed in
    # scientific notation exceeds any real table size, so drop it.
    plan = checkpointed_df._jdf.queryExecution().logical()
    if "E+" not in plan.stats().simpleString():
        return checkpointed_df
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` like ``pin``, then delete its shuffle files without waiting for garbage collection.

    Do not use on a DataFrame taken directly from a streaming micro-batch, as other readers share its shuffle files.
    """
    checkpointed_df = pin(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def passing_pins() -> Iterator[Pin]:
    """Yield a version of ``settle`` whose checkpoints are deleted on exit, for DataFrames used only in the block."""
    with ExitStack() as cleanup_stack:

        def create_temp_checkpoint(rows: DataFrame) -> DataFrame:
            checkpointed_df = settle(rows)
            checkpoint_path = (
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            cleanup_stack.callback(_delete_dir, rows.sparkSession, checkpoint_path)
            return checkpointed_df

        yield create_temp_checkpoint


def _delete_dir(spark: SparkSession, made: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(made)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="dunlin-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
