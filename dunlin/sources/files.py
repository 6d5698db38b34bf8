"""Helpers for small files and directory listings on any Hadoop file system that Spark can access."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the lexicographically last path in ``directory`` that matches the glob ``pattern``, or None."""
    fs, hadoop_path = _resolve_path(spark, f"{directory}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return (
        f"{directory}/{matches[len(matches) - 1].getPath().getName()}"
        if matches
        else None
    )


def names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names in ``directory`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{directory}/{pattern}")
    return [match.getPath().getName() for match in fs.globStatus(hadoop_path) or []]


def signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory at ``path`` is rewritten or appended to."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()}:{status.getModificationTime()}:{summary.getFileCount()}:{summary.getLength()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file, failing if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename_no_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if ``target`` exists or the rename fails."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was written by another run")
