"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path already exists. This package never overwrites output."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists; choose another output.")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count (excluding ``_SUCCESS``) and total size in bytes of a Spark output directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount() - exists(spark, f"{path}/_SUCCESS"),
        summary.getLength(),
    )


def find_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return paths at or under a glob pattern that Spark skips because their names start with ``_`` or ``.``.

    Spark's own ``_SUCCESS`` markers and checksum files are excluded.
    """

    def glob_status(glob: str):
        fs, hadoop_path = resolve_hadoop_path(spark, glob)
        return fs.globStatus(hadoop_path) or []

    paths = [status.getPath() for status in glob_status(pattern)]
    while len(glob_status(f"{pattern}/*")):
        paths += (status.getPath() for status in glob_status(f"{pattern}/[_.]*"))
        pattern += "/*"
    return [
        path.toString()
        for path in paths
        if re.fullmatch(r"(?!_SUCCESS$|.*\.crc$)(\..*|_[^=]*)", path.getName())
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, atomically if the file system supports it. The target must not exist."""
    require_absent(spark, target)
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]) or exists(
        spark, f"{target}/{source_path.getName()}"
    ):
        raise OSError(
            f"Could not rename {source} to {target}; another job may be writing there."
        )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
