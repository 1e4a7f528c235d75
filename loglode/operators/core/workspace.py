"""Compressed intermediate tables, for jobs whose intermediate results are too large to checkpoint."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loglode.session import scratch_path, session_conf
from loglode.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A temporary subdirectory of the shared directory that is deleted when the ``with`` block exits.

    Its tables survive executor loss. Any result needed after the block must be materialized before the block exits.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, name)
        self._paths: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._delete(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the workspace so that it is computed once, and clean up its shuffle files."""
        return write_table(df, self.new_path())

    def replace(self, df: DataFrame) -> DataFrame:
        """Store a DataFrame, then delete all earlier tables in the workspace."""
        stored_df = self.store(df)
        for path in self._paths[:-1]:
            self._delete(path)
        return stored_df

    def new_path(self) -> str:
        """Allocate an unused path inside the workspace."""
        self._paths.append(f"{self._folder}/{len(self._paths)}")
        return self._paths[-1]

    def _delete(self, path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back to truncate its lineage."""
    with session_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
