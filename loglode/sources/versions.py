"""Versioned directories in which each version is published atomically."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglode.sources.files import list_child_names, exists, rename

_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class VersionedFolder:
    """A single-writer directory of versions: ``path/version=0``, ``path/version=1`` and so on.

    Each version is written to a hidden staging directory and then renamed, as Spark does with its streaming
    checkpoints. Nothing is overwritten or deleted, so an interrupted job leaves all earlier versions readable.
    """

    spark: SparkSession
    path: str

    def location(self, version: int) -> str:
        """Return the directory path for a version, whether or not it exists."""
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def versions(self, before: int | None = None) -> list[int]:
        """List the published versions in ascending order, optionally only those below ``before``."""
        names = list_child_names(self.spark, self.path)
        versions = sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )
        return [version for version in versions if before is None or version < before]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest published version, optionally below ``before``, or None if there is none."""
        return max(self.versions(before), default=None)

    def require_latest(self) -> int:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(
                f"Nothing is stored in {self.path} yet; create it first."
            )
        return version

    def publish(self, version: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a staging directory and commit it as ``version``. No-op if already published."""
        if not exists(self.spark, self.location(version)):
            staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
            write_fn(staging_dir)
            rename(self.spark, staging_dir, self.location(version))

    def read(self, version: int, subdir: str = "") -> DataFrame:
        """Read the Parquet table in a version's directory, or in its subdirectory ``subdir``."""
        return self.spark.read.parquet(f"{self.location(version)}/{subdir}")

    def read_all(self, schema: str, file_format: str = "parquet") -> DataFrame:
        """Read all versions, including the ``version`` partition column."""
        full_schema = StructType.fromDDL(f"{schema}, version long")
        if not self.versions():
            return self.spark.createDataFrame([], full_schema)
        return self.spark.read.schema(full_schema).format(file_format).load(self.path)


@dataclass(frozen=True)
class RunningSummary:
    """An incremental aggregate over batches 0, 1, 2 and so on, stored in an append-only directory.

    ``merge`` combines the rows of any partial aggregates into one aggregate. As in a Fenwick tree, every second
    version also covers the previous batch, every fourth the previous three, and so on. After ``n`` batches, a read
    scans at most ``log2(n + 1)`` versions, and each row has been rewritten at most that many times.
    """

    folder: VersionedFolder
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the aggregate of all stored batches, or only those below ``before``."""
        latest_version = self.folder.latest(before)
        return self.merge(
            self._parts(0, 0 if latest_version is None else latest_version + 1)
        )

    def version_for(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return the aggregate to publish for a batch: its rows merged with the earlier batches its version covers."""
        return self.merge(
            self._parts(batch_id & (batch_id + 1), batch_id).unionByName(batch_df)
        )

    def _parts(self, start: int, stop: int) -> DataFrame:
        paths = []
        while stop > start:
            paths.append(self.folder.location(stop - 1))
            stop &= stop - 1
        return self.folder.spark.read.schema(self.schema).parquet(*paths)
