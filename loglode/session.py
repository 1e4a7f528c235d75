"""Spark session helpers, the shared checkpoint directory and the size limits that select execution strategies."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit configurable per session. Limits select an execution plan and never truncate results."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum table size for a broadcast join.
BROADCAST_BYTES = ConfigLimit("spark.loglode.broadcastBytes", 48 << 20)

# Rows per join key that one task receives in a lookup join and in a many-to-many join, respectively.
KEY_SLICE_ROWS = ConfigLimit("spark.loglode.keySliceRows", 500_000)
PAIR_SLICE_ROWS = ConfigLimit("spark.loglode.pairSliceRows", 4096)

# Minimum mutual neighbors in a dense cell, and minimum total pairs for dense cells to be worth summarizing.
DENSE_CELL_SITES = ConfigLimit("spark.loglode.crowdSites", 32)
DENSE_CELL_PAIRS = ConfigLimit("spark.loglode.crowdPairs", 2_000_000)

# Sites per block (pack) of a dense cell. Blocks are compared one pair at a time.
PACK_SITES = ConfigLimit("spark.loglode.packSites", 2048)

# Per-task memory limits for merging connected components, searching a bounding-box tree and leader clustering.
EDGES_PER_TASK = ConfigLimit("spark.loglode.edgesPerTask", 1_000_000)
TREE_SITES_PER_TASK = ConfigLimit("spark.loglode.treeSitesPerTask", 32_768)
LEADER_SITES_PER_TASK = ConfigLimit("spark.loglode.leaderSitesPerTask", 16_000)

# Maximum number of stop words and topics to inline in an expression instead of joining them as rows.
INLINE_STOPWORDS = ConfigLimit("spark.loglode.inlineStopwords", 10_000)
TOPIC_COLUMNS = ConfigLimit("spark.loglode.topicColumns", 64)

# Maximum number of values in a model that is replicated to every task. Larger topic models stay in a DataFrame.
MODEL_VALUES = ConfigLimit("spark.loglode.modelValues", 20_000_000)

# Maximum total values in the centers for brute-force k-means assignment. Above it, tracking distance bounds pays off.
CENTER_VALUES = ConfigLimit("spark.loglode.centerValues", 1_000_000)

# Maximum number of lines in a plain-text series export. The output is several times the size of the logs.
PLAIN_SERIES_LINES = ConfigLimit("spark.loglode.plainSeriesLines", 1_000_000)


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings not specified here come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible from every node and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="loglode-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
