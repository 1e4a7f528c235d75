"""Classify a stream of probe readings (``probe_id``, ``seen_at``, ``coords``) with a fitted DBSCAN model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector
from loglode.operators.clustering.dbscan import DbscanModel
from loglode.operators.core.snapshots import materialize
from loglode.sources.versions import RunningSummary
from loglode.streaming.feeds import deduplicate_stream
from loglode.streaming.job import StreamJob, OutputWriters

_CLUSTER_TOTALS_SCHEMA = (
    "cluster_id long, n_probes long, first_seen_s long, last_seen_s long"
)


class ProbePredictions(StreamJob):
    """Append each probe's predicted cluster to ``verdicts`` and maintain per-cluster totals in ``tally``.

    Probes are deduplicated by ``probe_id``. Those without ``dims`` finite coordinates are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str, model: DbscanModel, dims: int):
        super().__init__(spark, path)
        self._model = model
        self._usable = is_finite_vector(F.col("coords"), dims)
        self._tally = RunningSummary(
            self._output("tally"), _CLUSTER_TOTALS_SCHEMA, _merge_cluster_totals
        )

    def verdicts(self) -> DataFrame:
        """Return each valid probe with its predicted ``cluster_id`` and its ``n_neighbors`` in the model."""
        return self._output("verdicts").read_all(
            "probe_id long, seen_at timestamp, cluster_id long, n_neighbors long"
        )

    def quarantine(self) -> DataFrame:
        """Return the probes rejected for invalid coordinates."""
        return self._output("quarantine").read_all(
            "probe_id long, seen_at timestamp, coords array<double>"
        )

    def tally(self) -> DataFrame:
        """Return the running ``n_probes`` count and the first and last seen times for each ``cluster_id``."""
        return self._tally.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "probe_id")

    def _writes(self, changes: DataFrame, batch_id: int) -> OutputWriters:
        predictions = materialize(
            self._model.predict(changes.where(self._usable)).drop("coords")
        )
        seen_at_seconds = F.unix_seconds("seen_at")
        increments = predictions.select(
            "cluster_id",
            F.lit(1).alias("n_probes"),
            *map(seen_at_seconds.alias, ["first_seen_s", "last_seen_s"])
        )
        return {
            "verdicts": predictions.write.parquet,
            "tally": self._tally.version_for(batch_id, increments).write.parquet,
            "quarantine": changes.where(~self._usable).write.parquet,
        }


def _merge_cluster_totals(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("cluster_id").agg(
        F.sum("n_probes").alias("n_probes"),
        F.min("first_seen_s").alias("first_seen_s"),
        F.max("last_seen_s").alias("last_seen_s"),
    )
