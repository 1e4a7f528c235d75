"""Score held-out log lines against clusters trained on an archive, without updating the model."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.operators.clustering.center_table import CenterTable
from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.clustering.kmeans import (
    MAX_ITERATIONS,
    SEED,
    KMeansModel,
    fit_kmeans,
)
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot, spread
from loglode.operators.logs.syslog import filter_long_lines
from loglode.operators.logs.tfidf import TfidfCorpus
from loglode.sources.files import require_absent
from loglode.sources.sinks import write_clustered_lines
from loglode.sources.text_files import LineSource, load_lines


@dataclass(frozen=True)
class HeldOutScores:
    """Test ``lines`` with their ``corpus``, ``coords``, ``cluster_id`` and ``sq_distance`` under a fitted ``model``."""

    lines: DataFrame
    model: KMeansModel | CenterTable

    def with_centers(self) -> DataFrame:
        """Return the lines joined with their cluster's ``center``."""
        return lookup(
            self.lines, self._clusters().select("cluster_id", "center"), "cluster_id"
        )

    def drift(self, training_name: str = "archive") -> DataFrame:
        """Return ``n_lines`` and ``cost`` for every cluster and ``corpus``, including the training corpus."""
        clusters = self._clusters()
        stats = self.lines.groupBy("corpus", "cluster_id").agg(
            F.expr("count(*) AS n_lines"), F.expr("sum(sq_distance) AS cost")
        )
        stats = stats.union(
            clusters.df.select(F.lit(training_name), "cluster_id", "n_points", "cost")
        )
        cluster_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(clusters.rows - 1))
        )
        totals = stats.groupBy("corpus").agg(F.sum("n_lines").alias("corpus_lines"))
        return (
            lookup(
                totals.withColumn("cluster_id", cluster_ids),
                clusters.select("cluster_id", "center"),
                "cluster_id",
            )
            .join(stats, ["corpus", "cluster_id"], "left")
            .select("corpus", "cluster_id", "center", "n_lines", "cost", "corpus_lines")
            .fillna(0)
        )

    def _clusters(self) -> Snapshot:
        return snapshot(self.model.clusters(self.lines.sparkSession))


def score_held_out(
    spark: SparkSession,
    training: LineSource,
    test: LineSource,
    k: int,
    output: str,
    iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> HeldOutScores:
    """Fit TF-IDF weights and k-means centers on ``training`` once, and write all ``test`` lines by nearest center.

    Each input is either a table of ``line_id`` and ``line``, or text files. Each test path is treated as one corpus;
    a test table may specify each line's corpus in an optional ``corpus`` column.
    """
    require_absent(spark, output)
    corpus = TfidfCorpus.fit(filter_long_lines(load_lines(spark, training, "line_id")))
    model = fit_kmeans(corpus.sites(), k, iterations, seed)
    scored = materialize(
        model.assign(
            corpus.weights.transform(filter_long_lines(_load_test_lines(spark, test)))
        )
    )
    write_clustered_lines(scored, output)
    return HeldOutScores(scored, model)


def _load_test_lines(spark: SparkSession, test: LineSource) -> DataFrame:
    if isinstance(test, DataFrame):
        test_df = (
            test
            if "corpus" in test.columns
            else test.withColumn("corpus", F.lit("test"))
        )
        return spread(test_df.select("line_id", "line", "corpus"), "line_id")
    paths = dict.fromkeys([test] if isinstance(test, str) else test)
    return reduce(
        DataFrame.union,
        (
            load_lines(spark, path, "line_id").withColumn("corpus", F.lit(path))
            for path in paths
        ),
    )


def predict_held_out(
    archive: DataFrame, lines: DataFrame, id_column: str, settings: DbscanSettings
) -> DataFrame:
    """Return each new line's ``n_neighbors`` in the archive and its predicted DBSCAN ``cluster_id``."""
    corpus = TfidfCorpus.fit(archive)
    model = dbscan(corpus.lines, settings, corpus.sites())
    predictions = model.predict(
        materialize(corpus.weights.transform(lines).drop("line")), id_column
    )
    return predictions.select(id_column, "n_neighbors", "cluster_id")
