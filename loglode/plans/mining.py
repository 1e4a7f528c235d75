"""The log mining job: convert lines to vectors or topics, cluster them, label the clusters and export a time series.

Rows carry only their ``line_id`` until the export, when the text is re-read and stored once, in time order.
Word vectors and topic mixtures are far wider than the text, so they are stored per bag of words and joined last.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.text import extract_message
from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.clustering.kmeans import fit_kmeans
from loglode.operators.clustering.leader import SQUARED_THRESHOLD, leader_clusters
from loglode.operators.core.joins import fits_broadcast, lookup, weighted_lookup
from loglode.operators.core.ordering import ordered_join
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.logs.labels import label_lines, with_text
from loglode.operators.logs.lda import CountCorpus, LdaModel, LdaSettings
from loglode.operators.logs.principal_components import ReducedCorpus
from loglode.operators.logs.series import METRIC_NAME, with_event_ids, time_order
from loglode.operators.logs.skip_gram import Word2VecSettings
from loglode.operators.logs.syslog import LogCalendar, filter_long_lines, with_header
from loglode.operators.logs.terms import (
    VOCABULARY_SIZE,
    Bags,
    StopList,
    corpus_summary,
    with_terms,
)
from loglode.operators.logs.tfidf import BUCKETS, TfidfCorpus
from loglode.operators.logs.topic_weights import DistributedTopicWeights
from loglode.operators.logs.word_vectors import WordVectors
from loglode.operators.spatial.sites import Sites
from loglode.session import PLAIN_SERIES_LINES, run_concurrently
from loglode.sources.files import require_absent
from loglode.sources.sinks import (
    write_clustered_lines,
    write_series,
    write_summary,
    write_topic_report,
)
from loglode.sources.text_files import LineSource, load_lines, load_stop_list

# Maps each algorithm to its output subfolder within the job folder.
ALGORITHMS = {
    "lda_online": "clusters-lda",
    "lda_em": "clusters-lda",
    "word2vec": "clusters-word2Vec",
    "tfidf": "clusters-tfidf",
}
METHODS = ("kmeans", "dbscan", "leader")
TFIDF_SERIES_FOLDER = "series-tfidf"

WriteAction = Callable[[], None]


@dataclass(frozen=True)
class MiningSettings:
    """Configuration for the log mining job.

    Any ``algorithm`` can be combined with any clustering ``method``. By default, the LDA algorithms assign each line
    to its top topic and the others use k-means. ``k`` is the number of topics or centers. A ``vocabulary_size`` of
    None keeps all terms, and ``strip_header`` excludes months and host names from them. If ``components`` is set,
    TF-IDF vectors are first reduced to that many principal components. ``keep_vectors`` includes the clustered
    ``vector`` in the result.

    TF-IDF writes only the clustered lines unless ``tfidf_series`` enables labels and a time series as well; the other
    algorithms export those unless ``series`` is False. A time series requires a ``calendar``, because syslog headers
    have no year or time zone.
    """

    algorithm: str = "lda_online"
    method: str | None = None
    calendar: LogCalendar | None = None
    k: int = 100
    iterations: int = 20
    seed: int = 42
    vocabulary_size: int | None = VOCABULARY_SIZE
    strip_header: bool = False
    line_prior: float | None = None
    term_prior: float | None = None
    checkpoint_dir: str | None = None
    checkpoint_interval: int = 10
    hash_buckets: int = BUCKETS
    components: int | None = None
    density: DbscanSettings = DbscanSettings()
    leader_threshold: float = SQUARED_THRESHOLD
    metric_name: str = METRIC_NAME
    series: bool = True
    tfidf_series: bool = False
    keep_vectors: bool = False

    def __post_init__(self):
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"Unknown algorithm {self.algorithm!r}; choose from {', '.join(ALGORITHMS)}."
            )
        if self.method is not None and self.method not in METHODS:
            raise ValueError(
                f"Unknown cluster method {self.method!r}; choose from {', '.join(METHODS)}."
            )
        if min(self.k, self.iterations, self.hash_buckets) < 1:
            raise ValueError(
                "k, the iterations and the hash buckets must be at least 1."
            )
        if self.exports_series and self.calendar is None:
            raise ValueError(
                "A time series needs the year of the logs; give a calendar."
            )

    @property
    def exports_series(self) -> bool:
        """Whether the job labels its clusters and writes a time series."""
        return self.tfidf_series if self.algorithm == "tfidf" else self.series


class MiningResult(NamedTuple):
    """The clustered ``lines`` and, for LDA, the fitted ``topics`` model.

    Each line has a ``cluster_id``. If a time series is exported, it also has a ``label``, ``epoch_s``, ``host`` and
    ``unique_id``.
    """

    lines: DataFrame
    topics: LdaModel | None


class Clustering(NamedTuple):
    """Clustered ``lines``, an optional ``topics`` model, and its ``reports``: writers by name, each taking a path.

    If per-bag ``vectors`` are kept, each line references its vector by ``vector_id``.
    """

    lines: DataFrame
    topics: LdaModel | None
    reports: dict[str, Callable[[str], None]]
    vectors: Snapshot | None = None

    @classmethod
    def of_bags(cls, bags: Bags, bag_clusters: DataFrame) -> "Clustering":
        """Join the results for each ``bag_id`` back to its lines, storing any ``vector`` column separately."""
        vectors = None
        if "vector" in bag_clusters.columns:
            stored = snapshot(bag_clusters)
            vectors = stored.select(
                F.col("bag_id").alias("vector_id"), "weight", "vector"
            )
            bag_clusters = stored.df.withColumn(
                "vector", F.col("bag_id")
            ).withColumnRenamed("vector", "vector_id")
        return cls(
            materialize(bags.to_lines(bag_clusters.drop("weight"))), None, {}, vectors
        )

    def with_vectors(self, lines: DataFrame) -> DataFrame:
        """Replace each line's ``vector_id`` with the corresponding ``vector``, if vectors were kept."""
        if self.vectors is None:
            return lines
        columns = ["vector" if name == "vector_id" else name for name in lines.columns]
        return weighted_lookup(lines, self.vectors, "vector_id").select(*columns)


def mine_logs(
    spark: SparkSession,
    inputs: LineSource,
    output_root: str,
    job_name: str,
    settings: MiningSettings,
    stopwords: LineSource | None = None,
) -> MiningResult:
    """Mine a table of ``line_id`` and ``line``, or text files, into a new folder under ``output_root/job_name``."""
    job_folder = f"{output_root.rstrip('/')}/{job_name}"
    folder = f"{job_folder}/{ALGORITHMS[settings.algorithm]}"
    series_folder = (
        f"{job_folder}/{TFIDF_SERIES_FOLDER}"
        if settings.algorithm == "tfidf"
        else folder
    )
    require_absent(spark, folder, series_folder)
    lines = filter_long_lines(load_lines(spark, inputs, "line_id"))
    stop_list = load_stop_list(spark, stopwords if settings.exports_series else None)

    if settings.algorithm == "tfidf" and not settings.exports_series:
        mined = materialize(cluster_by_tfidf(lines, settings, keep_text=True))
        write_clustered_lines(mined, folder)
        return MiningResult(mined, None)

    clustering = cluster_lines(lines, stop_list, settings)
    clustered = clustering.lines
    writes = [
        partial(write, f"{folder}/{name}") for name, write in clustering.reports.items()
    ]
    if settings.exports_series:
        # DBSCAN and leader cluster ids are meaningful as is, and TF-IDF ids must match its clustered lines output.
        renumber = settings.method in (None, "kmeans") and settings.algorithm != "tfidf"
        mined = build_events(
            label_lines(clustered, stop_list, settings.seed, renumber, lines),
            lines,
            settings.calendar,
        )
        writes += build_series_writes(mined, series_folder, settings.metric_name)
    else:
        mined = materialize(with_text(clustered, lines))
    if settings.algorithm == "tfidf":
        writes.append(partial(write_clustered_lines, mined, folder))
    elif not settings.exports_series:
        writes.append(partial(write_clustered_lines, mined, f"{folder}/origin"))
    run_concurrently(spark, *writes)
    return MiningResult(clustering.with_vectors(mined), clustering.topics)


def cluster_lines(
    lines: DataFrame, stop_list: StopList, settings: MiningSettings
) -> Clustering:
    """Replace each ``line`` with its ``cluster_id``, without writing any output."""
    if settings.algorithm == "tfidf":
        clustered = cluster_by_tfidf(lines, settings)
        return Clustering(
            materialize(clustered) if settings.exports_series else clustered, None, {}
        )
    documents = _build_documents(lines, stop_list, settings)
    if settings.algorithm == "word2vec":
        return _cluster_by_word_vectors(documents, settings)
    return _cluster_by_topics(_train_lda_model(documents, settings), settings)


def cluster_by_tfidf(
    lines: DataFrame, settings: MiningSettings, keep_text: bool = False
) -> DataFrame:
    """Add the ``cluster_id`` of each line's hashed TF-IDF vector, dropping ``line`` unless ``keep_text`` is set.

    A line's cluster is determined by its own vector, so rehashing the text avoids a join on the line id.
    """
    if settings.components:
        corpus = ReducedCorpus.fit(lines, settings.hash_buckets, settings.components)
    else:
        corpus = TfidfCorpus.fit(lines, settings.hash_buckets)
    points = (
        corpus.weights.transform(lines) if keep_text else corpus.lines.drop("counts")
    )
    return _cluster_points(points, corpus.sites(), settings)


def build_events(
    labelled: DataFrame, lines: DataFrame, calendar: LogCalendar
) -> DataFrame:
    """Add ``line``, ``epoch_s``, ``host`` and ``unique_id`` to the labelled rows, shuffling the text only once.

    If too large to broadcast, the rows are joined with their timestamps first, then with the text in the buckets of
    the sort by time.
    """
    labels = snapshot(labelled)
    parsed = with_header(lines.select("line_id", "line"), calendar)
    if fits_broadcast(labels):
        return with_event_ids(lookup(parsed, labels, "line_id"))
    timestamped = materialize(
        labels.df.join(parsed.select("line_id", "epoch_s").hint("merge"), "line_id")
    )
    return with_event_ids(
        ordered_join(parsed, timestamped, ["epoch_s", "line_id"], time_order())
    )


def build_series_writes(
    events: DataFrame, folder: str, metric_name: str = METRIC_NAME
) -> list[WriteAction]:
    """Return write actions that export the events by cluster and as time series, plus the lines with no timestamp.

    The text output contains every line twice and its label three times, so it is gzipped for large series.
    """
    compression = "gzip" if events.count() > PLAIN_SERIES_LINES.of(events) else None
    bad_headers = events.where("epoch_s IS NULL").select("line_id", "label", "line")
    return [
        partial(
            write_clustered_lines,
            events,
            f"{folder}/origin",
            key="label",
            compression=compression,
        ),
        partial(
            write_series, events, f"{folder}/TS", metric_name, compression=compression
        ),
        partial(
            write_series,
            events,
            f"{folder}/TSPlusLog",
            metric_name,
            with_log=True,
            compression=compression,
        ),
        partial(bad_headers.write.json, f"{folder}/badHeaders"),
    ]


def _build_documents(
    lines: DataFrame, stop_list: StopList, settings: MiningSettings
) -> DataFrame:
    text = extract_message(F.col("line")) if settings.strip_header else F.col("line")
    return with_terms(lines, stop_list, text).drop("line")


def _cluster_points(
    points: DataFrame, sites: Sites, settings: MiningSettings
) -> DataFrame:
    """Replace each point's ``coords`` with its ``cluster_id``, plus its ``leader_id`` for leader clustering."""
    if settings.method == "dbscan":
        clustered = dbscan(points, settings.density, sites).points.drop(
            "is_core", "role"
        )
    elif settings.method == "leader":
        clustered = leader_clusters(points, settings.leader_threshold, sites)
    else:
        clustered = (
            fit_kmeans(sites, settings.k, settings.iterations, settings.seed)
            .assign(points)
            .drop("sq_distance")
        )
    return (
        clustered.withColumnRenamed("coords", "vector")
        if settings.keep_vectors
        else clustered.drop("coords")
    )


def _cluster_by_word_vectors(
    documents: DataFrame, settings: MiningSettings
) -> Clustering:
    bags = Bags.of(documents)
    vectors = WordVectors.fit(bags, Word2VecSettings(seed=settings.seed))
    points = materialize(
        vectors.embed(bags.table.spread("bag_id")).withColumnRenamed("vector", "coords")
    )
    return Clustering.of_bags(
        bags, _cluster_points(points, Sites.of(points, "bag_id"), settings)
    )


def _train_lda_model(documents: DataFrame, settings: MiningSettings) -> LdaModel:
    lda_settings = LdaSettings(
        **{field.name: getattr(settings, field.name) for field in fields(LdaSettings)}
    )
    fit = LdaModel.fit_em if settings.algorithm == "lda_em" else LdaModel.fit_online
    return fit(CountCorpus.of(documents, settings.vocabulary_size), lda_settings)


def _cluster_by_topics(model: LdaModel, settings: MiningSettings) -> Clustering:
    corpus = model.corpus
    summary = corpus_summary(corpus.bags.n_lines, corpus.vocabulary)
    reports = {"corpusSummary": partial(write_summary, summary)}
    if settings.algorithm == "lda_em":
        topics = materialize(
            model.mixes() if settings.method else model.mixes().drop("mix")
        )
        reports["logLikelihood"] = lambda path: write_summary(
            model.fit_report(topics), path
        )
    else:
        topics = (
            materialize(model.mixes())
            if settings.method
            else model.best_scoring_topics()
        )
    compression = "gzip" if isinstance(model.topics, DistributedTopicWeights) else None
    reports["describeTopics"] = lambda path: write_topic_report(
        model.topic_terms(), path, compression
    )

    if settings.method:
        points = topics.selectExpr("bag_id", "weight", "mix AS coords")
        bag_clusters = _cluster_points(points, Sites.of(points, "bag_id"), settings)
    else:
        bag_clusters = topics.selectExpr("bag_id", "bigint(topic) AS cluster_id")
    return Clustering.of_bags(corpus.bags, bag_clusters)._replace(
        topics=model, reports=reports
    )
