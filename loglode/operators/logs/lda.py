"""Latent Dirichlet allocation (LDA) on bags of words, using expectation maximization or online variational Bayes.

``pyspark.ml``'s LDA does not support row weights, so it would process every duplicate log line, and it doesn't return
the training topic mixtures. Here each iteration is one pass over the distinct bags: tasks infer each bag's topic
mixture under the current topics and aggregate the expected term-topic counts. There is no per-bag state, so a failed
task or a restarted job only needs the topic weights to recover.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.logs.terms import (
    VOCABULARY_SIZE,
    Bags,
    build_vocabulary,
    to_count_vectors,
)
from loglode.operators.logs.topic_inference import (
    TermCounts,
    Topics,
    sample_line_counts,
)
from loglode.operators.logs.topic_weights import (
    BroadcastTopicWeights,
    InferenceSettings,
    DistributedTopicWeights,
    TopicWeights,
    WeightUpdate,
)
from loglode.operators.logs.topics import dominant_topic
from loglode.session import MODEL_VALUES
from loglode.sources.versions import VersionedFolder

_BATCH_SHARE = 0.05
_LEARNING_OFFSET = 1
_LEARNING_DECAY = 0.51


@dataclass(frozen=True)
class LdaSettings:
    """LDA hyperparameters and checkpoint settings.

    ``line_prior`` and ``term_prior`` default to ``1 + 50 / k`` and 1.1 for expectation maximization (EM), and both
    default to ``1 / k`` for online learning.

    If ``checkpoint_dir`` is set, the topics are checkpointed every ``checkpoint_interval`` iterations, and a later
    fit with the same corpus and settings resumes from the latest checkpoint.
    """

    k: int = 100
    iterations: int = 20
    line_prior: float | None = None
    term_prior: float | None = None
    seed: int = 42
    checkpoint_dir: str | None = None
    checkpoint_interval: int = 10


@dataclass(frozen=True)
class CountCorpus:
    """Bags of words with their vocabulary and count ``vectors`` (``bag_id``, ``weight``, ``term_ids``, ``counts``)."""

    bags: Bags
    vocabulary: Snapshot
    vectors: Snapshot

    @classmethod
    def of(
        cls, documents: DataFrame, vocabulary_size: int | None = VOCABULARY_SIZE
    ) -> "CountCorpus":
        """Build the vocabulary and per-bag count vectors from documents that have a ``line_id``."""
        bags = Bags.of(documents)
        vocabulary = build_vocabulary(bags.table.df, vocabulary_size)
        checksum = F.bit_xor(F.xxhash64("bag_id", "weight", "term_ids", "counts"))
        vectors = to_count_vectors(bags.table.spread("bag_id"), vocabulary)
        return cls(bags, vocabulary, snapshot(vectors, checksum=checksum))


@dataclass(frozen=True)
class LdaModel:
    """A fitted LDA model: the learned ``topics`` and their training ``corpus``."""

    corpus: CountCorpus
    topics: TopicWeights

    @classmethod
    def fit_em(
        cls, corpus: CountCorpus, settings: LdaSettings = LdaSettings()
    ) -> "LdaModel":
        """Fit a MAP estimate with EM, re-estimating the topics from the full corpus in every iteration."""
        line_prior = settings.line_prior or 1 + 50 / settings.k
        term_prior = settings.term_prior or 1.1
        if min(line_prior, term_prior) <= 1:
            raise ValueError("Expectation maximization needs priors above 1.")
        full_update = WeightUpdate(
            corpus.vectors.df,
            Topics.expected_counts,
            rate=1.0,
            smoothing=term_prior - 1,
        )
        return cls(
            corpus,
            _train(
                corpus,
                settings,
                InferenceSettings(line_prior, variational=False),
                lambda _: full_update,
            ),
        )

    @classmethod
    def fit_online(
        cls, corpus: CountCorpus, settings: LdaSettings = LdaSettings()
    ) -> "LdaModel":
        """Fit with online variational Bayes on random mini-batches of lines (Hoffman, Blei and Bach, 2010)."""
        line_prior = settings.line_prior or 1 / settings.k
        term_prior = settings.term_prior or 1 / settings.k
        if min(line_prior, term_prior) <= 0:
            raise ValueError("Online learning needs positive priors.")
        fraction = min(1.0, _BATCH_SHARE + 1 / max(1, corpus.bags.n_lines))

        def compute_minibatch_counts(
            topics: Topics, bags: pa.RecordBatch
        ) -> TermCounts:
            n_sampled = sample_line_counts(
                bags["weight"].to_numpy(), fraction, bags["luck"].to_numpy()
            )
            return topics.expected_counts(
                bags.drop_columns("weight")
                .append_column("weight", n_sampled / fraction)
                .filter(n_sampled > 0)
            )

        def build_update(iteration: int) -> WeightUpdate:
            uniform = F.expr(
                f"shiftrightunsigned(xxhash64(bag_id, {settings.seed}, {iteration}), 11) / {1 << 53}"
            )
            learning_rate = (iteration + _LEARNING_OFFSET) ** -_LEARNING_DECAY
            sampled_bags = corpus.vectors.df.withColumn("luck", uniform).where(
                uniform >= F.pow(1 - fraction, "weight")
            )
            return WeightUpdate(
                sampled_bags, compute_minibatch_counts, learning_rate, term_prior
            )

        return cls(
            corpus,
            _train(
                corpus,
                settings,
                InferenceSettings(line_prior, variational=True),
                build_update,
            ),
        )

    def mixes(self) -> DataFrame:
        """Infer the topic mixture of each bag.

        Returns ``bag_id``, ``weight``, ``n_tokens``, the topic ``mix``, ``log_likelihood`` and the dominant ``topic``.
        """
        schema = "bag_id long, weight long, n_tokens int, mix array<double>, log_likelihood double"
        mixtures = self.topics.per_bag(self.corpus.vectors.df, Topics.mixes, schema)
        return mixtures.withColumn("topic", dominant_topic(F.col("mix")))

    def best_scoring_topics(self) -> DataFrame:
        """Return the ``topic`` with the highest sum of count times raw weight per ``bag_id``, the first if tied."""
        return self.topics.per_bag(
            self.corpus.vectors.df, Topics.best_scoring, "bag_id long, topic int"
        )

    def term_weights(self) -> DataFrame:
        """Return each ``term`` with its ``term_id``, count ``n`` and raw ``weights`` in topic order."""
        joined = self.topics.table().join(self.corpus.vocabulary.df, "term_id")
        return joined.select(
            "term", "term_id", "n", F.col("weights").cast("array<double>")
        )

    def topic_terms(self) -> DataFrame:
        """Return sorted rows of ``topic_id`` and ``term`` with count ``n``, raw ``weight``, ``share`` and ``rank``."""
        return self.topics.ranked_terms(self.corpus.vocabulary)

    def fit_report(self, mixtures: DataFrame) -> DataFrame:
        """Return one row with the per-line ``log_likelihood`` under ``mixtures`` and a unigram ``baseline``."""
        n_lines = self.corpus.bags.n_lines
        n_tokens = self.corpus.vocabulary.stats["n_tokens"]
        model_scores = mixtures.selectExpr("weight * log_likelihood AS log_likelihood")
        baseline_scores = self.corpus.vocabulary.df.selectExpr(
            f"n * ln(n / {n_tokens}) AS baseline"
        )
        per_line_scale = F.lit(1 / n_lines if n_tokens else None)
        return model_scores.unionByName(baseline_scores, allowMissingColumns=True).agg(
            F.lit(n_lines).cast("long").alias("n_lines"),
            F.lit(n_tokens).cast("long").alias("n_tokens"),
            *(
                (F.sum(name) * per_line_scale).alias(name)
                for name in ("baseline", "log_likelihood")
            ),
        )


def _train(
    corpus: CountCorpus,
    settings: LdaSettings,
    inference: InferenceSettings,
    update_fn: Callable[[int], WeightUpdate],
) -> TopicWeights:
    """Apply the update from ``update_fn`` in each iteration, starting from the latest checkpoint or random topics."""
    if min(settings.k, settings.iterations, settings.checkpoint_interval) < 1:
        raise ValueError(
            f"k, the iterations and the checkpoint interval must be at least 1: {settings}."
        )
    spark = corpus.vectors.df.sparkSession
    n_terms = corpus.vocabulary.rows
    weights_cls = (
        BroadcastTopicWeights
        if n_terms * settings.k <= MODEL_VALUES.of(corpus.vectors.df)
        else DistributedTopicWeights
    )
    method = "online" if inference.variational else "em"
    checkpoints = (
        _get_checkpoint_folder(corpus, settings, method)
        if settings.checkpoint_dir
        else None
    )
    n_completed = (
        checkpoints.latest(before=settings.iterations + 1) if checkpoints else None
    ) or 0
    topics = (
        weights_cls.of(checkpoints.read(n_completed), inference)
        if n_completed
        else weights_cls.random(spark, n_terms, settings.k, settings.seed, inference)
    )
    for iteration in range(n_completed + 1, settings.iterations + 1) if n_terms else ():
        topics = topics.updated(update_fn(iteration))
        if checkpoints and iteration % settings.checkpoint_interval == 0:
            checkpoints.publish(iteration, topics.table().write.parquet)
    return topics


def _get_checkpoint_folder(
    corpus: CountCorpus, settings: LdaSettings, method: str
) -> VersionedFolder:
    """Return a checkpoint folder keyed by everything the topics depend on, so unrelated fits never resume from it."""
    checkpoint_key = (
        corpus.vectors.stats["checksum"],
        settings.k,
        settings.line_prior,
        settings.term_prior,
        settings.seed,
    )
    name = (
        f"lda-{method}-{hashlib.sha256(repr(checkpoint_key).encode()).hexdigest()[:16]}"
    )
    return VersionedFolder(
        corpus.vectors.df.sparkSession, f"{settings.checkpoint_dir}/{name}"
    )
