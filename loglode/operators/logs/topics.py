"""Apply and describe topic models stored as rows of ``topic_id``, ``term`` and raw ``weight``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.joins import lookup, match
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import snapshot
from loglode.operators.logs.terms import occurrences
from loglode.operators.logs.word_vectors import WordVectors
from loglode.session import TOPIC_COLUMNS


def filter_valid_weights(topics: DataFrame) -> DataFrame:
    """Return the rows with a finite, positive weight."""
    return topics.where((F.col("weight") > 0) & (F.col("weight") < float("inf")))


def dominant_topic(scores: Column) -> Column:
    """Return the zero-based index of the first maximum in ``scores``."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


class TopicScorer:
    """Assigns each document the topic with the highest sum of raw weights over its term occurrences.

    Models with few topics are pivoted to one vector per term. Larger models are joined and aggregated in long format.
    """

    def __init__(self, topics: DataFrame):
        self._topics = snapshot(filter_valid_weights(topics), first=F.min("topic_id"))
        limit = TOPIC_COLUMNS.of(topics)
        self._ids = sorted(
            row.topic_id
            for row in self._topics.df.select("topic_id").distinct().take(limit + 1)
        )
        self._by_term = None
        if 0 < len(self._ids) <= limit:
            weight_exprs = ", ".join(
                f"max(if(topic_id = {topic_id}L, weight, 0))" for topic_id in self._ids
            )
            pivoted = snapshot(
                self._topics.df.groupBy("term").agg(
                    F.expr(f"array({weight_exprs}) AS vector")
                )
            )
            self._by_term = WordVectors(pivoted, len(self._ids))

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with the best ``topic_id`` and its ``score``.

        Ties go to the smallest topic id. The result is empty if the model has no topics.
        """
        keys = documents.drop("terms").columns
        if self._by_term is None:
            return self._score_as_rows(documents, keys)
        topic_id = F.lit(self._ids).cast("array<long>")[dominant_topic(F.col("vector"))]
        scores = self._by_term.embed(documents)
        return scores.select(
            *keys, topic_id.alias("topic_id"), F.array_max("vector").alias("score")
        )

    def _score_as_rows(self, documents: DataFrame, keys: list[str]) -> DataFrame:
        weights = match(occurrences(documents), self._topics, "term").select(
            *keys, "topic_id", "weight"
        )
        first_topic = F.lit(self._topics.stats["first"]).cast("long")
        fallback = documents.where(first_topic.isNotNull()).select(
            *keys, first_topic, F.lit(0.0)
        )
        return (
            weights.union(fallback)
            .groupBy(*keys, "topic_id")
            .agg(F.sum("weight").alias("score"))
            .groupBy(*keys)
            .agg(
                F.expr("min_by(topic_id, (-score, topic_id)) AS topic_id"),
                F.max("score").alias("score"),
            )
        )


def describe_topics(topics: DataFrame) -> DataFrame:
    """Add each term's ``share`` of its topic's weight and its one-based ``rank``, by weight then code point order."""
    numbered = with_row_number(
        filter_valid_weights(topics), ["topic_id", F.desc("weight"), "term"], "number"
    )
    totals = numbered.groupBy("topic_id").agg(
        F.min("number").alias("first"), F.sum("weight").alias("total")
    )
    return lookup(numbered, totals, "topic_id").selectExpr(
        *topics.columns, "int(number - first + 1) AS rank", "weight / total AS share"
    )
