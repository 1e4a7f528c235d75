"""Queries that train, apply and describe topic models."""

from pyspark.sql import DataFrame, SparkSession

from loglode.operators.core.snapshots import materialize
from loglode.operators.logs import topics
from loglode.operators.logs.lda import CountCorpus, LdaModel
from loglode.queries.sql_parts import DOCUMENTS_CTE, best_topics, build_query
from loglode.session import run_concurrently, scratch_path
from loglode.sources.sinks import write_topic_report
from loglode.sources.tables import Tables


def topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mined line the stored topic with the highest sum of raw weights over the line's terms."""
    tables = Tables(spark, data_dir)
    return topics.TopicScorer(tables.read("imported_topics")).score(tables.documents())


TOPIC_SCORES_SQL = build_query(
    DOCUMENTS_CTE, best_topics("line_terms", "line_id"), "SELECT * FROM best_topics"
)


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terms of each stored topic with their rank and normalized weight, and write a text report."""
    topic_terms_df = topics.describe_topics(
        Tables(spark, data_dir).read("imported_topics")
    )
    write_topic_report(
        topic_terms_df.orderBy("topic_id", "rank"), scratch_path(spark, "topic-report")
    )
    return topic_terms_df.select("topic_id", "term", "rank", "share")


DESCRIBE_TOPICS_SQL = """
SELECT topic_id, term, row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term)::INT AS rank,
    weight / sum(weight) OVER (PARTITION BY topic_id) AS share
FROM imported_topics WHERE weight > 0 AND isfinite(weight)"""


def lda_online_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 topics with online LDA and return every vocabulary term's normalized weight and rank per topic."""
    model = LdaModel.fit_online(CountCorpus.of(Tables(spark, data_dir).documents()))
    return model.topic_terms().selectExpr(
        "topic_id AS topic", "term", "n", "share", "rank"
    )


def lda_em_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 LDA topics with EM and return each mined line's topic distribution and dominant topic."""
    corpus = CountCorpus.of(Tables(spark, data_dir).documents())
    distributions_df = (
        LdaModel.fit_em(corpus).mixes().select("bag_id", "n_tokens", "mix", "topic")
    )
    return corpus.bags.to_lines(distributions_df)


def lda_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-line training log-likelihood of a 100-topic LDA model with a unigram baseline.

    The topics and per-line topic distributions are written out so that the metric can be audited.
    """
    corpus = CountCorpus.of(Tables(spark, data_dir).documents())
    model = LdaModel.fit_em(corpus)
    distributions_df = materialize(model.mixes())
    output_dir = scratch_path(spark, "topic-model")
    run_concurrently(
        spark,
        lambda: model.topic_terms().write.parquet(f"{output_dir}/topics"),
        lambda: corpus.bags.to_lines(
            distributions_df.select("bag_id", "mix")
        ).write.parquet(f"{output_dir}/mixes"),
    )
    return model.fit_report(distributions_df)
