"""Text feature queries on log lines: tokenization, vocabulary, count vectors and word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.text import extract_message, words
from loglode.operators.core.snapshots import materialize
from loglode.operators.logs import terms
from loglode.operators.logs.syslog import (
    filter_valid_headers,
    filter_long_lines,
    utc_day,
)
from loglode.operators.logs.word_vectors import WordVectors
from loglode.queries import sql_parts
from loglode.queries.sql_parts import (
    ARCHIVE_CTE,
    DOCUMENTS_CTE,
    FEED_CTE,
    RANKED_TERMS_CTE,
    STOP_LIST_CTE,
    documents,
    build_query,
)
from loglode.session import scratch_path
from loglode.sources.sinks import write_summary
from loglode.sources.tables import CALENDAR, Tables

IMPORTED_VECTOR_SIZE = 16


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each mined line into lowercase words, keeping only alphabetic tokens."""
    return (
        Tables(spark, data_dir)
        .lines()
        .select("line_id", words(F.col("line")).alias("words"))
    )


TOKENIZE_WORDS_SQL = build_query(ARCHIVE_CTE, "SELECT line_id, words FROM long_archive")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the curated stop words from each mined line and count how many were removed."""
    tables = Tables(spark, data_dir)
    tokenized_df = tables.lines().select("line_id", words(F.col("line")).alias("terms"))
    filtered_df = tables.stop_list().remove(
        tokenized_df.withColumn("n_words", F.size("terms"))
    )
    return filtered_df.selectExpr(
        "line_id", "terms", "n_words - size(terms) AS n_removed"
    )


REMOVE_STOPWORDS_SQL = build_query(
    DOCUMENTS_CTE,
    "SELECT line_id, terms, (len(words) - len(terms))::INT AS n_removed FROM line_terms",
)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, total count and document frequency of every archive term, with no frequency cutoff."""
    return terms.ranked_terms(Tables(spark, data_dir).documents()).select(
        "term", "term_id", "n", "n_lines"
    )


WORD_COUNTS_SQL = build_query(
    DOCUMENTS_CTE, RANKED_TERMS_CTE, "SELECT * FROM ranked_terms"
)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms with their cumulative token coverage."""
    return terms.build_vocabulary(Tables(spark, data_dir).documents()).df


_COVERAGE_SELECT = """SELECT term_id::INT AS term_id, term, n,
    sum(n) OVER (ORDER BY term_id) / (SELECT count(*) FROM occurrences) AS coverage
FROM vocabulary"""

VOCABULARY_SQL = build_query(DOCUMENTS_CTE, RANKED_TERMS_CTE, _COVERAGE_SELECT)


def vocabulary_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent message body terms, so that months and hostnames stay out of the topics."""
    tables = Tables(spark, data_dir)
    messages_df = terms.with_terms(
        tables.lines(), tables.stop_list(), extract_message(F.col("line"))
    )
    return terms.build_vocabulary(messages_df).df


VOCABULARY_WITHOUT_HEADERS_SQL = build_query(
    ARCHIVE_CTE,
    STOP_LIST_CTE,
    f"messages AS (SELECT line_id, {sql_parts.words('message')} AS words FROM long_archive)",
    documents("line_terms", "messages"),
    RANKED_TERMS_CTE,
    _COVERAGE_SELECT,
)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training corpus's lines, vocabulary terms and in-vocabulary tokens, and write a text summary."""
    tables = Tables(spark, data_dir)
    n_lines = filter_long_lines(tables.read("syslog_lines")).count()
    summary_df = terms.corpus_summary(
        n_lines, terms.build_vocabulary(tables.documents())
    )
    write_summary(summary_df, scratch_path(spark, "corpus-summary"))
    return summary_df


CORPUS_SUMMARY_SQL = build_query(
    DOCUMENTS_CTE,
    RANKED_TERMS_CTE,
    """SELECT (SELECT count(*) FROM line_terms) AS n_lines, count(*) AS n_terms, coalesce(sum(n), 0)::BIGINT AS n_tokens
    FROM vocabulary""",
)


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each mined line as a sparse vector of vocabulary term counts, the input to topic modeling."""
    tokenized_df = materialize(Tables(spark, data_dir).documents())
    return terms.to_count_vectors(tokenized_df, terms.build_vocabulary(tokenized_df))


COUNT_VECTORS_SQL = build_query(
    DOCUMENTS_CTE,
    RANKED_TERMS_CTE,
    "cells AS (SELECT line_id, term_id, count(*) AS n FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL)",
    """SELECT line_id, coalesce(list(term_id::INT ORDER BY term_id) FILTER (n > 0), []) AS term_ids,
        coalesce(list(n::INT ORDER BY term_id) FILTER (n > 0), []) AS counts
    FROM line_terms LEFT JOIN cells USING (line_id) GROUP BY line_id""",
)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the archive's vocabulary covers each day of the feed, to signal when to retrain."""
    tables = Tables(spark, data_dir)
    stop_list = tables.stop_list()
    archive_vocab = terms.build_vocabulary(terms.with_terms(tables.lines(), stop_list))
    feed_df = terms.with_terms(
        filter_valid_headers(tables.feed(), CALENDAR), stop_list
    ).withColumn("day", utc_day())
    return terms.vocabulary_coverage(feed_df, archive_vocab, "day")


VOCABULARY_COVERAGE_SQL = build_query(
    DOCUMENTS_CTE,
    RANKED_TERMS_CTE,
    FEED_CTE,
    documents("feed_terms", "long_feed"),
    """new_terms AS (
        SELECT feed_id, term, term NOT IN (SELECT term FROM vocabulary) AS is_new
        FROM (SELECT feed_id, unnest(terms) AS term FROM feed_terms)
    )""",
    """SELECT DATE '1970-01-01' + (epoch_s // 86400)::INT AS day, count(DISTINCT feed_id) AS n_lines,
        count(term) AS n_tokens, count(term) FILTER (is_new) AS n_unknown,
        count(DISTINCT term) FILTER (is_new) AS n_unknown_terms,
        (n_tokens - n_unknown) / nullif(n_tokens, 0) AS coverage
    FROM feed_terms LEFT JOIN new_terms USING (feed_id) WHERE host IS NOT NULL GROUP BY day""",
)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct term counts per log file and overall, to help choose a vocabulary size."""
    tables = Tables(spark, data_dir)
    return terms.estimate_distinct_terms(
        terms.with_terms(filter_long_lines(tables.raw_lines()), tables.stop_list())
    )


def word2vec_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-dimensional skip-gram vector for every term that occurs at least five times."""
    return WordVectors.fit(
        terms.Bags.of(Tables(spark, data_dir).documents())
    ).table.df.select("term", "n", "vector")


def line_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each mined line as the sum of the stored word vectors of its terms."""
    tables = Tables(spark, data_dir)
    return WordVectors.of(tables.read("imported_vectors"), IMPORTED_VECTOR_SIZE).embed(
        tables.documents()
    )


LINE_VECTORS_SQL = build_query(
    DOCUMENTS_CTE,
    RANKED_TERMS_CTE,
    """known AS (
        SELECT line_id, vector FROM occurrences JOIN imported_vectors USING (term)
        WHERE len(vector) = 16 AND len(list_filter(vector, lambda x: isfinite(x))) = 16
    )""",
    f"""SELECT line_id, count(vector)::INT AS n_known,
        [{", ".join(f"coalesce(sum(vector[{dim}]::DOUBLE), 0)" for dim in range(1, 17))}] AS vector
    FROM line_terms LEFT JOIN known USING (line_id) GROUP BY line_id""",
)
