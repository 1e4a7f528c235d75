"""Document keys, and helpers for joining results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.joins import sparse_lookup

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null join key from the document id and a hash of the text."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the ``text`` of each row."""
    return docs.select(document_key(), text())


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the document keys in the ``doc`` column of ``keys``."""
    keyed_docs = docs.select(document_key(), row_struct())
    return sparse_lookup(
        keyed_docs, keys.select("doc").distinct(), "doc", "left_anti"
    ).select("row.*")
