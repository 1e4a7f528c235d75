"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the other corpus tables.
All stages but the last return rows from their input with the schema unchanged. See each stage's operator for how
it handles null ids, null, empty and long texts, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from loglode.llm.contamination.decontaminate import decontaminate
from loglode.llm.corpus import (
    MIX_SETTINGS,
    TOXICITY_THRESHOLD,
    Corpus,
    pack_for_training,
)
from loglode.llm.mixing import mix_sources
from loglode.llm.similarity.jaccard_join import drop_near_duplicates
from loglode.llm.toxicity.scoring import drop_toxic
from loglode.llm.toxicity.training import train_toxicity
from loglode.operators.core.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it scores as toxic."""
    return drop_toxic(
        docs,
        train_toxicity(docs, Corpus(spark, sf_dir).training_labels()),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return decontaminate(docs, Corpus(spark, sf_dir).read("benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the words."""
    return mix_sources(docs, MIX_SETTINGS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as binary shards of token ids, and return one row per sequence."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    Each intermediate result is deleted as soon as the next one is written.
    """
    docs = Corpus(spark, sf_dir).documents()
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.replace(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
