"""Readers for a corpus stored as a folder of Parquet tables, and the settings used to prepare it for training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.mixing import MixSettings
from loglode.llm.packing.encoders import Vocabulary
from loglode.llm.packing.packer import pack_documents, read_sequences
from loglode.session import scratch_path
from loglode.sources.files import get_file_count_and_size

MIX_SETTINGS = MixSettings(weights=(1, 2, 3), budget=1.0, max_repeats=3)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``folder``, each stored as a file or directory named ``<table>.parquet``.

    The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark`` (``item_id``, ``text``),
    ``labels`` (``doc_id``, ``toxic``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``,
    ``turn``, ``role``, ``text``).
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning."""
        return self.spark.read.parquet(self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning only if it is too small for the scan to give every core a partition."""
        num_cores, (_, size_bytes) = (
            self.spark.sparkContext.defaultParallelism,
            get_file_count_and_size(self.spark, self._path(name)),
        )
        return (
            self.read(name).repartition(num_cores)
            if size_bytes < num_cores * _MIN_SPLIT_BYTES
            else self.read(name)
        )

    def documents(self) -> DataFrame:
        """Read all documents, partitioned across the available cores."""
        return self.spread("documents")

    def training_labels(self) -> DataFrame:
        """Read the labels, excluding the held-out split."""
        return self.read("labels").where(~is_held_out())

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into shards in a new directory under the shared scratch path, and read the sequences back."""
    output_dir = scratch_path(docs.sparkSession, "packed")
    pack_documents(docs, output_dir, Vocabulary.load(VOCABULARY_FILE))
    return read_sequences(docs.sparkSession, output_dir)
