"""Fault tolerance tests for task retries after partial writes and for executor loss."""

import os

import pytest

from loglode.llm import queries
from loglode.llm.common.task_files import create_file
from loglode.llm.packing.encoders import Vocabulary
from loglode.llm.packing.packer import pack_documents, read_sequences
from loglode.llm.warc.archives import (
    list_archives,
    read_archives,
    build_response_records,
    write_archives,
)
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text
from tests.support import collect_sorted_rows, table
from tests.test_failures import inject_task_failure


def test_create_file_is_atomic(tmp_path):
    with pytest.raises(ConnectionError), create_file(f"file:{tmp_path}/data") as file:
        file.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_file(f"file://{tmp_path}/data") as file:
            file.write(b"whole")
    assert (tmp_path / "data").read_bytes() == b"whole"


def test_archives_contain_each_record_once_after_task_retry(spark, tmp_path):
    null_columns = (
        f"string(NULL) AS {name}" for name in ("url", "date", "http_head", "body")
    )
    fetches_df = spark.range(300, numPartitions=3).selectExpr(
        "string(id) AS record_id", *null_columns
    )
    write_archives(
        inject_task_failure(build_response_records(fetches_df)), str(tmp_path / "crawl")
    )
    responses_df = read_archives(list_archives(spark, str(tmp_path / "crawl"))).where(
        "warc_type = 'response'"
    )
    assert collect_sorted_rows(responses_df, "record_id") == collect_sorted_rows(
        fetches_df, "record_id"
    )


def test_packed_sequences_are_unchanged_after_task_retry(spark, tmp_path):
    docs_df = table(
        spark,
        [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(100)],
        DOCUMENTS_SCHEMA,
    ).repartition(3)
    for name, source_df in ("calm", docs_df), (
        "troubled",
        inject_task_failure(docs_df),
    ):
        pack_documents(
            source_df,
            str(tmp_path / name),
            Vocabulary.load("byte_bpe_50k.tiktoken"),
            shard_bytes=10_000,
        )
    assert collect_sorted_rows(
        read_sequences(spark, f"{tmp_path}/troubled")
    ) == collect_sorted_rows(read_sequences(spark, f"{tmp_path}/calm"))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.collocations,
        queries.conversation_trie,
        queries.near_duplicates,
        queries.repeated_bytes,
        queries.repeated_passages,
        queries.simhash_groups,
        queries.source_mix,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, executor_losses, query
):
    input_dir = os.path.join(data_root, "sf0.001")
    expected = collect_sorted_rows(query(spark, input_dir))
    lost_counts = executor_losses()
    assert collect_sorted_rows(query(spark, input_dir)) == expected and any(lost_counts)
