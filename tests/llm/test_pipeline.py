"""Corpus pipeline tests on synthetic data, with one injected case for each stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loglode.operators.core import workspace
from loglode.session import BROADCAST_BYTES, session_conf, get_shared_dir
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.support import arrow_table, collect_sorted_rows, rows_shuffled

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        *(
            (doc_id, random_text(200, doc_id), f"source{doc_id % 2}")
            for doc_id in range(40)
        ),
        (50, f"{random_text(50, 50)} you stupid moron", "source0"),
        (51, replace_random_words(random_text(200, 1), 1, 51), "source0"),
        (52, f"{random_text(50, 52)} {random_text(20, 'item')}", "source0"),
        *((doc_id, text, None) for doc_id, text in edge_case_documents("a few words")),
    ]
    labels = [(doc_id, int(doc_id == 50)) for doc_id in range(53)]
    corpus_dir = write_corpus(
        tmp_path, benchmark=[(1, random_text(20, "item"))], labels=labels
    )
    docs = documents(spark, rows, SCHEMAS["documents"])
    ids_by_stage = []
    input_ids = collect_sorted_rows(docs, "doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        assert (
            output_df := spark.read.parquet(f"{corpus_dir}/{name}")
        ).columns == docs.columns
        ids_by_stage.append(collect_sorted_rows(docs := output_df, "doc_id"))
    for remaining_ids, removed_ids in zip(
        ids_by_stage, [[50], [50, 51, 903], [50, 51, 52, 903]]
    ):
        assert Counter(remaining_ids) + Counter(
            (doc_id,) for doc_id in removed_ids
        ) == Counter(input_ids)
    assert ids_by_stage[3].count((0,)) == 3

    segments_df = corpus_pipeline.packed(spark, docs, corpus_dir).selectExpr(
        "inline(arrays_zip(doc_ids, token_offsets))"
    )
    assert (
        collect_sorted_rows(segments_df.where("token_offsets = 0"), "doc_ids")
        == ids_by_stage[3]
    )


@pytest.mark.parametrize(
    "rows", [[], [(7, "just one", "web")]], ids=["no documents", "one document"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    assert [row.doc_ids for row in packed_df.collect()] == [
        [doc_id] for doc_id, *_ in rows
    ]


@pytest.mark.parametrize("name", ["near_duplicates", "decontamination"])
def test_shuffles_only_candidate_texts_when_broadcast_is_disabled(
    spark, tmp_path, checkpoints, monkeypatch, name
):
    rows = [(doc_id, random_text(40, doc_id % 995), "web") for doc_id in range(1000)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows,
        benchmark=[(item_id, random_text(40, 10 + item_id)) for item_id in range(5)],
    )
    monkeypatch.setattr(workspace, "write_table", lambda df, _: df.checkpoint())
    with session_conf(
        spark, {BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        filtered_df = dict(corpus_pipeline.STAGES)[name](
            spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
        )
        assert len(filtered_df.collect()) == 995
    assert (
        sum(
            rows_shuffled(df, carrying="text:string")
            for df in [*checkpoints, filtered_df]
        )
        < 100
    )


def test_only_current_stage_input_is_retained_on_disk(spark, tmp_path, monkeypatch):
    def record_table_count(spark, docs, _):
        table_counts.append(
            len(list(Path(urlsplit(get_shared_dir(spark)).path).glob("pipeline-*/*")))
        )
        return docs

    table_counts = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", record_table_count)] * 4
    )
    get_shared_dir(spark)
    corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[(7, "just one", "web")])
    )
    assert table_counts == [0, 1, 1, 1]
