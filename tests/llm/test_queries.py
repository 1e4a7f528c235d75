"""Test the built-in report queries on the stored tables."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglode.llm import queries
from loglode.llm.corpus import VOCABULARY_FILE
from loglode.llm.packing.encoders import Vocabulary
from tests.llm import brute_force
from tests.llm.test_prefix_trie import reference_trie
from tests.llm.test_simhash import reference_components
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def rows(small_dir):
    return list(
        zip(
            *pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.best_inner_products, queries.BEST_INNER_PRODUCTS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.collocations, queries.COLLOCATIONS_SQL),
        (queries.conversation_trie, queries.CONVERSATION_TRIE_SQL),
    ],
    ids=[
        "contamination",
        "inner products",
        "passages",
        "collocations",
        "conversations",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in "documents", "benchmark", "embeddings", "conversations":
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


def test_benchmark_contamination(spark, small_dir, rows):
    items = zip(
        *pq.read_table(f"{small_dir}/benchmark.parquet", columns=["item_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            20 * n_matched >= n_words > 0,
        )
        for doc_id, n_words, n_matched, item_ids in brute_force.contamination(
            rows, items, 13
        )
    ]
    assert_same_rows(
        [
            row[:6]
            for row in queries.benchmark_contamination(spark, small_dir).collect()
        ],
        expected,
    )


def test_repeated_bytes(spark, small_dir, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force.repeated_bytes(rows, 400)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_dir).collect(), expected)


def test_near_duplicates(spark, small_dir, rows):
    assert_same_rows(
        queries.near_duplicates(spark, small_dir).collect(),
        list(brute_force.near_duplicate_classes(rows)),
    )


def test_packed_sequences_decode_to_original_texts(spark, small_dir, rows):
    segments = sorted(
        (doc_id, offset, row.input_ids[start:stop])
        for row in queries.packed_sequences(spark, small_dir).collect()
        for doc_id, offset, start, stop in zip(
            row.doc_ids, row.token_offsets, row.cu_seqlens, row.cu_seqlens[1:]
        )
    )
    tokens_by_doc = {}
    encoder = Vocabulary.load(VOCABULARY_FILE).encoder()
    for doc_id, _, segment_tokens in segments:
        tokens_by_doc.setdefault(doc_id, []).extend(segment_tokens)
    assert {
        doc_id: encoder.decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == dict(rows)


def test_secret_findings(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    actual = queries.secret_findings(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        secrets = brute_force.find_known_secrets(texts[row.doc_id], group=0)
        kind_counts = Counter(kind for kind, *_ in secrets)
        formatted_spans = [":".join(map(str, secret)) for secret in secrets]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()) and set(
            formatted_spans
        ) <= set(row.spans.split(","))


def test_assignment_span_starts_at_name_but_detection_depends_on_value(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [f'😀 Token = "{"ab" * 12}" passwd=short', None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    spans = "assign:2:35,hex:11:35"
    expected = [
        (1, 1, 0, 1, sha256(spans.encode()), spans),
        (2, 0, 0, 0, sha256(b""), ""),
    ]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)).collect(), expected)


def test_source_mix_approximately_preserves_total_word_count(spark, data_dir):
    plan = queries.source_mix(spark, data_dir).toPandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert (
        plan.taken.sum() == pytest.approx(plan["size"].sum(), rel=0.01)
        and (plan.taken <= 3 * plan["size"]).all()
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    corpus_dir = os.path.join(data_root, "sf0.1")
    scores_pdf = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    )
    true_positives = (holdout_pdf.predicted & holdout_pdf.toxic).sum()
    assert (
        true_positives >= 0.9 * holdout_pdf.toxic.sum()
        and true_positives >= 0.95 * holdout_pdf.predicted.sum()
    )


def test_simhash_groups(spark, small_dir, rows):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in reference_components(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir).collect(), expected)


def test_conversation_trie(spark, data_root):
    corpus_dir = os.path.join(data_root, "sf0.1")
    turns = pq.read_table(
        f"{corpus_dir}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    ).to_pydict()
    assert_same_rows(
        queries.conversation_trie(spark, corpus_dir).collect(),
        list(reference_trie(zip(*turns.values()), 100)),
    )
