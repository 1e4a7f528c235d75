from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglode.llm.packing.best_fit import best_fit_decreasing
from loglode.llm.packing.encoders import Vocabulary
from loglode.llm.packing.packer import pack_documents, read_sequences
from loglode.llm.packing.shards import Shard
from tests.llm.corpora import documents, edge_case_documents, random_text

CORPUS = [
    *((doc_id, random_text(doc_id % 70, doc_id)) for doc_id in range(300)),
    *edge_case_documents("<|endoftext|> 漢字"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def twin_encoders(vocabulary):
    """Return encoders from two different tokenizer libraries for the same vocabulary."""
    return vocabulary.encoder(), Vocabulary.load("byte_bpe_50k.json").encoder()


def encoded(encoder, texts):
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    free_space = []
    for size in sorted(sizes, reverse=True):
        if not any(free >= size for free in free_space):
            free_space.append(16)
        free_space[
            free_space.index(min(free for free in free_space if free >= size))
        ] -= size
    slot_ranges = [
        range(start, start + size)
        for start, size in zip(best_fit_decreasing(sizes, 16), sizes)
    ]
    bin_loads = Counter(
        slot // 16 for slot in {slot for slots in slot_ranges for slot in slots}
    )
    assert sorted(16 - count for count in bin_loads.values()) == sorted(free_space)
    assert all(slots[0] // 16 == slots[-1] // 16 for slots in slot_ranges)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("  \n\t  'sa1.é😀", max_size=25), max_size=5))
def test_word_cache_does_not_change_tokens(twin_encoders, texts):
    assert encoded(twin_encoders[0], texts) == encoded(twin_encoders[1], texts)


def test_long_whitespace_run_round_trips(twin_encoders):
    text = " " * 1_500_000 + "end"
    assert twin_encoders[0].decode(encoded(twin_encoders[0], [text])[0]) == text


def test_packs_each_token_once_with_little_padding(
    spark, tmp_path, vocabulary, twin_encoders
):
    output_dir = str(tmp_path / "packed")
    encoder = twin_encoders[1]
    manifest = pack_documents(
        documents(spark, CORPUS), output_dir, vocabulary, 128, shard_bytes=100_000
    ).collect()
    sequences = read_sequences(spark, output_dir).collect()
    segment_counts = Counter()
    for row in sequences:
        assert (
            row.cu_seqlens == [*row.position_resets, row.n_tokens]
            and row.position_resets[0] == 0
        )
        assert row.input_ids[row.n_tokens :] == [encoder.end_id] * (128 - row.n_tokens)
        for doc_id, offset, start, stop in zip(
            row.doc_ids, row.token_offsets, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            segment_counts[doc_id, offset, tuple(row.input_ids[start:stop])] += 1

    tokenized_docs = [
        (doc_id, (*encoded(encoder, [text or ""])[0], encoder.end_id))
        for doc_id, text in CORPUS
    ]
    assert segment_counts == Counter(
        (doc_id, offset, ids[offset : offset + 128])
        for doc_id, ids in tokenized_docs
        for offset in range(0, len(ids), 128)
    )
    assert len(manifest) > 3 and sum(
        row.n_tokens for row in manifest
    ) > 0.99 * 128 * len(sequences)


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_shard_files_decode_to_original_texts_without_spark(spark, tmp_path, file):
    texts = {1: random_text(100, 1), 2: "Größe 😀", 3: "two\nlines"}
    pack_documents(
        documents(spark, texts.items()),
        str(tmp_path / "packed"),
        Vocabulary.load(file),
        64,
    )
    shard_prefix = f"{tmp_path}/packed/shard-0000000"
    encoder = Vocabulary.load(file).encoder()
    shard = Shard.load(shard_prefix)
    mmap_ids = np.load(f"{shard_prefix}.ids.npy", mmap_mode="r")
    assert mmap_ids.dtype == np.uint16 and mmap_ids.shape[1] == 64
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for segment in np.argsort(shard.token_offsets):
        indices = shard.position_resets[segment] + np.arange(
            np.diff(shard.cu_seqlens)[segment]
        )
        assert shard.position_ids().ravel()[indices].tolist() == list(
            range(len(indices))
        )
        tokens_by_doc[shard.doc_ids[segment]] += mmap_ids.ravel()[indices].tolist()
    assert {
        doc_id: encoder.decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == texts


def test_output_is_independent_of_input_order(spark, tmp_path, vocabulary):
    for name, rows, partitions in ("a", CORPUS[:300], 1), ("b", CORPUS[299::-1], 4):
        pack_documents(
            documents(spark, rows, partitions=partitions),
            str(tmp_path / name),
            vocabulary,
            128,
        )
    assert (tmp_path / "a/shard-0000000.ids.npy").read_bytes() == (
        tmp_path / "b/shard-0000000.ids.npy"
    ).read_bytes()


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, vocabulary):
    docs = documents(spark, [(1, random_text(30, 1))] * 2000)
    manifest = pack_documents(
        docs, str(tmp_path / "packed"), vocabulary, shard_bytes=100_000
    ).collect()
    assert max(row.n_tokens for row in manifest) < 0.3 * sum(
        row.n_tokens for row in manifest
    )


def test_empty_table(spark, tmp_path, vocabulary):
    assert (
        pack_documents(
            documents(spark, []), str(tmp_path / "packed"), vocabulary
        ).collect()
        == []
    )
    assert read_sequences(spark, str(tmp_path / "packed")).collect() == []


@pytest.mark.parametrize(
    "unit",
    [
        "information\n",
        "漢字かな",
        "a",
        "x" + "\n" * 20_001 + "\x1c" + "\u2003" * 30_000,
    ],
    ids=["lines", "no spaces", "one word", "other white space"],
)
def test_large_text_without_spaces_matches_reference_encoder(twin_encoders, unit):
    text = unit * (1_000_000 // len(unit.encode()))
    assert encoded(twin_encoders[0], [text]) == encoded(twin_encoders[1], [text])


def test_long_words_are_not_cached(vocabulary):
    encoder = vocabulary.encoder()
    encoded(encoder, [f"{'漢字' * 500}{number} ok" for number in range(100)])
    assert encoder._known_words.to_pylist() == [b" ok"]
