"""Batch encoders for pretrained tokenizer vocabularies."""

import base64
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from loglode.llm.common.batches import byte_lengths
from loglode.llm.common.words import to_binary_array, flatten_bytes

# Pre-tokenization regex that GPT-2-style byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_END_OF_TEXT = "<|endoftext|>"
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_BYTES = 32

# A very long whitespace run would overflow the stack of tiktoken's regex engine. This pattern matches the pre-token
# that SPLIT_PATTERN produces for such a run. Unicode whitespace is Python's \s minus the four information separators.
_LONG_WHITESPACE_LENGTH = 10_000
_SPACE = r"[^\S\x1C-\x1F]"
_NOT_SPACE = r"[\S\x1C-\x1F]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_LENGTH},}})(?!{_NOT_SPACE})"
)


class Encoder(ABC):
    """Base class for tokenizers with ``size`` token IDs, where ``end_id`` marks the end of a document.

    Special tokens that appear in the input are encoded as ordinary text.
    """

    size: int
    end_id: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text as the raw bytes of a ``dtype`` array."""

    @abstractmethod
    def decode(self, ids: Sequence[int]) -> str:
        """Decode token IDs to text. The IDs must not include ``end_id``."""

    def _as_bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()


class TiktokenEncoder(Encoder):
    """Encoder for a ``.tiktoken`` file of BPE merge ranks. Caches the token IDs of short words."""

    def __init__(self, content: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        self._model = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        # SPLIT_PATTERN always splits before a space adjacent to a printable character, regardless of context.
        is_printable = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (
            is_printable[:-2] | is_printable[2:]
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(
            self._encode_words(to_binary_array(data, word_offsets))
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_ids, new_offsets = [], [0]
        for word in (
            dict_array.dictionary[num_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        ):
            new_ids += (
                self._model.encode_ordinary(word)
                if len(word) < _LONG_WHITESPACE_LENGTH
                else self._encode_long(word)
            )
            new_offsets.append(len(new_ids))
        new_entries = to_binary_array(
            np.array(new_ids, self.dtype), np.array(new_offsets) * self.dtype.itemsize
        )
        ids = pa.concat_arrays([self._known_ids, new_entries])
        if num_cached < _WORD_CACHE_SIZE:
            cacheable = np.flatnonzero(
                byte_lengths(dict_array.dictionary) <= _MAX_CACHED_WORD_BYTES
            )[:_WORD_CACHE_SIZE]
            self._known_words, self._known_ids = dict_array.dictionary.take(
                cacheable
            ), ids.take(cacheable)
        return ids.take(dict_array.indices[num_cached:])

    def _encode_long(self, word: str) -> Iterator[int]:
        for i, part in enumerate(_LONG_WHITESPACE_PATTERN.split(word)):
            yield from (self._one_piece if i % 2 else self._model).encode_ordinary(part)

    @cached_property
    def _one_piece(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._model.decode(ids)


class HuggingFaceEncoder(Encoder):
    """Encoder for a Hugging Face ``tokenizers`` ``.json`` file."""

    def __init__(self, content: bytes) -> None:
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.add_special_tokens([_END_OF_TEXT])
        self._model.encode_special_tokens = True
        self._model.no_truncation()
        self._model.no_padding()
        self.size, self.end_id = self._model.get_vocab_size(), self._model.token_to_id(
            _END_OF_TEXT
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._model.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(map(self._as_bytes, encoded), pa.binary())

    def decode(self, ids: Sequence[int]) -> str:
        return self._model.decode(ids)


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size, self.end_id = self._model.vocab_size(), self._model.eos_id()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._as_bytes, map(self._model.encode, texts.to_pylist())), pa.binary()
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._model.decode(list(ids))


class Vocabulary(NamedTuple):
    """The contents of a vocabulary file, sent to executors so that they don't need access to the file."""

    kind: type[Encoder]
    content: bytes

    @classmethod
    def load(cls, file: str, base_dir: str | None = None) -> Self:
        """Load a vocabulary file. Relative paths resolve against ``base_dir``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), file)
        encoder_classes = {
            ".tiktoken": TiktokenEncoder,
            ".json": HuggingFaceEncoder,
            ".model": SentencePieceEncoder,
        }
        if path.suffix not in encoder_classes:
            raise ValueError(
                f"A vocabulary file must end with one of {', '.join(encoder_classes)}."
            )
        return cls(encoder_classes[path.suffix], path.read_bytes())

    def encoder(self) -> Encoder:
        return self.kind(self.content)
