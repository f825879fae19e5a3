"""Batch text encoding with a ``tokenizers`` vocabulary, memoized to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from askmill.llm.batches import MemoizedFunction, split_texts, is_space, text_bytes

REMEMBERED_PIECES = 600_000

_TEXT_BATCH_SIZE = 256
_PIECES_PER_TEXT = 64
_SPLIT_PUNCTUATION = b",."
_IS_SPLIT_PUNCTUATION = np.array([byte in _SPLIT_PUNCTUATION for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits regardless of context.

    It always splits between a visible character and whitespace, and between an alphanumeric and a comma or period.
    UTF-8 lead bytes C3 to DF start the characters U+00C0 to U+07FF, none of which is whitespace.
    """
    previous = np.roll(data, 1)
    second_previous = np.roll(data, 2)
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (second_previous >= 0xC3) & (second_previous <= 0xDF)
    )
    boundaries = is_space(data) & after_visible
    punctuation_indices = np.flatnonzero(_IS_SPLIT_PUNCTUATION[data])
    boundaries[punctuation_indices] = _IS_ALPHANUMERIC[previous[punctuation_indices]]
    return boundaries


def _supports_safe_splitting(definition: dict) -> bool:
    """Return whether encoding piece by piece gives the same ids as encoding the whole text and covers every byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(_may_span_boundary, definition["added_tokens"]))
    )


def _may_span_boundary(added_token: dict) -> bool:
    content = np.frombuffer(added_token["content"].encode(), np.uint8)
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        is_context_sensitive
        or (is_space(content) | _IS_SPLIT_PUNCTUATION[content]).any()
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    id_arrays = [pa.array([], pa.list_(pa.uint32()))]
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = (
            texts[start : start + _TEXT_BATCH_SIZE]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_arrays.append(
            pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
        )
    return pa.concat_arrays(id_arrays)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. A byte-level token has one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())
    return byte_lengths


def _encode_pieces(
    tokenizer: Tokenizer, token_sizes: np.ndarray, pieces: pa.Array
) -> pa.ListArray:
    """Encode like ``_encode``, but faster: pieces adjacent at safe boundaries are tokenized as a single text."""
    data, offsets = text_bytes(pieces)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[:-1]] = ~_find_safe_boundaries(data)[offsets[:-1]]
    is_text_start[offsets[:-1:_PIECES_PER_TEXT]] = True
    text_offsets = np.append(np.flatnonzero(is_text_start), len(data)).astype(np.int32)
    joined_texts = pa.StringArray.from_buffers(
        len(text_offsets) - 1, pa.py_buffer(text_offsets), pa.py_buffer(data)
    )
    ids = _encode(tokenizer, joined_texts).flatten()
    return pa.ListArray.from_arrays(
        np.searchsorted(token_sizes[ids].cumsum(), offsets, "right").astype(np.int32),
        ids,
    )


@dataclass(frozen=True)
class DocumentEncoder:
    """Encoder holding a tokenizer definition, serialized with each task, and the end-of-document token id."""

    definition: str
    end_id: int
    id_type: str
    by_piece: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        """Load a tokenizer file, disabling truncation and padding regardless of its settings."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        return cls(
            definition,
            end_id,
            id_type,
            _supports_safe_splitting(json.loads(definition)),
        )

    def serialize(self, chunks: Iterator[pa.Array]) -> Iterator[list[bytes]]:
        """For each chunk, yield every text's token ids plus ``end_id`` as little-endian integers of ``id_type``."""
        if (first_chunk := next(chunks, None)) is None:
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        encode_pieces = MemoizedFunction(
            partial(_encode_pieces, tokenizer, _token_byte_lengths(tokenizer)),
            REMEMBERED_PIECES,
        )
        for texts in chain([first_chunk], chunks):
            if self.by_piece:
                pieces, ranges = split_texts(texts, _find_safe_boundaries)
                id_lists = encode_pieces(pieces)
            else:
                id_lists = _encode(tokenizer, texts)
                ranges = np.arange(len(texts) + 1)
            ids, bounds = (
                id_lists.flatten().to_numpy().astype(self.id_type),
                id_lists.offsets.to_numpy()[ranges].tolist(),
            )
            end_id_bytes = np.array(self.end_id, self.id_type).tobytes()
            yield [
                ids[start:stop].tobytes() + end_id_bytes
                for start, stop in zip(bounds, bounds[1:])
            ]
