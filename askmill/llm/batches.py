"""Vectorised helpers for processing Arrow batches of texts on the executors.

Batches are first split into chunks of a few megabytes, so that a task's memory usage depends on the longest
text rather than the session's batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.llm.frames import whole_text

CHUNK_BYTES = 2 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    _, offsets, data = texts.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_texts(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in chunks of at most ``max_bytes``. A text over the limit gets its own chunk."""
    for texts in filter(len, batches):
        texts = texts.cast(pa.string())
        _, offsets = text_bytes(texts)
        start = 0
        while start < len(texts):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield texts[start:stop]
            start = stop


def map_text_chunks(
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives a task's text chunks and produces one result per text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(chunk_texts(batches, max_bytes))

    return F.arrow_udf(run, return_type)(whole_text())


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split the texts on ASCII whitespace. Return each word's text index and the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return pc.list_parent_indices(word_lists).to_numpy()[non_empty], words.filter(
        non_empty
    )


def split_texts(
    texts: pa.Array, is_segment_start: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split before each byte flagged by ``is_segment_start``. Return the segments and each text's offsets into them."""
    data, offsets = text_bytes(texts)
    is_boundary = np.append(is_segment_start(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Given the offsets of consecutive ranges, return the index of the range that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def as_lists(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    """Group the values into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    arrays = [
        field if isinstance(field, pa.Array) else pa.array(field)
        for field in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


class MemoizedFunction:
    """Cache a vectorised function's result per distinct string. On overflow, evict newest first down to half capacity."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        n_cached = (
            len(self._keys)
            if len(self._keys) <= self._capacity
            else self._capacity // 2
        )
        # Dictionary encoding orders strings by first appearance, so cached keys keep their indices.
        encoded = pa.concat_arrays([self._keys[:n_cached], keys]).dictionary_encode()
        self._keys = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values[:n_cached], self._compute(self._keys[n_cached:])]
        )
        return self._values.take(encoded.indices[n_cached:])
