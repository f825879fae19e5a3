"""Byte-level prediction by partial matching (PPM), pretrained on a corpus (Cleary and Witten, 1984; Moffat, 1990).

A symbol is encoded in the longest context in which it was observed. Each longer context first emits an escape,
whose count is the context's number of distinct symbols (method C), and those symbols are excluded from shorter
contexts. After an escape from the empty context, the model backs off to a uniform distribution over the rest.

The context trie grows with the corpus and is never pruned. Its top three levels are broadcast, and the
subtrees below them are partitioned into shards that are built inside tasks. Neither can exceed 257 ** 3 leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.additive import AdditiveModel, KeyExtractor, count_keys
from askmill.llm.batches import offsets_to_parent_indices, run_starts, text_bytes

ORDER = 4
MAX_ORDER = 5
TOP_LEVELS = 3

# A packed n-gram stores the symbol in the lowest bits and its context above it, most recent byte first.
SYMBOL_BITS = 9
# End-of-text symbol, also used to pad the context at the start of a text.
BOUNDARY_SYMBOL = 256
N_SYMBOLS = 257

_GRAMS_AT_ONCE = 1_100_000
_NGRAM_BATCH_SIZE = 32_768


def _mask(n_symbols: int) -> int:
    return (1 << SYMBOL_BITS * n_symbols) - 1


def _pack_ngrams(symbols: np.ndarray, order: int) -> np.ndarray:
    """Return a packed n-gram for every symbol preceded by at least ``order`` symbols."""
    ngrams = np.empty(len(symbols) - order, np.int64)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch = ngrams[start : start + _NGRAM_BATCH_SIZE]
        batch_symbols = symbols[start : start + len(batch) + order].astype(np.int64)
        batch[:] = batch_symbols[: len(batch)]
        for shift in range(1, order + 1):
            batch <<= SYMBOL_BITS
            batch |= batch_symbols[shift : shift + len(batch)]
    return ngrams


def _make_ngram_extractor(order: int) -> KeyExtractor:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")

    def extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        data, offsets = text_bytes(pc.ascii_lower(texts))
        ngram_offsets = offsets + np.arange(len(offsets))
        symbols = np.insert(
            data.astype(np.int16),
            np.append(np.zeros(order, int), offsets[1:]),
            BOUNDARY_SYMBOL,
        )
        padding = sum(BOUNDARY_SYMBOL << SYMBOL_BITS * lag for lag in range(order + 1))
        for start in range(0, ngram_offsets[-1], _GRAMS_AT_ONCE):
            stop = min(start + _GRAMS_AT_ONCE, ngram_offsets[-1])
            ngrams = _pack_ngrams(symbols[start : stop + order], order)
            # Pad each text's initial contexts so they do not include bytes from the previous text.
            for context_len in range(order):
                pad_indices = ngram_offsets[:-1] + context_len
                pad_indices = (
                    pad_indices[(pad_indices >= start) & (pad_indices < stop)] - start
                )
                ngrams[pad_indices] = ngrams[pad_indices] & _mask(
                    context_len + 1
                ) | padding & ~_mask(context_len + 1)
            yield offsets_to_parent_indices(ngram_offsets.clip(start, stop)), pa.array(
                ngrams
            )

    return extract_ngrams


class _TrieLevel(NamedTuple):
    """The trie's nodes at one depth. A node's parent is its context without the oldest byte.

    ``nodes`` has one row per context: total symbol count, distinct symbol count, and those symbols' total in the parent.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    nodes: np.ndarray


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up ``wanted`` in the sorted ``keys`` and return the matching values, or zeros for missing keys."""
    indices = np.searchsorted(keys, wanted)
    is_present = np.append(keys, -1)[indices] == wanted
    result = np.zeros((len(wanted), *values.shape[1:]), np.int64)
    result[is_present] = values[indices[is_present]]
    return result


def _extend_trie(
    levels: list[_TrieLevel], ngram_counts: pa.Table, depth: int
) -> list[_TrieLevel]:
    """Extend a trie to contexts of ``depth`` bytes, using counts of n-grams with at least that much context."""
    levels = list(levels)
    while len(levels) <= depth:
        ngrams = ngram_counts["key"].to_numpy() & _mask(len(levels) + 1)
        sort_indices = np.argsort(ngrams)
        starts = np.flatnonzero(run_starts(ngrams[sort_indices]))
        ngrams = ngrams[sort_indices[starts]]
        counts = np.add.reduceat(ngram_counts["count"].to_numpy()[sort_indices], starts)
        parent_counts = (
            _lookup_sorted(
                levels[-1].grams, levels[-1].counts, ngrams & _mask(len(levels))
            )
            if levels
            else counts
        )
        starts = np.flatnonzero(run_starts(ngrams >> SYMBOL_BITS))
        nodes = np.add.reduceat(
            np.column_stack([counts, np.ones_like(counts), parent_counts]), starts
        )
        levels.append(_TrieLevel(ngrams, counts, ngrams[starts] >> SYMBOL_BITS, nodes))
    return levels


def _log10_probabilities(levels: list[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    log_probs = np.zeros(len(ngrams))
    is_unmatched = np.ones(len(ngrams), bool)
    excluded_total = n_excluded = np.zeros(len(ngrams), np.int64)
    for depth, level in reversed(list(enumerate(levels))):
        suffixes = ngrams & _mask(depth + 1)
        count = _lookup_sorted(level.grams, level.counts, suffixes)
        total, n_symbols, total_in_parent = _lookup_sorted(
            level.contexts, level.nodes, suffixes >> SYMBOL_BITS
        ).T
        escape_count = n_symbols - n_excluded
        # Skip contexts that are unseen or contain only excluded symbols, with no escape penalty.
        is_active = is_unmatched & (escape_count > 0)
        log_probs[is_active] += np.log10(
            np.where(count > 0, count, escape_count)[is_active]
            / (total - excluded_total + escape_count)[is_active]
        )
        is_unmatched &= count == 0
        excluded_total = total_in_parent
        n_excluded = n_symbols
    log_probs[is_unmatched] -= np.log10(N_SYMBOLS - n_excluded[is_unmatched])
    return log_probs


def count_byte_ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Count byte n-grams with ``order`` bytes of context, returning the trie leaves as packed ``key`` and ``count``.

    Every row contributes the UTF-8 bytes of its ASCII-lowercased text, followed by an end-of-text symbol.
    The result can be persisted, and counts from multiple corpora can be summed.
    """
    return count_keys(docs, _make_ngram_extractor(order), "long")


def build_ppm_model(counts: DataFrame, order: int = ORDER) -> AdditiveModel:
    """Build a model that scores ``ppm_log10``: a text's log10 probability, or its code length times ``-log10(2)``.

    ``order`` must match the order used for ``counts``. Scores include the end-of-text symbol, which is the only
    symbol in a null or empty text. If ``counts`` is empty, every symbol has probability 1/257.
    """
    spark = counts.sparkSession
    n_top_levels = min(order, TOP_LEVELS)
    top_counts = counts.groupBy(
        F.col("key").bitwiseAND(_mask(n_top_levels)).alias("key")
    ).agg(F.sum("count").alias("count"))
    broadcast_levels = spark.sparkContext.broadcast(
        [
            tuple(level)
            for level in _extend_trie([], top_counts.toArrow(), n_top_levels - 1)
        ]
    )

    def get_subtree_keys(ngrams: pa.Array) -> pa.Array:
        return pa.array(ngrams.to_numpy() >> SYMBOL_BITS & _mask(n_top_levels))

    def score_ngrams(ngrams: pa.Array, leaves: pa.Table) -> list[np.ndarray]:
        levels = (
            _extend_trie(
                [_TrieLevel(*level) for level in broadcast_levels.value], leaves, order
            )
            if len(ngrams)
            else []
        )
        return [_log10_probabilities(levels, ngrams.to_numpy())]

    return AdditiveModel(
        _make_ngram_extractor(order),
        counts,
        ["ppm_log10"],
        score_ngrams,
        get_subtree_keys,
    )
