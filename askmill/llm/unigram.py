"""A word unigram model with add-one smoothing, used as the baseline for other language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.additive import AdditiveModel, count_keys
from askmill.llm.batches import split_words

# Uppercase, so it cannot collide with a lowercased word.
END_TOKEN = "END"


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    yield split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key``. Tokens are ASCII-lowercased words plus one end token per row."""
    return count_keys(docs, _tokens, "string")


def build_unigram_model(counts: DataFrame) -> AdditiveModel:
    """Build a model that outputs ``n_tokens``, ``n_known`` (in-vocabulary) and the ``unigram_log10`` probability."""
    n_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    def score_tokens(keys: pa.Array, vocab: pa.Table) -> list[np.ndarray]:
        count = (
            vocab["count"]
            .take(pc.index_in(keys, vocab["key"].combine_chunks()))
            .fill_null(0)
            .to_numpy()
        )
        return [
            np.ones(len(keys)),
            (count > 0).astype(float),
            np.log10((count + 1) / (n_tokens + vocab_size + 1)),
        ]

    return AdditiveModel(
        _tokens,
        counts,
        ["n_tokens", "n_known", "unigram_log10"],
        score_tokens,
        lambda keys: keys,
    )
