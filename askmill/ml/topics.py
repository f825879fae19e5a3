"""Question topic modelling with latent Dirichlet allocation, fitted by smoothed EM (Asuncion et al., 2009).

Each EM pass scans all questions, and passes repeat until the likelihood converges. Each task infers topic
mixtures locally and emits only one row of partial sums per word.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.text import LETTERS, plain_text, words
from askmill.ml.vocabulary import MIN_DOC_FREQ_DIVISOR
from askmill.operators.skew import repartition_if_small
from askmill.sources.storage import (
    cached,
    frees_scratch,
    materialize,
    save_table,
    write_json,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

N_TOPICS = 12
N_TOP_WORDS = 10
SEED = 7
MIN_WORD_QUESTIONS = 3
MAX_WORD_SHARE = 0.2
# Pseudocounts for the document-topic and topic-word distributions.
TOPIC_SMOOTHING = 0.1
WORD_SMOOTHING = 0.01
# A document's mixture has converged when every weight changes by less than this in one step.
MIXTURE_TOLERANCE = 1e-6
MAX_MIXTURE_STEPS = 10_000
# The fit has converged when a pass improves the log likelihood by less than this, in nats per word.
TOLERANCE = 2e-3
MAX_PASSES = 200

_WORDS_AT_ONCE = 500_000
# Documents are updated in blocks of about this many words, sized to fit in the CPU cache.
_WORDS_IN_STEP = 10_000


def _build_bags_of_words(
    encoded_docs: pa.ListArray, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of each document's distinct word ids, their counts, and the number of ids per document."""
    doc_indices = pc.list_parent_indices(encoded_docs).to_numpy().astype(np.int64)
    pairs, word_counts = np.unique(
        doc_indices * n_words + encoded_docs.flatten().to_numpy(), return_counts=True
    )
    doc_indices, word_ids = np.divmod(pairs, n_words)
    return (
        word_ids,
        word_counts.astype(float),
        np.bincount(doc_indices, minlength=len(encoded_docs)),
    )


def _update_topic_weights(
    weights: np.ndarray, word_probs: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute one update of ``weights[topic, doc]`` from ``word_probs[word, topic, doc]`` and the word counts."""
    updated = np.einsum(
        "wtq,wq->tq",
        word_probs,
        word_counts / np.einsum("wtq,tq->wq", word_probs, weights),
    )
    updated *= weights
    updated += TOPIC_SMOOTHING
    updated *= 1 / updated.sum(axis=0)
    return updated


def _infer_topic_mixtures(
    encoded_docs: pa.ListArray, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return topic weights and a non-convergence mask for documents encoded as lists of word ids.

    ``topics`` has one row per word. Convergence is checked per document, so results do not depend on batching.
    """
    return _iterate_until_converged(
        *_build_bags_of_words(encoded_docs, len(topics)), topics
    )


def _iterate_until_converged(
    word_ids: np.ndarray,
    word_counts: np.ndarray,
    lengths: np.ndarray,
    topics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return topic weights and a non-convergence mask for the output of ``_build_bags_of_words``.

    Documents of similar length are padded into one dense block. Once most have converged, the rest carry over
    to the next block, which avoids spending steps on only a few stragglers.
    """
    offsets = lengths.cumsum() - lengths
    steps_left = np.full(len(lengths), MAX_MIXTURE_STEPS)
    weights = np.full((len(lengths), topics.shape[1]), 1 / topics.shape[1])
    unconverged = lengths > 0
    pending = np.argsort(lengths, kind="stable")[np.count_nonzero(~unconverged) :]
    while len(pending):
        widths = lengths[pending[:_WORDS_IN_STEP]]
        block_size = max(
            1,
            np.searchsorted(
                widths * np.arange(1, len(widths) + 1), _WORDS_IN_STEP, "right"
            ),
        )
        block = pending[:block_size]
        positions = np.arange(widths[block_size - 1])[:, None]
        flat_indices = offsets[block] + np.minimum(positions, lengths[block] - 1)
        word_probs = np.ascontiguousarray(
            topics.take(word_ids[flat_indices], axis=0).transpose(0, 2, 1)
        )
        padded_counts = np.where(
            positions < lengths[block], word_counts[flat_indices], 0.0
        )
        block_weights = np.ascontiguousarray(weights[block].T)
        active = np.ones(block_size, bool)
        for n_steps in range(1, steps_left[block].min() + 1):
            previous = block_weights
            block_weights = _update_topic_weights(
                block_weights, word_probs, padded_counts
            )
            converged = np.flatnonzero(
                active
                & (np.abs(block_weights - previous).max(axis=0) < MIXTURE_TOLERANCE)
            )
            if len(converged):
                weights[block[converged]], active[converged] = (
                    block_weights.T[converged],
                    False,
                )
                if 2 * np.count_nonzero(active) < block_size:
                    break
        weights[block[active]], unconverged[block] = block_weights.T[active], active
        steps_left[block] -= n_steps
        requeued = block[active & (steps_left[block] > 0)]
        pending = pending[block_size - len(requeued) :]
        pending[: len(requeued)] = requeued
    return weights, unconverged


def _rebatch_by_word_count(batches: Iterable[pa.ListArray]) -> Iterator[pa.ListArray]:
    """Yield batches that end as soon as they reach ``_WORDS_AT_ONCE`` words. An empty document counts as one word."""
    buffer = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        buffer = pa.concat_arrays([buffer, batch.cast(buffer.type)])
        while (
            sizes := np.maximum(1, pc.list_value_length(buffer).to_numpy())
        ).sum() >= _WORDS_AT_ONCE:
            stop = np.searchsorted(sizes.cumsum(), _WORDS_AT_ONCE) + 1
            yield buffer[:stop]
            buffer = buffer[stop:]
    if len(buffer):
        yield buffer


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _compute_expected_counts(
    documents: DataFrame, topics: Broadcast
) -> tuple[np.ndarray, float, int]:
    """Return the expected word-topic counts, the total log likelihood and the number of unconverged mixtures."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((topics.value.shape[1] + 2, len(topics.value)))
        by_topic = np.ascontiguousarray(topics.value.T)
        for encoded_docs in _rebatch_by_word_count(
            batch["numbered"] for batch in batches
        ):
            word_ids, word_counts, lengths = _build_bags_of_words(encoded_docs, n_words)
            weights, unconverged = _iterate_until_converged(
                word_ids, word_counts, lengths, topics.value
            )
            joint = [
                doc_weights.repeat(lengths) * probs[word_ids]
                for doc_weights, probs in zip(weights.T, by_topic)
            ]
            totals = sum(joint)
            # Count each unconverged document once, under its first word id.
            np.add.at(sums[-1], word_ids[(lengths.cumsum() - lengths)[unconverged]], 1)
            np.add.at(sums[-2], word_ids, word_counts * np.log(totals))
            scales = word_counts / totals
            for row, values in zip(sums, joint):
                np.add.at(row, word_ids, values * scales)
        seen_word_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {"word": seen_word_ids, "sums": _to_list_array(sums.T[seen_word_ids])}
        )

    n_words, n_topics = topics.value.shape
    partial_sums = documents.select("numbered").mapInArrow(
        aggregate_partition, "word long, sums array<double>"
    )
    totals = F.expr(
        f"array({', '.join(f'sum(sums[{column}])' for column in range(n_topics + 2))}) AS sums"
    )
    table = partial_sums.groupBy("word").agg(totals).toArrow().sort_by("word")
    sums = pc.list_flatten(table["sums"]).to_numpy().reshape(n_words, n_topics + 2)
    return sums[:, :-2], sums[:, -2].sum(), int(sums[:, -1].sum())


def _fit(
    documents: DataFrame, frequencies: np.ndarray, n_topics: int
) -> tuple[np.ndarray, dict]:
    """Run EM and return each word's probability in each topic, along with convergence statistics."""
    counts = frequencies[:, None] * np.random.default_rng(SEED).exponential(
        size=(len(frequencies), n_topics)
    )
    stats = {
        "passes": 0,
        "converged": False,
        "log_likelihood_per_word": -np.inf,
        "unsettled_in_training": 0,
    }
    while True:
        topics = (counts + WORD_SMOOTHING) / (counts + WORD_SMOOTHING).sum(axis=0)
        if stats["converged"] or stats["passes"] == MAX_PASSES:
            return topics, stats
        broadcast_topics = documents.sparkSession.sparkContext.broadcast(topics)
        counts, log_likelihood, n_unconverged = _compute_expected_counts(
            documents, broadcast_topics
        )
        broadcast_topics.destroy()
        mean_log_likelihood = float(log_likelihood / counts.sum())
        converged = mean_log_likelihood - stats["log_likelihood_per_word"] < TOLERANCE
        stats |= {
            "passes": stats["passes"] + 1,
            "converged": converged,
            "log_likelihood_per_word": mean_log_likelihood,
        }
        stats["unsettled_in_training"] += n_unconverged


def _balance_partitions(documents: DataFrame) -> DataFrame:
    """Repartition evenly to a multiple of the core count, since every pass waits for its slowest task."""
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    return documents.select("numbered").repartition(
        n_cores * max(1, ceil(documents.rdd.getNumPartitions() / n_cores))
    )


@frees_scratch
def question_topics(
    questions: DataFrame, folder: str, n_topics: int = N_TOPICS
) -> DataFrame:
    """Return each question's ``weight`` for each topic, inferred from its full title and body.

    Vocabulary words must appear in at least three questions and one in 100,000, but in no more than a fifth.
    A question with only out-of-vocabulary words gets uniform weights. Writes each topic's top words to
    ``<folder>/topics``, and the pass count and convergence status of the fit and mixtures to ``fit.json``.
    """
    questions = repartition_if_small(questions, "question_id")
    documents = materialize(
        questions.select("question_id", words(plain_text(), LETTERS).alias("words"))
    )
    documents = documents.filter(F.size("words") > 0)
    n_documents = documents.count()
    bounds = (
        max(MIN_WORD_QUESTIONS, share * n_documents)
        for share in (1 / MIN_DOC_FREQ_DIVISOR, MAX_WORD_SHARE)
    )
    doc_freqs = (
        documents.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_freqs = (
        doc_freqs.filter(F.col("count").between(*bounds)).toArrow().sort_by("word")
    )
    if not len(doc_freqs):
        uniform_weights = F.array_repeat(F.lit(1 / n_topics), n_topics)
        return documents.select(
            "question_id", F.posexplode(uniform_weights).alias("topic_id", "weight")
        )
    vocabulary = doc_freqs["word"].combine_chunks()

    def encode_words(word_lists: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            word_lists.offsets, pc.index_in(word_lists.values, vocabulary)
        )

    word_ids = F.array_compact(F.arrow_udf(encode_words, "array<int>")("words")).alias(
        "numbered"
    )
    documents = materialize(documents.select("question_id", word_ids))
    with cached(_balance_partitions(documents)) as balanced_docs:
        topics, stats = _fit(balanced_docs, doc_freqs["count"].to_numpy(), n_topics)
    top_words = [
        vocabulary.take(np.argsort(-topic, kind="stable")[:N_TOP_WORDS]).to_pylist()
        for topic in topics.T
    ]
    topic_summary = pa.table(
        {"topic_id": np.arange(n_topics, dtype=np.int32), "leading_words": top_words}
    )
    save_table(
        questions.sparkSession.createDataFrame(topic_summary), f"{folder}/topics"
    )

    def infer_mixtures(encoded_docs: pa.Array) -> pa.Array:
        weights, unconverged = map(
            np.concatenate,
            zip(
                *(
                    _infer_topic_mixtures(batch, topics)
                    for batch in _rebatch_by_word_count([encoded_docs])
                )
            ),
        )
        return pa.StructArray.from_arrays(
            [_to_list_array(weights), pa.array(unconverged)], ["weights", "unsettled"]
        )

    mixture = F.arrow_udf(
        infer_mixtures, "struct<weights: array<double>, unsettled: boolean>"
    )("numbered")
    mixtures = materialize(documents.select("question_id", mixture.alias("mixture")))
    stats["unsettled_in_result"] = mixtures.filter("mixture.unsettled").count()
    stats["converged"] &= (
        stats["unsettled_in_training"] == stats["unsettled_in_result"] == 0
    )
    log.log(
        logging.INFO if stats["converged"] else logging.WARNING,
        "fitted the topics in %s: %s",
        folder,
        stats,
    )
    write_json(questions.sparkSession, f"{folder}/fit.json", stats)
    return mixtures.select(
        "question_id", F.posexplode("mixture.weights").alias("topic_id", "weight")
    )
