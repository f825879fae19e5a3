"""Abuse severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Features indicate which words and word stems occur in a text. The text's score is the sum of its feature
weights, and ordered thresholds map that score to grades: ``P(grade <= k) = sigmoid(threshold[k] - score)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import (
    as_lists,
    as_struct,
    map_text_chunks,
    run_starts,
    split_words,
)
from askmill.llm.frames import sample_per_class, limit_batch_size, with_fields
from askmill.llm.optimize import minimize
from askmill.sources.storage import temporary_table

MAX_EXAMPLES_PER_GRADE = 10_000
STEM_LENGTHS = (3, 5, 7)
# A term is selected if it occurs in at least MIN_EXAMPLES examples and its rates above and below some threshold
# differ by at least MIN_DEVIATION standard errors and a factor of MIN_RATIO.
MIN_EXAMPLES = 2
MIN_DEVIATION = 3.0
MIN_RATIO = 1.5
PRIOR_WIDTH = 2.0
# A word is considered abusive if it is at least this many times as frequent in higher grades as in lower ones.
ABUSIVE_RATIO = 30

_SCORES_SCHEMA = (
    "expected_severity double, grade long, toxic_probability double, toxic boolean"
)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _distinct_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows.astype(np.int64) << 32 | term_ids)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices, term ids and vocabulary of a sparse document-term matrix. Stems end in ``*``."""
    rows, words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    words = words.dictionary_encode()
    rows, word_ids = _distinct_pairs(rows, words.indices.to_numpy())
    prefixes = [
        pc.utf8_slice_codeunits(words.dictionary, 0, length) for length in STEM_LENGTHS
    ]
    stems = pa.concat_arrays(prefixes).dictionary_encode()
    stem_ids = (
        len(words.dictionary)
        + stems.indices.to_numpy().reshape(len(prefixes), -1)[:, word_ids]
    )
    terms = pa.concat_arrays(
        [words.dictionary, pc.binary_join_element_wise(stems.dictionary, "*", "")]
    )
    return (
        *_distinct_pairs(
            np.tile(rows, 1 + len(prefixes)), np.append(word_ids, stem_ids)
        ),
        terms,
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    rows, term_ids, terms = _features(texts)
    return as_lists(rows, terms.take(term_ids), len(texts))


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per term, ascending ``grades`` and a threshold between adjacent grades."""

    terms: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        rows, term_ids, terms = _features(texts)
        weights = np.append(self.weights, 0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]
        scores = np.bincount(rows, weights[term_ids], len(texts))
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probs = self.probabilities(texts)
        median_grade = self.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
        return as_struct(
            expected_severity=probs @ self.grades,
            grade=median_grade,
            toxic_probability=probs[:, self.grades > 0].sum(axis=1).clip(0, 1),
            toxic=median_grade > 0,
        )


def _select_informative_terms(examples: DataFrame, ranks: np.ndarray) -> pa.Table:
    """Return each ``term`` that discriminates between grades, with its ``log_ratio``.

    This is the log of the smoothed ratio of the term's rates above and below its most discriminative threshold. It
    scales the prior on the term's weight, so that common words stay near zero in long texts (Wang and Manning, 2012).
    """
    n_examples, n = len(ranks), F.count("*")

    def compute_split_stats(rank: int) -> Column:
        n_high = int((ranks > rank).sum())
        hits_high = F.count_if(F.col("rank") > rank)
        p_high = n_high / n_examples
        deviation = F.try_divide(
            F.abs(hits_high - n * p_high),
            F.sqrt(n * (1 - n / n_examples) * p_high * (1 - p_high)),
        )
        ratio = (hits_high / n_high + 1 / n_examples) / (
            (n - hits_high) / (n_examples - n_high) + 1 / n_examples
        )
        return F.struct(deviation.alias("deviation"), F.log(ratio).alias("log_ratio"))

    best_split = F.array_max(F.array(*map(compute_split_stats, range(ranks.max()))))
    terms = (
        examples.select("rank", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(best_split.alias("clearest"), n.alias("n"))
        .select("term", "n", "clearest.*")
        .filter(
            f"n >= {MIN_EXAMPLES} AND deviation >= {MIN_DEVIATION} AND abs(log_ratio) >= ln({MIN_RATIO})"
        )
    )
    return terms.select("term", "log_ratio").toArrow().sort_by("term")


def _build_design_matrix(
    examples: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the sparse example-term matrix, with rows ordered by example id."""

    def encode_terms(term_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(term_lists.flatten(), terms)
        return as_lists(
            pc.list_parent_indices(term_lists).filter(indices.is_valid()),
            indices.drop_null(),
            len(term_lists),
        )

    with limit_batch_size(examples.sparkSession):
        encoded = examples.select(
            "example", F.arrow_udf(encode_terms, "array<int>")("terms").alias("numbers")
        ).toArrow()
    term_ids = encoded.sort_by("example")["numbers"].combine_chunks()
    return pc.list_parent_indices(
        term_ids
    ).to_numpy(), term_ids.flatten().to_numpy().astype(np.intp)


def _fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    scales: np.ndarray,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP weights and thresholds for a sparse binary matrix, under normal priors with the given scales."""
    n_thresholds = int(ranks.max())

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, and the first threshold followed by the non-negative gaps between thresholds."""
        return params[n_thresholds:] * scales, np.append(
            params[0], np.exp(params[1:n_thresholds].clip(max=50))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        bounds = np.concatenate([[-np.inf], gaps.cumsum(), [np.inf]])
        scores = np.bincount(rows, weights[columns], len(ranks))
        lower = bounds[ranks] - scores
        upper = bounds[ranks + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_lower = sample_weights * (_sigmoid(lower) + (1 - gap_factor) / gap_factor)
        grad_upper = -sample_weights * (
            _sigmoid(-upper) + (1 - gap_factor) / gap_factor
        )
        grad_bounds = np.bincount(ranks, grad_lower, len(bounds)) + np.bincount(
            ranks + 1, grad_upper, len(bounds)
        )
        grad_gaps = grad_bounds[-2:0:-1].cumsum()[::-1] * np.append(1, gaps[1:])
        raw_weights = params[n_thresholds:]
        grad_weights = raw_weights - scales * np.bincount(
            columns, (grad_lower + grad_upper)[rows], len(scales)
        )
        return sample_weights @ losses + raw_weights @ raw_weights / 2, np.append(
            grad_gaps, grad_weights
        )

    weights, gaps = unpack_params(
        minimize(loss_and_gradient, np.zeros(n_thresholds + len(scales)))
    )
    return weights, gaps.cumsum()


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_grade: int = MAX_EXAMPLES_PER_GRADE,
    escalate_at: Sequence[int] = (),
) -> SeverityModel:
    """Fit a model on ``labels`` with ``doc_id`` and an integer ``grade`` (0 is harmless, higher is more severe).

    At most ``max_examples_per_grade`` documents are sampled per grade, weighted to represent the full class.
    Binary labels can be refined into severity grades: a non-harmless example moves up one grade
    for each threshold in ``escalate_at`` that its count of distinct abusive words reaches.

    Labels with nulls or no matching document are ignored, and duplicate labels resolve to the highest grade.
    A model trained on a single grade always predicts it, and one trained on no examples predicts 0.
    """
    doc_grades = (
        labels.dropna(subset=["doc_id"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
    )
    sampled_labels, class_counts = sample_per_class(
        doc_grades, "grade", max_examples_per_grade, ["doc_id"]
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    term_lists = map_text_chunks(partial(map, _extract_terms), "array<string>").alias(
        "terms"
    )

    with temporary_table(
        texts.select(F.col("doc_id").alias("example"), "grade", term_lists)
    ) as examples:
        targets = examples.select("example", "grade").toArrow().sort_by("example")
        grades, ranks, n_sampled = np.unique(
            targets["grade"].to_numpy(), return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            constant_grade = grades if len(grades) else np.zeros(1, np.int64)
            return SeverityModel(
                pa.array([], pa.string()), np.empty(0), constant_grade, np.empty(0)
            )
        rank = (
            F.array_position(F.lit(grades.tolist()).cast("array<long>"), F.col("grade"))
            - 1
        )
        selected_terms = _select_informative_terms(
            examples.withColumn("rank", rank), ranks
        )
        terms = selected_terms["term"].combine_chunks()
        log_ratios = selected_terms["log_ratio"].to_numpy()
        rows, columns = _build_design_matrix(examples, terms)

    class_weights = np.array(
        [max(1.0, class_counts[grade] / max_examples_per_grade) for grade in grades]
    )
    sample_weights = (class_weights * len(ranks) / (class_weights @ n_sampled))[ranks]

    is_abusive = (log_ratios >= np.log(ABUSIVE_RATIO)) & ~pc.ends_with(
        selected_terms["term"], "*"
    ).to_numpy()
    grade_increments = np.searchsorted(
        sorted(escalate_at), np.bincount(rows, is_abusive[columns], len(ranks)), "right"
    )
    grades, ranks = np.unique(
        grades[ranks] + grade_increments * (grades[ranks] > 0), return_inverse=True
    )

    prior_scales = PRIOR_WIDTH * np.abs(log_ratios)
    weights, thresholds = _fit_cumulative_link(
        rows, columns, prior_scales, ranks, sample_weights
    )
    return SeverityModel(terms, weights, grades, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, the ``toxic_probability`` of a grade above 0, and ``toxic``.

    Rows are scored independently, without a shuffle, so null and duplicate ids do not affect the result.
    For a text with no known terms, the thresholds alone determine the probabilities. Ties go to the lower grade.
    """
    return with_fields(
        docs, map_text_chunks(partial(map, model.predict), _SCORES_SCHEMA)
    )
