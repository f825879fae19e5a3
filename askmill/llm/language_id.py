"""Span-level language identification.

Each word's script determines its candidate languages, which are scored with character n-grams.
Viterbi decoding then finds the best label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import (
    MemoizedFunction,
    as_lists,
    as_struct,
    chunk_texts,
    split_texts,
    is_space,
    map_text_chunks,
    offsets_to_parent_indices,
    run_starts,
    text_bytes,
)
from askmill.llm.frames import sample_per_class, whole_text, with_fields

UNDETERMINED = "und"
MAX_EXAMPLES_PER_LANGUAGE = 2000
GRAM_LETTERS = 4
FEATURE_BITS = 17
# Minimum fraction of a language's training words that must be in a script for it to count as using that script.
MIN_SCRIPT_SHARE = 0.01
# In nats. Per-word evidence against a language is capped so an isolated name or loanword cannot trigger a switch.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 8.0
MIN_SCORE = 0.4

# Inclusive Unicode code point ranges per script. All remaining letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER, _OTHER_SCRIPT = 0, 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_N_FEATURES = 1 << FEATURE_BITS
_EXCLUDED_SCORE = -1e4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Memory per word grows with the number of languages, so both limits are divided by the language count.
_TEXT_BYTES_BUDGET = 12 << 20
_MAX_CACHED_SCORES = 1 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    scripts = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return scripts * np.char.isalpha(
        np.arange(len(scripts), dtype=np.uint32).view("U1")
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    spaces = is_space(data)
    return np.roll(spaces, 1) & ~spaces


class _NormalizedWords:
    """Space-padded words as lowercase code points. Runs of anything but letters and marks collapse to one space."""

    def __init__(self, words: pa.Array, script_table: np.ndarray):
        padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
        normalized = pc.replace_substring_regex(padded, r"[\pP\pS\pN\pZ\pC]+", " ")
        self.points = np.frombuffer(
            text_bytes(normalized)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = np.append(0, pc.utf8_length(normalized).to_numpy().cumsum())
        self.starts = offsets[:-1]
        self.word_of = offsets_to_parent_indices(offsets)
        scripts = script_table[self.points]
        self.n_letters = np.add.reduceat(
            scripts != _NO_LETTER, self.starts, dtype=np.int64
        )
        # Latin letters appear in words of every script, so a mixed-script word takes the highest script id.
        self.scripts = np.maximum.reduceat(scripts, self.starts)

    def features(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the feature index of the n-gram ending at each position, or -1 if none."""
        offset_in_word = np.arange(len(self.points)) - self.starts[self.word_of]
        hashes = np.zeros(len(self.points), np.uint64)
        for length in range(1, GRAM_LETTERS + 1):
            hashes = (np.roll(hashes, 1) + self.points) * _ODD_MULTIPLIER
            is_valid = (
                offset_in_word >= length - 1 if length > 1 else self.points != ord(" ")
            )
            yield np.where(
                is_valid, (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), -1
            )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, log_prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path for each sequence of ``scores`` rows delimited by ``offsets``.

    All sequences are decoded as one batch. Ties are broken in favour of not switching labels.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()

    # Score of the best path ending in each label at each word, relative to the best path at that word.
    path_scores = np.empty_like(scores)
    prev_scores = np.tile(log_prior, (len(starts), 1))
    for step, n in enumerate(n_active):
        rows = starts[:n] + step
        totals = prev_scores[:n] + scores[rows]
        path_scores[rows] = totals = totals - totals.max(axis=1, keepdims=True)
        prev_scores = np.maximum(totals, -penalty)

    labels = path_scores.argmax(axis=1)
    for step in range(len(n_active) - 1, 0, -1):
        rows = starts[: n_active[step]] + (step - 1)
        next_labels = labels[rows + 1]
        labels[rows] = np.where(
            path_scores[rows, next_labels] >= -penalty, next_labels, labels[rows]
        )
    return labels


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding each language's log prior, n-gram log probabilities and scripts."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def _score_words(self, words: pa.Array, script_table: np.ndarray) -> pa.StructArray:
        normalized = _NormalizedWords(words, script_table)
        position_scores = sum(
            self.log_probabilities.take(features, axis=0)
            for features in normalized.features()
        )
        candidates = self.uses_script[normalized.scripts]
        # Average over n-gram lengths, since their evidence is highly correlated.
        scores = np.add.reduceat(position_scores, normalized.starts) / GRAM_LETTERS
        best = np.where(candidates, scores, scores.min(initial=0)).max(
            axis=1, keepdims=True
        )
        is_scorable = candidates.any(axis=1)
        scores = (
            np.where(
                candidates,
                np.maximum(scores - best, -MAX_WORD_EVIDENCE),
                _EXCLUDED_SCORE,
            )
            * is_scorable[:, None]
        )
        rows = pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), len(self.languages)
        )
        return as_struct(
            scores=rows,
            n_letters=normalized.n_letters.astype(np.int32),
            readable=is_scorable.astype(np.int8),
        )

    def _predict_chunk(
        self, texts: pa.Array, score_words: MemoizedFunction, penalty: float
    ) -> pa.StructArray:
        words, offsets = split_texts(texts, _word_starts)
        scored = score_words(words)
        text_indices = offsets_to_parent_indices(offsets)
        n_languages = len(self.languages)
        scores = scored.field("scores").flatten().to_numpy().reshape(-1, n_languages)
        n_letters = scored.field("n_letters").to_numpy()
        is_scorable = scored.field("readable").to_numpy()
        labels = viterbi_decode(scores, offsets, self.log_prior, penalty)

        span_starts = np.flatnonzero(run_starts(text_indices) | run_starts(labels))
        span_text = text_indices[span_starts]
        span_label = labels[span_starts]
        lang_letters = np.zeros((len(texts), n_languages))
        np.add.at(
            lang_letters,
            (span_text, span_label),
            np.add.reduceat(n_letters * is_scorable, span_starts, dtype=float),
        )
        top_lang = lang_letters.argmax(axis=1)
        total_letters = np.bincount(text_indices, n_letters, len(texts))
        logits = np.tile(self.log_prior.astype(float), (len(texts), 1))
        is_top_lang = span_label == top_lang[span_text]
        np.add.at(
            logits,
            span_text[is_top_lang],
            np.add.reduceat(scores, span_starts, dtype=float)[is_top_lang],
        )
        confidence = np.exp(
            logits[np.arange(len(texts)), top_lang]
            - np.logaddexp.reduce(logits, axis=1)
        )

        names = pa.array([*self.languages, UNDETERMINED])
        positions = np.append(0, pc.utf8_length(words).to_numpy().cumsum())
        text_starts = positions[offsets[span_text]]
        bounds = positions[np.append(span_starts, len(words))]
        spans = as_struct(
            start=bounds[:-1] - text_starts,
            end=bounds[1:] - text_starts,
            lang=names.take(span_label),
        )
        has_letters = total_letters[span_text] > 0
        return as_struct(
            lang_pred=names.take(np.where(total_letters > 0, top_lang, n_languages)),
            score=confidence * lang_letters.max(axis=1) / np.maximum(total_letters, 1),
            spans=as_lists(
                span_text[has_letters], spans.filter(has_letters), len(texts)
            ),
        )

    def predict(
        self, batches: Iterator[pa.Array], penalty: float = SWITCH_PENALTY
    ) -> Iterator[pa.StructArray]:
        table = _script_table()
        score_words = MemoizedFunction(
            lambda words: self._score_words(words, table),
            _MAX_CACHED_SCORES // len(self.languages),
        )
        return (self._predict_chunk(texts, score_words, penalty) for texts in batches)


def _count_features(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's n-gram feature counts, followed by its word counts per script."""
    script_table = None
    for batch in examples:
        script_table = _script_table() if script_table is None else script_table
        for lang in batch["lang"].unique():
            ngram_counts = np.zeros(_N_FEATURES + 1)
            script_counts = np.zeros(_N_SCRIPTS)
            for texts in chunk_texts(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                words, counts = (
                    split_texts(texts, _word_starts)[0].value_counts().flatten()
                )
                normalized = _NormalizedWords(words, script_table)
                counts = counts.to_numpy()
                script_counts += np.bincount(normalized.scripts, counts, _N_SCRIPTS)
                for features in normalized.features():
                    ngram_counts += np.bincount(
                        features + 1, counts[normalized.word_of], len(ngram_counts)
                    )
            totals = np.append(ngram_counts[1:], script_counts)
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "feature": nonzero,
                    "count": totals[nonzero],
                }
            )


def fit_language_model(
    docs: DataFrame, max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on the full ``text`` of at most ``max_examples_per_language`` documents per non-null ``lang``.

    Supports up to 256 languages, at half a megabyte each. With no labelled documents, it only predicts ``und``.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string"))
    examples, sizes = sample_per_class(
        labelled, "lang", max_examples_per_language, ["doc_id", "text"]
    )
    sizes = sizes or {UNDETERMINED: 1}
    languages = tuple(sorted(sizes, key=sizes.get, reverse=True))
    examples = examples.select("lang", whole_text().alias("text"))
    feature_counts = examples.mapInArrow(
        _count_features, "lang string, feature long, count double"
    )
    feature_counts = (
        feature_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    counts = np.zeros((_N_FEATURES + _N_SCRIPTS, len(languages)), np.float32)
    lang_indices = pc.index_in(feature_counts["lang"], pa.array(languages)).to_numpy()
    counts[feature_counts["feature"].to_numpy(), lang_indices] = feature_counts[
        "count"
    ].to_numpy()
    counts[_N_FEATURES + _NO_LETTER] = 0
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_N_FEATURES])
    )
    # Smooth towards the mean across languages so that unseen n-grams do not favour any one language.
    smoothed = np.log(
        0.995 * ngram_freqs + 0.005 * ngram_freqs.mean(axis=1, keepdims=True) + 1e-9
    )
    log_prior = np.log([sizes[lang] / sizes[languages[0]] for lang in languages]).clip(
        min=-MAX_WORD_EVIDENCE / 2
    )
    padding_row = np.zeros((1, len(languages)), np.float32)
    return LanguageModel(
        languages,
        log_prior.astype(np.float32),
        np.vstack([smoothed, padding_row]),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def _prediction(model: LanguageModel, switch_penalty: float) -> Column:
    chunk_bytes = _TEXT_BYTES_BUDGET // max(4, len(model.languages))
    return map_text_chunks(
        lambda batches: model.predict(batches, switch_penalty),
        _PREDICTION_SCHEMA,
        chunk_bytes,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and contiguous ``spans`` covering each text (code point offsets, end exclusive).

    ``lang_pred`` is the language whose spans have the most letters; ties go to the one with more training
    documents. ``score`` is its fraction of the letters times the probability that those spans are in that
    language, so it is 0 for a script that no trained language uses. A null text or one without letters gets
    ``und``, score 0 and no spans. Words without letters between two spans are assigned to the later span.
    Only ``text`` is read, row by row and without a shuffle, so null and duplicate ids have no effect.
    """
    return with_fields(docs, _prediction(model, switch_penalty))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter to rows scoring at least ``min_score`` for a ``wanted`` language (default: any trained language)."""
    prediction = _prediction(model, SWITCH_PENALTY)
    wanted = sorted(set(model.languages) - {UNDETERMINED} if wanted is None else wanted)
    return docs.filter(
        prediction["lang_pred"].isin(wanted) & (prediction["score"] >= min_score)
    )
