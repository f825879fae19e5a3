"""Test PPM and unigram scores against reference implementations that process each text symbol by symbol."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from askmill.llm import additive, ppm, queries
from askmill.llm.additive import score_texts
from askmill.llm.unigram import count_tokens, build_unigram_model
from askmill.session import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents,
    sort_rows,
    create_numbered_documents,
    create_edge_case_documents,
    sample_rows,
)
from tests.support import (
    data_dir,
    count_shuffled_rows,
    create_df,
    collect_sorted_tuples,
)

END_SYMBOL = 256


def count_ngrams(text, order):
    """Count the n-grams in a text, as tuples of ``order`` context symbols and the next symbol."""
    symbols = [END_SYMBOL] * order + list(ascii_lower(text).encode()) + [END_SYMBOL]
    return Counter(zip(*[symbols[offset:] for offset in range(order + 1)]))


def reference_ppm(training_texts, order):
    context_counts = defaultdict(Counter)
    ngram_counts = Counter()
    for text in training_texts:
        ngram_counts.update(count_ngrams(text, order))
    for ngram, count in ngram_counts.items():
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in context_counts[ngram[start:-1]].items()
                if symbol not in excluded
            }
            if ngram[-1] in counts:
                return (
                    escape_prob
                    * counts[ngram[-1]]
                    / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded.update(counts)
        return escape_prob / (257 - len(excluded))

    return lambda text: sum(
        count * math.log10(probability(ngram))
        for ngram, count in count_ngrams(text, order).items()
    )


def tokenize(text):
    return [*ascii_lower(text).encode().split(), None]


def reference_unigram(training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / denominator) for count in token_counts),
        )

    return score, counts.total()


def test_sample_scores_match_reference(spark):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    training_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    score_ppm, (score_unigram, n_tokens) = reference_ppm(
        training_texts, ppm.ORDER
    ), reference_unigram(training_texts)
    expected = [
        (
            n,
            held_out[n],
            *score_unigram(text)[:2],
            n_tokens,
            score_unigram(text)[2],
            score_ppm(text),
        )
        for n, text in rows
    ]
    actual = collect_sorted_tuples(
        queries.language_model_scores(spark, data_dir("sf0.001"))
    )
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_scores_edge_case_rows_with_few_broadcast_keys(spark, as_if_huge):
    training_texts = [text for _, text, *_ in EDGE_CASE_ROWS[:5]]
    training_texts += [
        "the end END line of one very long and repetitive document\n"
    ] * 9
    models = [
        build_unigram_model(
            count_tokens(create_numbered_documents(spark, training_texts))
        )
    ]
    models.append(
        ppm.build_ppm_model(
            ppm.count_byte_ngrams(create_numbered_documents(spark, training_texts), 2),
            2,
        )
    )
    score_ppm, (score_unigram, _) = reference_ppm(training_texts, 2), reference_unigram(
        training_texts
    )
    actual = collect_sorted_tuples(
        score_texts(create_edge_case_documents(spark), models, broadcast_keys=70)
    )
    expected = sort_rows(
        [
            (doc_id, *score_unigram(text), score_ppm(text))
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ]
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_rare_key_occurrences_are_not_shuffled_individually(spark):
    texts = ["".join(random.Random(n).choices("abcd ", k=5000)) for n in range(40)]
    docs = create_numbered_documents(spark, texts)
    score_ppm = reference_ppm(texts, 3)
    actual = []
    model = ppm.build_ppm_model(ppm.count_byte_ngrams(docs, 3), 3)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        n_shuffled = count_shuffled_rows(
            spark,
            lambda: actual.extend(
                collect_sorted_tuples(score_texts(docs, [model], broadcast_keys=0))
            ),
        )
    assert actual == [
        pytest.approx((n, score_ppm(text))) for n, text in enumerate(texts)
    ]
    assert 0 < n_shuffled < sum(map(len, texts)) / 50


def test_salts_hot_key_absent_from_training_data(spark, monkeypatch):
    monkeypatch.setattr(additive, "_KEYS_PER_SHARD", 100)
    monkeypatch.setattr(additive, "_KEYS_PER_TASK", 70)
    training_texts = ["a b b c", "c d"]
    texts = [f"{'new ' * 30}b word{n}" for n in range(20)]
    model, (score_unigram, _) = build_unigram_model(
        count_tokens(create_numbered_documents(spark, training_texts))
    ), reference_unigram(training_texts)
    rare_keys_df = create_df(
        spark, "key array<string>", [(text.split(),) for text in texts]
    )
    salt_bucket_counts = collect_sorted_tuples(
        spark.range(8)
        .toDF("shard")
        .select(additive._n_salt_buckets(model, rare_keys_df, len(texts), 8))
    )
    assert salt_bucket_counts == [(1,)] * 7 + [(6,)]
    actual = collect_sorted_tuples(
        score_texts(create_numbered_documents(spark, texts), [model], broadcast_keys=0)
    )
    assert actual == [
        pytest.approx((n, *score_unigram(text))) for n, text in enumerate(texts)
    ]


def test_counts_and_scores_all_keys_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(additive, "_SLOT_BITS", 2)
    monkeypatch.setattr(ppm, "_GRAMS_AT_ONCE", 50)
    texts = ["".join(random.Random(n).choices("ab\0é ", k=300)) for n in range(4)]
    docs, score_ppm, (score_unigram, _) = (
        create_numbered_documents(spark, texts),
        reference_ppm(texts, 2),
        reference_unigram(texts),
    )
    models = [
        build_unigram_model(count_tokens(docs)),
        ppm.build_ppm_model(ppm.count_byte_ngrams(docs, 2), 2),
    ]
    actual = collect_sorted_tuples(score_texts(docs, models))
    assert actual == [
        pytest.approx((n, *score_unigram(text), score_ppm(text)))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_probabilities_sum_to_one_for_each_context(spark, order):
    model = ppm.build_ppm_model(
        ppm.count_byte_ngrams(
            create_numbered_documents(spark, ["abracadabra", "cadabras", "bar"]), order
        ),
        order,
    )
    suffixes = [text[-order:] for text in (b"dabra", b"zzzar", b"?????")]
    contexts = [
        sum(byte << 9 * offset for offset, byte in enumerate(suffix[::-1]))
        for suffix in suffixes
    ]
    ngrams_df = create_df(
        spark,
        "key bigint",
        [(context << 9 | symbol,) for context in contexts for symbol in range(257)],
    )
    totals = Counter()
    for ngram, log_prob in collect_sorted_tuples(model.values_of(ngrams_df)):
        totals[ngram >> 9] += 10**log_prob
    assert list(totals.values()) == pytest.approx([1, 1, 1])


def test_empty_tables(spark):
    empty_df = create_documents(spark, [])
    models = [
        build_unigram_model(count_tokens(empty_df)),
        ppm.build_ppm_model(ppm.count_byte_ngrams(empty_df)),
    ]
    assert collect_sorted_tuples(
        score_texts(create_numbered_documents(spark, ["ab"]), models)
    ) == [pytest.approx((0, 2, 0, 0, -3 * math.log10(257)))]
    assert collect_sorted_tuples(score_texts(empty_df, models)) == []
