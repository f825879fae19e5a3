"""Test language identification: Viterbi against brute force, held-out accuracy, and mixed-language spans."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from askmill.llm import queries
from askmill.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_numbered_documents,
    create_edge_case_documents,
    random_words,
    sample_rows,
)
from tests.support import data_dir, collect_sorted_tuples

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "aeiklmnp", "bb": "eoustvwz", "cyrillic": "абвгдежз"}


def generate_text(lang, n_words, seed=0):
    return " ".join(random_words(random.Random(seed), n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 60, seed=n + 1), lang, None)
        for n, lang in enumerate([*ALPHABETS, "aa"] * 30)
    ]
    return fit_language_model(
        create_documents(spark, rows), max_examples_per_language=20
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    offsets = np.append(0, rng.integers(0, 7, 60).cumsum())
    prior = rng.normal(size=3)
    scores = rng.normal(size=(offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, prior, penalty=0.8)
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        path_scores = prior[paths[:, 0]] + scores[np.arange(start, stop), paths].sum(
            axis=1
        )
        path_scores -= 0.8 * (np.diff(paths) != 0).sum(axis=1)
        assert labels[start:stop].tolist() == paths[path_scores.argmax()].tolist()


def test_held_out_accuracy_on_sample_data(spark):
    expected_langs = dict(sample_rows("documents", "doc_id", "lang"))
    rows = collect_sorted_tuples(queries.document_languages(spark, data_dir("sf0.01")))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(expected_langs)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                lang == expected_langs[doc_id]
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        >= 0.97
    )


def test_spans_split_on_language_and_script_changes_but_ignore_loanwords(spark, model):
    text_with_loanword = f"🙂 {generate_text('aa', 20)} {generate_text('bb', 1)}, 1999: {generate_text('aa', 20)}. "
    segments = [
        (text_with_loanword, "aa"),
        (generate_text("bb", 10) + "\n", "bb"),
        ("где ", "cyrillic"),
        (generate_text("aa", 9), "aa"),
    ]
    text = "".join(segment for segment, _ in segments)
    (row,) = identify_languages(
        create_numbered_documents(spark, [text]), model
    ).collect()
    assert [(text[start:end], lang) for start, end, lang in row.spans] == segments
    letter_counts = [sum(map(str.isalpha, segment)) for segment, _ in segments]
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx((letter_counts[0] + letter_counts[3]) / sum(letter_counts)),
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = create_numbered_documents(
        spark,
        [
            None,
            "",
            "12 🙂 ?!",
            "日本語の文",
            generate_text("bb", 5),
            generate_text("cyrillic", 5),
        ],
    )
    predictions = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:4]] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 0),
    ]
    assert collect_sorted_tuples(keep_languages(docs, model), "doc_id") == [(4,), (5,)]
    assert collect_sorted_tuples(
        keep_languages(docs, model, wanted=["bb"]), "doc_id"
    ) == [(4,)]


def test_fit_and_predict_handle_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    predictions = collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)), "doc_id", "lang_pred"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert dict(predictions) == {
        doc_id: lang if (text or "").strip() else "und"
        for doc_id, text, lang, _ in EDGE_CASE_ROWS
    }


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_language_model(create_documents(spark, []))
    assert collect_sorted_tuples(
        identify_languages(
            create_numbered_documents(spark, ["some words"]), untrained_model
        ),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        collect_sorted_tuples(identify_languages(create_documents(spark, []), model))
        == []
    )
