"""Test PII detection: the rules against reference regexes, and the CRF against brute force and held-out texts.

All addresses, numbers, names and keys here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from askmill.llm import pii, queries
from askmill.llm.pii_labels import generate_surrogate, weak_labels
from askmill.llm.pii_rules import rule_spans
from askmill.llm.pii_segments import find_candidate_regions
from askmill.llm.semi_crf import Lattice, SemiCrf
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_numbered_documents,
    create_edge_case_documents,
    sample_rows,
)
from tests.support import data_dir, collect_sorted_tuples


def plain_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(match):
        weighted = [
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(match)[::-1])
        ]
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = [
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        weak_labels(queries.read_documents(spark, data_dir("sf0.001")))
    )


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"a_@.- +(0é",
        "1.",
        "255",
        "256",
        "007.",
        "b.c",
        "x@y.z",
        "4242",
        "4242 4242",
        "+1 23",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    expected = list(map(plain_spans, texts))
    assert list(map(rule_spans, texts)) == expected
    assert len({kind for spans in expected for kind, _, _ in spans}) == 4


def test_rules_avoid_quadratic_time_on_repeated_characters():
    assert (
        rule_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1 +1" + " " * 10**6) == []
    )


def enumerate_segmentations(n_tokens, candidates, start=0):
    """Return all segmentations of the tokens, each as a list of (start, end, label) tuples."""
    if start == n_tokens:
        return [[]]
    first_segments = [(start, start + 1, 0)] + [
        (*span, label) for span in candidates if span[0] == start for label in (1, 2)
    ]
    return [
        [first, *rest]
        for first in first_segments
        for rest in enumerate_segmentations(n_tokens, candidates, first[1])
    ]


def reference_score(segmentation, candidates, weights, transitions):
    labels = [0] + [label for *_, label in segmentation]
    emission_score = sum(
        weights[candidates.index((start, end)), label - 1]
        for start, end, label in segmentation
        if label
    )
    return emission_score + transitions[labels[:-1], labels[1:]].sum()


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_loss_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [(0, 1), (0, 2), (1, 3), (2, 3), (0, 4), (3, 5), (4, 5), (5, 7)]
    weights = rng.normal(size=(len(spans), 2))
    transitions = rng.normal(size=(3, 3))
    segmentations = enumerate_segmentations(7, spans)
    ground_truth = [(0, 1, 0), (1, 3, 2), (3, 5, 1), (5, 6, 0), (6, 7, 0)]

    def reference_loss(*parameters):
        scores = [
            reference_score(segmentation, spans, *parameters)
            for segmentation in segmentations
        ]
        return np.logaddexp.reduce(scores) - reference_score(
            ground_truth, spans, *parameters
        )

    crf = SemiCrf(
        {str(span): row for row, span in enumerate(spans)},
        np.vstack([weights, [0, 0]]),
        transitions,
    )
    candidates_by_end = [
        [(span[0], [str(span), "unknown"]) for span in spans if span[1] == end]
        for end in range(1, 8)
    ]
    best_segmentation = max(
        segmentations,
        key=lambda segmentation: reference_score(
            segmentation, spans, weights, transitions
        ),
    )
    assert crf.decode(7, candidates_by_end) == [
        segment for segment in best_segmentation if segment[2]
    ]

    labels = {(start, end): label for start, end, label in ground_truth}
    candidates = [
        {"start": s[0], "end": s[1], "label": labels.get(s, 0), "features": [str(s)]}
        for s in spans
    ]
    examples = pa.Table.from_pylist([{"n_tokens": 7, "candidates": candidates}] * 2)
    loss, *gradients = Lattice(examples, 3).loss(weights, transitions)
    perturbations = [1e-6 * rng.normal(size=gradient.shape) for gradient in gradients]
    loss_delta = reference_loss(
        weights + perturbations[0], transitions + perturbations[1]
    ) - reference_loss(weights, transitions)
    assert loss == pytest.approx(2 * reference_loss(weights, transitions))
    assert sum(map(np.vdot, gradients, perturbations)) == pytest.approx(
        2 * loss_delta, rel=1e-3
    )


def test_exact_match_accuracy_on_held_out_surrogates(model):
    rng = random.Random(12345)
    examples = [
        generate_surrogate("please see our new offer today".split(), rng)
        for _ in range(600)
    ]
    assert (
        np.mean(
            [list(pii.predict_spans(text, model)) == spans for text, spans in examples]
        )
        >= 0.95
    )


def test_model_masks_pii_missed_by_rules_and_preserves_non_pii(spark, model):
    cases = {
        "🙂 Call (415) 555-2671 or mail jane.roe [at] example [dot] org": "🙂 Call [PHONE] or mail [EMAIL]",
        "Ask Dr. Maria Okafor, api_key=AbC123xyz789QWErty456uioP0": "Ask Dr. [NAME], api_key=[SECRET]",
        "both +1 (487) 555-7209 4111111111111111 and 10.0.0.1@b.org": "both [PHONE] [CARD] and [EMAIL]",
        "On 2024-05-17 version 3.2.1 of the General Public License reached 1,200 people. New York waits.": None,
    }
    masked_rows = collect_sorted_tuples(
        pii.mask_personal_data(create_numbered_documents(spark, list(cases)), model),
        "doc_id",
        "text",
    )
    assert [text for _, text in masked_rows] == [
        expected or text for text, expected in cases.items()
    ]


def test_name_and_email_variants_are_fully_masked(spark, model):
    # These names and addresses are synthetic test data.
    cases = {
        "ask Dr. Okafor today": "ask Dr. [NAME] today",
        "ask Mr. Sean O'Brien today": "ask Mr. [NAME] today",
        "signed by JOHN SMITH today": "signed by [NAME] today",
        "ask Mr. John McDonald today": "ask Mr. [NAME] today",
        "ask Prof. Ana Maria Luisa Ortega Ruiz today": "ask Prof. [NAME] today",
        "mail jane[at]example[dot]org today": "mail [EMAIL] today",
    }
    masked_rows = collect_sorted_tuples(
        pii.mask_personal_data(create_numbered_documents(spark, list(cases)), model),
        "doc_id",
        "text",
    )
    assert [text for _, text in masked_rows] == list(cases.values())


def test_candidate_regions_cover_whole_words_and_avoid_quadratic_time():
    # These names and addresses are synthetic test data.
    for text in [
        "JOHN SMITH",
        "John McDonald",
        "al-Amin O’Neil",
        "Ida B. Roe",
        "jane (AT)example[dot] org",
    ]:
        assert [
            (region.starts[0], region.ends[-1])
            for region in find_candidate_regions(text)
        ] == [(0, len(text))]
    assert not list(find_candidate_regions(f"{'A' * 10**5} and {'A-' * 10**5}"))


def test_personal_data_query_includes_rule_spans_and_does_not_flag_clean_documents(
    spark,
):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    rows = collect_sorted_tuples(queries.personal_data(spark, data_dir("sf0.01")))
    assert [row[0] for row in rows] == sorted(texts) and any(
        "secret" in row[-1] for row in rows
    )
    for doc_id, *counts, digest, spans in rows:
        expected = [":".join(map(str, span)) for span in plain_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(",")) and (
            not spans or re.search("[0-9@]", texts[doc_id])
        )


def test_handles_edge_case_rows(spark, model):
    result_df = pii.find_personal_data(
        create_edge_case_documents(spark, [(None, "a@b.co", None, None)] * 2), model
    )
    assert (
        collect_sorted_tuples(result_df, "spans.kind")
        == [([],)] * len(EDGE_CASE_ROWS) + [(["email"],)] * 2
    )


def test_model_fit_on_empty_input_falls_back_to_rules(spark):
    untrained_model = pii.fit_pii_model(weak_labels(create_documents(spark, [])))
    result_df = pii.find_personal_data(
        create_numbered_documents(spark, ["1.2.3.4 555-123-4567"]), untrained_model
    )
    assert collect_sorted_tuples(result_df, "spans.kind") == [(["ip"],)]
    assert (
        collect_sorted_tuples(
            pii.find_personal_data(create_documents(spark, []), untrained_model)
        )
        == []
    )
