"""Test the ordinal severity model on held-out documents. Placeholder words stand in for abusive language."""

import random

import numpy as np
import pytest

from askmill.llm import queries
from askmill.llm.optimize import minimize
from askmill.llm.toxicity import fit_severity_model, score_severity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    create_numbered_documents,
    create_edge_case_documents,
    random_words,
)
from tests.support import data_dir, create_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, grade int"
MARKER_WORDS_BY_GRADE = {0: [], 1: ["grumble"], 2: ["snarl"], 5: ["roaring", "snarl"]}


def generate_graded_text(rng, vocabulary, grade):
    return " ".join(
        rng.choices(vocabulary, k=rng.randint(5, 80)) + MARKER_WORDS_BY_GRADE[grade]
    )


def test_learns_four_ordinal_grades_from_capped_sample(spark):
    rng = random.Random(0)
    vocabulary = random_words(rng, 400)
    grades = rng.choices(list(MARKER_WORDS_BY_GRADE), [10, 3, 2, 1], k=1200)
    docs = create_numbered_documents(
        spark, [generate_graded_text(rng, vocabulary, grade) for grade in grades]
    )
    model = fit_severity_model(
        docs,
        create_df(spark, LABEL_SCHEMA, list(enumerate(grades))[:900]),
        max_examples_per_grade=150,
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )

    scored_df = score_severity(docs.where("doc_id >= 900"), model)
    predictions = collect_sorted_tuples(
        scored_df, "doc_id", "grade", "toxic", "expected_severity"
    )
    assert [row[1:3] for row in predictions] == [
        (grade, grade > 0) for grade in grades[900:]
    ]
    assert [row[3] for row in predictions] == pytest.approx(grades[900:], abs=0.5)


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = queries.fit_toxicity_model(docs, labels.where("doc_id % 4 > 0"))
    assert model.grades.tolist() == [0, 1, 2]
    test_df = docs.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    y_true, y_pred = np.array(
        collect_sorted_tuples(score_severity(test_df, model), "truth", "toxic")
    ).T
    assert y_pred[y_true].mean() >= 0.85 and y_pred[~y_true].mean() <= 0.01


def test_query_scores_every_document(spark):
    scores = queries.toxicity_scores(spark, data_dir("sf0.001")).toPandas()
    assert sorted(scores.doc_id) == list(range(200)) and scores.toxic.any()
    assert (scores.toxic == (scores.toxic_probability > 0.5)).all()


def test_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(
        spark,
        [(100 + n, ["calm", "SNARL!"][n % 4 == 0], None, None) for n in range(80)],
    )
    labels = [(100 + n, int(n % 4 == 0)) for n in range(80)] + [
        (100, 0),
        (None, 1),
        (2, 0),
        (3, None),
        (6, 0),
        (99, 1),
    ]
    scored_df = score_severity(
        docs, fit_severity_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    rows = collect_sorted_tuples(scored_df, "doc_id", "grade")
    assert len(rows) == len(EDGE_CASE_ROWS) + 80
    assert [doc_id for doc_id, grade in rows if grade] == list(range(100, 180, 4))


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 3)], 3), ([(1, 0), (3, 1)], 0.5)]
)
def test_uninformative_labels_yield_constant_prediction(spark, labels, severity):
    docs = create_documents(spark, EDGE_CASE_ROWS[:4])
    model = fit_severity_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert (
        collect_sorted_tuples(score_severity(docs, model), "expected_severity")
        == [pytest.approx((severity,))] * 4
    )
    assert (
        collect_sorted_tuples(score_severity(create_documents(spark, []), model)) == []
    )


def test_minimize_warns_when_not_converged():
    def quadratic_objective(point):
        return (point - 50) @ (point - 50), 2 * (point - 50)

    assert minimize(quadratic_objective, np.zeros(3)) == pytest.approx([50] * 3)
    with pytest.warns(RuntimeWarning, match="not converged"):
        minimize(quadratic_objective, np.zeros(3), max_steps=1)
