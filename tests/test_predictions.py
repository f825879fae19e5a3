"""Test predictive models for accuracy on held-out questions and for temporal data leakage."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from askmill.functions.times import WEEK, epoch_seconds
from askmill.ml import answerers, forecast, posting_model, predictions
from askmill.ml.answerers import fit_answerer_model, recommend_answerers, route
from askmill.ml.tag_suggestions import suggest_tags
from askmill.plans import sql
from askmill.sources.tables import read_table
from tests.support import (
    data_dir,
    run_sql,
    count_shuffled_rows,
    create_df,
    collect_sorted_tuples,
)

CUTOFF = epoch_seconds(predictions.CUTOFF)


@pytest.fixture(scope="module")
def questions(spark):
    return read_table(spark, data_dir("sf0.01"), "questions")


@pytest.fixture(scope="module")
def later_ids(questions):
    return [
        question_id
        for (question_id,) in collect_sorted_tuples(
            questions.where(F.col("creation_date") >= CUTOFF), "question_id"
        )
    ]


def sample(statement):
    return run_sql(data_dir("sf0.01"), sql.with_dependencies(statement)).to_pandas()


def pairwise_auc(pdf):
    pdf = pdf.dropna().astype({"answered": bool})
    pos_scores = pdf.probability[pdf.answered].to_numpy()
    neg_scores = pdf.probability[~pdf.answered].to_numpy()
    return (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2


def create_small_site(spark, holdout_outcome):
    """Create 40 training questions separable by title, one undated question and three edge-case holdout questions."""
    train_rows = [
        {
            "question_id": n,
            "creation_date": CUTOFF - 9000,
            "title": ["bad", "good"][n % 2],
            "tags": f"['t{n % 2}']",
        }
        | dict.fromkeys(["answer_count", "score", "view_count"], n % 2 * 9)
        for n in range(40)
    ]
    outcome_columns = [
        "answer_count",
        "score",
        "view_count",
        "favorite_count",
        "last_activity_date",
    ]
    outcome = dict.fromkeys(outcome_columns, holdout_outcome)
    texts = [{"title": "GOOD"}, {"title": "bad", "tags": "['cut"}, {}]
    holdout_rows = [
        {"question_id": 100 + n, "creation_date": CUTOFF} | text | outcome
        for n, text in enumerate(texts)
    ]
    return create_df(
        spark,
        "questions",
        [*train_rows, {"question_id": 99, "answer_count": 1}, *holdout_rows],
    )


def test_answer_model_outperforms_random_baseline(tmp_path, questions, later_ids):
    result = predictions.predict_answered(questions, str(tmp_path))
    pdf = result.rows.toPandas()
    assert sorted(pdf.question_id) == later_ids
    assert (
        pdf.probability.between(0, 1).all()
        and (pdf.predicted == (pdf.probability >= 0.5)).all()
    )
    assert (
        result.quality["auc"] == pytest.approx(pairwise_auc(pdf))
        and result.quality["auc"] >= 0.58
    )
    assert json.loads((tmp_path / "quality.json").read_text()) == result.quality


def test_holdout_outcomes_do_not_leak_into_probabilities(spark, tmp_path):
    unlabelled, labelled = (
        collect_sorted_tuples(
            predictions.predict_answered(
                create_small_site(spark, outcome), str(tmp_path)
            ).rows
        )
        for outcome in (None, 5)
    )
    assert [row[:2] for row in unlabelled] == [(100, None), (101, None), (102, None)]
    assert [row[2] for row in unlabelled] == [row[2] for row in labelled]
    assert labelled[0][2] > labelled[1][2]


def test_training_requires_labelled_data_but_allows_single_class(spark, tmp_path):
    questions_df = create_small_site(spark, None)
    with pytest.raises(ValueError, match="no labelled question"):
        predictions.predict_answered(
            questions_df.where("question_id >= 99"), str(tmp_path)
        )
    result_df = predictions.predict_answered(
        questions_df.withColumn("answer_count", F.lit(0)), str(tmp_path)
    ).rows
    assert collect_sorted_tuples(result_df, "probability") == [(0.0,)] * 3


def test_model_uses_asker_history_and_logs_non_convergence(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(posting_model, "MAX_ITERATIONS", 1)
    train_rows = [
        {
            "creation_date": 0,
            "owner_id": n % 2,
            "answer_count": n % 2,
            "title": f"t{n % 3}",
        }
        for n in range(40)
    ]
    holdout_rows = [
        {"creation_date": CUTOFF, "owner_id": owner} for owner in (0, None, 77, 1)
    ]
    questions_df = create_df(
        spark,
        "questions",
        [row | {"question_id": n} for n, row in enumerate(train_rows + holdout_rows)],
    )
    p_low, p_anonymous, p_new, p_high = (
        row[2]
        for row in collect_sorted_tuples(
            predictions.predict_answered(questions_df, str(tmp_path)).rows
        )
    )
    assert p_low < p_anonymous == p_new < p_high and "has not converged" in caplog.text


def test_answerer_hit_rate_is_near_or_above_baseline(
    spark, tmp_path, questions, later_ids
):
    result = recommend_answerers(
        questions, read_table(spark, data_dir("sf0.01"), "answer_posts"), str(tmp_path)
    )
    pdf = result.rows.toPandas().sort_values(["question_id", "place"])
    assert list(zip(pdf.question_id, pdf.place)) == [
        (n, rank) for n in later_ids for rank in range(1, 6)
    ]
    assert pdf.groupby("question_id").affinity.is_monotonic_decreasing.all()
    assert result.quality["hit_rate"] == pytest.approx(
        pdf.groupby("question_id").did_answer.any().mean()
    )
    assert result.quality["hit_rate"] >= 0.9 * result.quality["baseline_hit_rate"] > 0


def test_recommender_ranks_tag_expert_first_and_excludes_asker_without_leakage(
    spark, tmp_path
):
    train_rows = [(1, 0, "['a']", None), (2, 0, "['b']", None)]
    holdout_rows = [
        (3, CUTOFF, "['a']", None),
        (4, CUTOFF, "['a']", 7),
        (5, CUTOFF, "[", None),
        (6, None, "['a']", None),
    ]
    answer_rows = (
        [(1, 7, 9)] * 3
        + [(2, 8, 9)] * 4
        + [(1, None, 9), (3, 8, CUTOFF), (3, 9, CUTOFF)]
    )
    questions_df = create_df(
        spark,
        "question_id bigint, creation_date bigint, tags string, owner_id bigint",
        train_rows + holdout_rows,
    )
    schema = (
        "answer_id bigint, question_id bigint, owner_id bigint, creation_date bigint"
    )
    answers_df = create_df(
        spark, schema, [(n, *row) for n, row in enumerate(answer_rows)]
    )
    rows = collect_sorted_tuples(
        recommend_answerers(questions_df, answers_df, str(tmp_path)).rows.drop(
            "affinity"
        )
    )
    assert rows == [
        (3, 1, 7, False),
        (3, 2, 8, True),
        (4, 1, 8, False),
        (5, 1, 8, False),
        (5, 2, 7, False),
    ]


def test_user_with_best_total_score_ranks_first_without_topping_any_feature(spark):
    tags = ["a", "b", "c"]
    answer_rows = [
        (n, 100 * n + user) for n in range(3) for user in range(40) for _ in range(4)
    ]
    answer_rows += [(3, user) for _, user in set(answer_rows) for _ in range(6)] + [
        (n, 999) for n in range(3)
    ] * 3
    train_rows = [(n, 0, str([tag]), None) for n, tag in enumerate([*tags, "other"])]
    schema = "question_id bigint, creation_date bigint, tags string, owner_id bigint"
    answer_rows = [(n, *row) for n, row in enumerate(answer_rows)]
    answers_df = create_df(
        spark, "answer_id bigint, question_id bigint, owner_id bigint", answer_rows
    )
    experts_df = fit_answerer_model(create_df(spark, schema, train_rows), answers_df)
    routes_df = route(create_df(spark, schema, [(9, CUTOFF, str(tags), 1)]), experts_df)
    assert collect_sorted_tuples(routes_df, "place", "user_id") == [
        (1, 999),
        (2, 0),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_routing_matches_brute_force_scoring_including_ties(spark, tiny_blocks):
    counts = np.random.default_rng(0).integers(1, 5, size=(4, 300))
    features = ["any", "tag:t1", "tag:t2", "tag:t3"]
    shares = [
        (features[i], user, int(count) / 1024)
        for (i, user), count in np.ndenumerate(counts)
    ]
    question_rows, expected = [], []
    for n, tags in enumerate([[], [1], [2, 3], [1, 2, 3]] * 2):
        ranking = np.argsort(-counts[[0, *tags]].sum(axis=0), kind="stable").tolist()
        question_rows.append(
            (
                n,
                CUTOFF,
                str([f"t{tag}" for tag in tags]),
                ranking.pop(0) if n < 4 else None,
            )
        )
        expected += [(n, rank, user) for rank, user in enumerate(ranking[:5], 1)]
    questions_df = create_df(
        spark,
        "question_id bigint, creation_date bigint, tags string, owner_id bigint",
        question_rows,
    )
    routes_df = route(
        questions_df,
        create_df(spark, "cue string, user_id bigint, share double", shares),
    )
    assert (
        collect_sorted_tuples(routes_df, "question_id", "place", "user_id") == expected
    )


def test_deep_top_k_search_does_not_shuffle_candidates(spark):
    shares = [("tag:a", user, user / 1024) for user in range(400)]
    shares += [
        ("tag:b", user, (400 - user + (user == 200)) / 1024) for user in range(400)
    ]
    experts_df = create_df(spark, "cue string, user_id bigint, share double", shares)
    actual = []
    question_rows = [(n, CUTOFF, str(["a", "b", f"own{n}"]), 0) for n in range(200)]
    questions_df = create_df(
        spark,
        "question_id bigint, creation_date bigint, tags string, owner_id bigint",
        question_rows,
    )
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_tuples(route(questions_df, experts_df).drop("affinity"))
        ),
    )
    assert actual == [
        (n, rank, user)
        for n in range(200)
        for rank, user in enumerate([200, 1, 2, 3, 4], 1)
    ]
    assert 0 < n_shuffled < 10 * (len(question_rows) + len(shares))


@pytest.mark.parametrize("users_per_shard", [5, 40])
def test_routing_is_independent_of_shard_count(spark, monkeypatch, users_per_shard):
    monkeypatch.setattr(answerers, "_USERS_PER_SHARD", users_per_shard)
    monkeypatch.setattr(answerers, "_LOOKUPS_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 4, size=(9, 100)) * (
        rng.random((9, 100)) < 0.6 ** np.arange(9)[:, None]
    )
    features = ["any", *[f"tag:t{tag}" for tag in range(1, 9)]]
    shares = [
        (features[i], user, int(count) / 1024)
        for (i, user), count in np.ndenumerate(counts)
        if count
    ]
    question_rows, expected = [], []
    for n in range(60):
        tags = rng.permutation(8)[: n % 5] + 1
        ranking = np.argsort(-counts[[0, *tags]].sum(axis=0), kind="stable").tolist()
        question_rows.append(
            (n, CUTOFF, str([f"t{tag}" for tag in tags]), ranking.pop(n % 7))
        )
        expected += [(n, rank, user) for rank, user in enumerate(ranking[:5], 1)]
    questions_df = create_df(
        spark,
        "question_id bigint, creation_date bigint, tags string, owner_id bigint",
        question_rows + question_rows[:9],
    )
    routes_df = route(
        questions_df,
        create_df(spark, "cue string, user_id bigint, share double", shares),
    )
    assert collect_sorted_tuples(routes_df.drop("affinity")) == expected


def test_routing_returns_no_rows_without_questions_or_answerers(spark):
    questions_df = create_df(
        spark, "questions", [{"question_id": 1, "creation_date": CUTOFF}]
    )
    experts_df = create_df(
        spark, "cue string, user_id bigint, share double", [("any", 3, 0.5)]
    )
    assert (
        collect_sorted_tuples(route(questions_df.limit(0), experts_df))
        == collect_sorted_tuples(route(questions_df, experts_df.limit(0)))
        == []
    )


def test_backtest_metrics_match_saved_predictions(tmp_path, questions):
    monthly_metrics = (
        predictions.backtest_answered(questions, str(tmp_path))
        .toPandas()
        .set_index("month")
        .sort_index()
    )
    labels = sample("""-- uses: timed_questions
        SELECT date_trunc('month', created)::DATE AS month, answer_count > 0 AS answered
        FROM timed_questions""").dropna()
    for month, pdf in pd.read_parquet(tmp_path / "predictions").groupby("month"):
        y_train = labels.answered[labels.month < month]
        y_test = labels.answered[labels.month == month]
        brier = ((pdf.probability - pdf.answered) ** 2).mean()
        expected = [
            len(y_train),
            len(y_test),
            y_train.mean(),
            y_test.mean(),
            pairwise_auc(pdf),
            brier,
        ]
        assert monthly_metrics.loc[month].tolist() == pytest.approx(expected)
    assert monthly_metrics.index.tolist() == [
        date(2026, month, 1) for month in range(1, 6)
    ]
    assert monthly_metrics.auc.mean() >= 0.58


def test_backtest_skips_months_without_training_data_and_returns_null_auc_for_single_class(
    spark, tmp_path
):
    monthly_metrics = predictions.backtest_answered(
        create_small_site(spark, 1), str(tmp_path)
    )
    assert collect_sorted_tuples(monthly_metrics.drop("brier")) == [
        (date(2026, 3, 1), 40, 3, 0.5, 1.0, None)
    ]


def test_popularity_models_outperform_training_mean(tmp_path, questions, later_ids):
    result = predictions.predict_popularity(questions, str(tmp_path))
    for target, pdf in result.rows.toPandas().groupby("target"):
        metrics = result.quality[target]
        assert (
            sorted(pdf.question_id) == later_ids and np.isfinite(pdf.prediction).all()
        )
        assert metrics["rmse"] == pytest.approx(
            math.sqrt(((pdf.actual - pdf.prediction) ** 2).mean())
        )
        assert metrics["rmse"] <= 0.95 * metrics["baseline_rmse"]


def test_negative_views_become_null_but_negative_scores_are_valid(spark, tmp_path):
    result_df = predictions.predict_popularity(
        create_small_site(spark, -1), str(tmp_path)
    ).rows
    assert (
        collect_sorted_tuples(result_df, "target", "actual")
        == [("log_score", -math.log(2))] * 3 + [("log_views", None)] * 3
    )
    assert np.isfinite(collect_sorted_tuples(result_df, "prediction")).all()


def test_response_time_model_outperforms_training_mean(
    spark, tmp_path, questions, later_ids
):
    answers_df = read_table(spark, data_dir("sf0.01"), "answer_posts")
    result = predictions.predict_response_time(questions, answers_df, str(tmp_path))
    pdf = result.rows.toPandas()
    assert sorted(pdf.question_id) == later_ids and (pdf.predicted_log_wait >= 0).all()
    assert result.quality["rmse"] <= 0.98 * result.quality["baseline_rmse"]


def test_answers_at_or_after_cutoff_do_not_leak_into_predicted_response_time(
    spark, tmp_path
):
    early = [
        {
            "answer_id": n,
            "question_id": n,
            "creation_date": CUTOFF - 8990 + n % 2 * 5000,
        }
        for n in range(30)
    ]
    late = [
        {"answer_id": n, "question_id": n, "creation_date": CUTOFF}
        for n in (31, 32, 100)
    ]
    without_late, with_late = (
        collect_sorted_tuples(
            predictions.predict_response_time(
                create_small_site(spark, 0), answers_df, str(tmp_path)
            ).rows
        )
        for answers_df in (
            create_df(spark, "answer_posts", early),
            create_df(spark, "answer_posts", early + late),
        )
    )
    assert [row[2] for row in without_late] == [row[2] for row in with_late]
    assert [row[1] for row in with_late] == [0, None, None]


def test_tag_suggestions_meet_hit_rate_threshold(tmp_path, questions, later_ids):
    result = suggest_tags(questions, str(tmp_path))
    pdf = result.rows.toPandas().sort_values(["question_id", "place"])
    assert list(zip(pdf.question_id, pdf.place)) == [
        (n, rank) for n in later_ids for rank in (1, 2, 3)
    ]
    assert pdf.groupby("question_id").confidence.is_monotonic_decreasing.all()
    assert not pdf.duplicated(["question_id", "tag"]).any()
    true_tags = sample(
        f"-- uses: question_tags\nSELECT question_id, tag FROM question_tags WHERE creation_date >= {CUTOFF}"
    )
    hit_rate = (
        true_tags.merge(pdf).question_id.nunique() / true_tags.question_id.nunique()
    )
    assert result.quality["hit_rate"] == pytest.approx(hit_rate)
    assert hit_rate >= 0.7 > result.quality["baseline_hit_rate"]


def test_question_without_text_falls_back_to_most_frequent_tags(spark, tmp_path):
    rows = collect_sorted_tuples(
        suggest_tags(create_small_site(spark, 0), str(tmp_path)).rows,
        "question_id",
        "place",
        "tag",
    )
    assert rows == [
        (100, 1, "t1"),
        (100, 2, "t0"),
        (101, 1, "t0"),
        (101, 2, "t1"),
        (102, 1, "t0"),
        (102, 2, "t1"),
    ]


def test_forecast_error_is_near_or_below_baseline(questions):
    pdf = (
        forecast.forecast_tag_volume(questions)
        .toPandas()
        .sort_values(["tag", "week_start"])
    )
    expected = sample(
        """-- uses: question_tags
        SELECT tag, week_start, count(*) FILTER (date_trunc('week', created) = week_start) AS actual,
               count(*) FILTER (created >= DATE '2026-03-09' AND created < DATE '2026-05-04') / 8 AS baseline
        FROM (SELECT *, DATE '2026-05-04' + unnest([0, 7, 14, 21]) AS week_start FROM question_tags)
        GROUP BY 1, 2 HAVING count(*) FILTER (created < DATE '2026-05-04') >= 50 ORDER BY 1, 2"""
    )
    assert pdf.drop(columns="forecast").values.tolist() == expected.values.tolist()
    assert (pdf.forecast - pdf.actual).abs().mean() <= 1.25 * (
        pdf.baseline - pdf.actual
    ).abs().mean()


def test_constant_tag_volume_gives_constant_forecast_regardless_of_future_data(spark):
    origin = epoch_seconds(forecast.ORIGIN)
    rows = [(origin - week * WEEK, "['steady']") for week in range(1, 11)] * 5
    rows += [(origin, "['steady', 'new']")] * 70 + [(None, "['steady']")]
    forecast_df = forecast.forecast_tag_volume(
        create_df(spark, "creation_date bigint, tags string", rows)
    )
    assert [row[2:] for row in collect_sorted_tuples(forecast_df)] == [
        pytest.approx((actual, 5, 5)) for actual in (70, 0, 0, 0)
    ]
