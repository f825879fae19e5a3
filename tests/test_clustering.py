"""Tests for clustering and topic modeling: parity with NumPy references and model quality on the sample tables."""

import json
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from askmill.ml import segments, subjects, topics
from askmill.plans import sql
from askmill.sources.tables import read_table, read_tables
from tests.support import data_dir, run_sql, create_df, collect_sorted_tuples


def sample(query):
    return run_sql(data_dir("sf0.01"), sql.with_dependencies(query)).to_pandas()


@pytest.fixture(scope="module")
def questions(spark):
    return read_table(spark, data_dir("sf0.01"), "questions")


@pytest.fixture(scope="module")
def tag_matrix():
    question_tags = sample(
        "-- uses: question_tags\nSELECT question_id, tag FROM question_tags"
    )
    return pd.crosstab(question_tags.question_id, question_tags.tag).astype(float)


def tag_sharing_lift(tag_matrix, assignments):
    """Return the tag-sharing rate of same-cluster question pairs divided by the rate across all pairs."""
    tags = tag_matrix.reindex(assignments.index, fill_value=0).to_numpy()
    labels = assignments.to_numpy()
    shares_tag = tags @ tags.T > 0
    pair_mask = ~np.eye(len(labels), dtype=bool)
    return (
        shares_tag[pair_mask & (labels[:, None] == labels)].mean()
        / shares_tag[pair_mask].mean()
    )


def test_subject_clusters_are_balanced_coherent_and_deterministic(
    spark, tmp_path, questions, tag_matrix
):
    result = subjects.cluster_questions(questions, str(tmp_path))
    assignments = result.toPandas().set_index("question_id").cluster_id.dropna()
    assert (
        assignments.between(0, 11).all()
        and assignments.value_counts(normalize=True).max() <= 0.5
    )
    assert tag_sharing_lift(tag_matrix, assignments) >= 2

    cluster_summary = pd.read_parquet(tmp_path / "clusters").set_index("cluster_id")
    assert cluster_summary.n_questions.to_dict() == assignments.value_counts().to_dict()
    assert cluster_summary.leading_terms.map(len).max() == 10
    vectorizer, _, kmeans = PipelineModel.load(str(tmp_path / "model")).stages
    assert len(kmeans.clusterCenters()) == 12 and {
        f"tag:{tag}" for tag in tag_matrix
    } <= set(vectorizer.vocabulary)
    assert collect_sorted_tuples(
        subjects.cluster_questions(questions.repartition(3), str(tmp_path / "again"))
    ) == collect_sorted_tuples(result)


def test_only_questions_without_words_or_tags_are_unclustered(spark, tmp_path):
    rows = [
        (1, "Same words", None),
        (2, "same, WORDS!", "["),
        (3, None, "['a']"),
        (4, "?!", "[]"),
        (5, None, None),
    ]
    questions = create_df(spark, "question_id bigint, title string, tags string", rows)
    actual = collect_sorted_tuples(subjects.cluster_questions(questions, str(tmp_path)))
    assert (
        [row[1] for row in actual]
        == [row[2] is not None for row in actual]
        == [True, True, True, False, False]
    )
    assert actual[0][2] == actual[1][2]
    assert (
        collect_sorted_tuples(
            subjects.cluster_questions(
                questions.where("question_id > 3"), str(tmp_path / "none")
            )
        )
        == actual[3:]
    )


def test_costs_and_silhouettes_match_brute_force_reference(
    tmp_path, questions, tag_matrix
):
    scores = (
        subjects.choose_cluster_count(questions, str(tmp_path))
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    vectors = tag_matrix.div(np.sqrt(tag_matrix.sum(axis=1)), axis=0)
    squared_distances = 2 - 2 * vectors.to_numpy() @ vectors.to_numpy().T
    for k, assignments in pd.read_parquet(tmp_path / "assignments").groupby("k"):
        labels = assignments.set_index("question_id").cluster_id[vectors.index]
        membership = pd.get_dummies(labels).to_numpy()
        sums = squared_distances @ membership
        sizes = membership.sum(axis=0)
        n_peers = membership @ sizes - 1
        intra_dist = sums[membership] / np.maximum(n_peers, 1)
        inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
        silhouette = np.where(
            n_peers > 0,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        ).mean()
        cost = (
            ((vectors - vectors.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        total_cost = ((vectors - vectors.mean()) ** 2).to_numpy().sum()
        assert scores.loc[k].tolist()[:4] == pytest.approx(
            [len(vectors), total_cost, cost, silhouette]
        )
    assert scores.index.tolist() == [4, 8, 12, 16, 20]
    assert scores.index[scores.chosen].tolist() == [scores.silhouette.idxmax()]
    assert scores.cost[20] < 0.75 * scores.total_cost[20]


def test_identical_tag_sets_form_single_cluster(spark, tmp_path):
    questions = create_df(
        spark,
        "question_id bigint, tags string",
        [(1, "['a', 'b']"), (2, '["b","a","a"]'), (3, "[")],
    )
    scores = collect_sorted_tuples(
        subjects.choose_cluster_count(questions, str(tmp_path), [2, 3])
    )
    assert scores == [pytest.approx((k, 2, 0, 0, 0, k == 2)) for k in (2, 3)]


def topic_mixtures(questions, folder):
    weights = topics.question_topics(questions, str(folder)).toPandas()
    mixtures = weights.pivot(index="question_id", columns="topic_id", values="weight")
    assert mixtures.columns.tolist() == list(range(12))
    assert (mixtures >= 0).all(axis=None) and np.allclose(
        mixtures.sum(axis=1), 1, rtol=0, atol=1e-6
    )
    return mixtures


def test_topics_learned_from_text_correlate_with_tags(tmp_path, questions, tag_matrix):
    mixtures = topic_mixtures(questions.drop("tags"), tmp_path)
    assert tag_sharing_lift(tag_matrix, mixtures.idxmax(axis=1)) >= 1.5
    assert (
        pd.read_parquet(tmp_path / "topics").leading_words.map(len).tolist()
        == [10] * 12
    )
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]


def test_training_warns_at_iteration_limit(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(topics, "MAX_PASSES", 1)
    monkeypatch.setattr(subjects, "MAX_ITERATIONS", 1)
    questions = read_table(spark, data_dir("sf0.001"), "questions")
    topics.question_topics(questions, str(tmp_path))
    subjects.cluster_questions(questions, str(tmp_path))
    warning_loggers = [
        record.name for record in caplog.records if record.levelname == "WARNING"
    ]
    assert warning_loggers == [topics.__name__, subjects.__name__]


def test_mixture_of_similar_topics_converges_to_fixed_point():
    word_probs = np.array([[0.55, 0.45], [0.45, 0.55]])
    word_ids = [0] * 540 + [1] * 460
    expected = np.full(2, 0.5)
    for _ in range(5000):
        joint = expected * word_probs[word_ids]
        topic_counts = (joint / joint.sum(axis=1, keepdims=True)).sum(
            axis=0
        ) + topics.TOPIC_SMOOTHING
        expected = topic_counts / topic_counts.sum()
    weights, unconverged = topics._infer_topic_mixtures(
        pa.array([[0, 1], word_ids, []]), word_probs
    )
    assert (
        np.allclose(weights, [[0.5, 0.5], expected, [0.5, 0.5]], atol=1e-3)
        and not unconverged.any()
    )


def reference_mixture(word_probs):
    weights = np.full(word_probs.shape[1], 1 / word_probs.shape[1])
    delta = 1
    while delta >= topics.MIXTURE_TOLERANCE:
        topic_counts = (weights * word_probs / (word_probs @ weights)[:, None]).sum(
            axis=0
        ) + topics.TOPIC_SMOOTHING
        weights, delta = (
            topic_counts / topic_counts.sum(),
            np.abs(topic_counts / topic_counts.sum() - weights).max(),
        )
    return weights


def test_batched_inference_matches_per_question_reference(monkeypatch):
    monkeypatch.setattr(topics, "_WORDS_AT_ONCE", 1000)
    monkeypatch.setattr(topics, "_WORDS_IN_STEP", 60)
    rng = np.random.default_rng(0)
    word_probs = rng.dirichlet(np.ones(90), 4).T
    documents = [
        rng.integers(90, size=size).tolist()
        for size in [0, 2000, *rng.integers(30, size=150), 0]
    ]
    batches = topics._rebatch_by_word_count(
        [pa.array(documents[:40]), pa.array(documents[40:])]
    )
    weights = np.concatenate(
        [topics._infer_topic_mixtures(batch, word_probs)[0] for batch in batches]
    )
    np.testing.assert_allclose(
        weights,
        [reference_mixture(word_probs[word_ids]) for word_ids in documents],
        rtol=0,
        atol=1e-12,
    )


def test_inference_aggregates_repeated_words_to_limit_memory():
    word_probs = np.random.default_rng(0).dirichlet(np.ones(3), 12).T
    word_ids = [0, 1, 2] * 5000
    documents = pa.array([word_ids])
    tracemalloc.start()
    try:
        topics._infer_topic_mixtures(documents, word_probs)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < word_probs[word_ids].nbytes


def test_unconverged_mixtures_are_reported(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(topics, "MAX_MIXTURE_STEPS", 1)
    rows = [
        (n, ["apple", "brick", "cloud", "dream", "eagle"][n % 5], None)
        for n in range(20)
    ]
    topics.question_topics(
        create_df(spark, "question_id bigint, title string, body string", rows),
        str(tmp_path),
    )
    fit = json.loads((tmp_path / "fit.json").read_text())
    assert (
        not fit["converged"]
        and fit["unsettled_in_result"]
        == 20
        == fit["unsettled_in_training"] / fit["passes"]
    )
    assert [
        record.name for record in caplog.records if record.levelname == "WARNING"
    ] == [topics.__name__]


@pytest.mark.parametrize("n_ordinary", [0, 3])
def test_every_question_with_words_has_topic_mixture(spark, tmp_path, n_ordinary):
    rows = [
        (1, "rare", None),
        (2, None, "<p>once</p>"),
        (3, "42", "<only markup>"),
        (4, None, None),
    ]
    rows += [(10 + n, "ordinary", None) for n in range(n_ordinary)]
    mixtures = topic_mixtures(
        create_df(spark, "question_id bigint, title string, body string", rows),
        tmp_path,
    )
    assert mixtures.index.tolist() == [1, 2, *range(10, 10 + n_ordinary)]


def reference_engagement_clusters(pdf):
    pdf = (
        pdf[["question_id", *segments.ENGAGEMENT_COLUMNS]]
        .dropna()
        .sort_values(["view_count", "question_id"])
    )
    points = pdf.iloc[:, 1:].to_numpy(float)
    points = np.sign(points) * np.log1p(np.abs(points))
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    labels = 4 * np.arange(len(points)) // len(points)
    for _ in range(10):
        nonempty_clusters = np.unique(labels)
        distances = np.stack(
            [
                np.linalg.norm(points - points[labels == c].mean(axis=0), axis=1)
                for c in nonempty_clusters
            ],
            axis=1,
        )
        labels = nonempty_clusters[distances.round(12).argmin(axis=1)]
    return sorted(zip(pdf.question_id, labels, distances.min(axis=1)))


def test_engagement_clusters_match_reference_kmeans_on_sample_data(questions):
    expected = reference_engagement_clusters(questions.toPandas())
    np.testing.assert_allclose(
        collect_sorted_tuples(segments.cluster_engagement(questions)),
        expected,
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, -5, 3, 10), (2, 7, 3, 2**40), (3, None, 3, 1)],
        [(n, 1, 1, 7) for n in range(37)] + [(40, -3, 0, 900), (41, 2, 5, 901)],
    ],
    ids=["constant column and empty clusters", "equal means"],
)
def test_engagement_clusters_match_reference_kmeans_on_edge_cases(spark, rows):
    questions = create_df(
        spark,
        "question_id bigint, score bigint, answer_count bigint, view_count bigint",
        rows,
    )
    expected = reference_engagement_clusters(questions.toPandas())
    np.testing.assert_allclose(
        collect_sorted_tuples(segments.cluster_engagement(questions)),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_posting_hour_clusters_report_centroid_distances_and_explain_variance(
    spark, tmp_path
):
    tables = read_tables(spark, data_dir("sf0.01"), "questions", "answer_posts")
    users = (
        segments.cluster_users_by_posting_hour(*tables, str(tmp_path))
        .toPandas()
        .set_index("owner_id")
        .sort_index()
    )
    posts = sample(
        "-- uses: dated_posts\nSELECT owner_id, hour(created) AS hour FROM dated_posts"
    ).dropna()
    counts = pd.crosstab(posts.owner_id, posts.hour)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    assert (
        users.n_posts.to_dict() == counts.sum(axis=1).to_dict()
        and users.cluster_id.between(0, 3).all()
    )
    clusters = profiles.groupby(users.cluster_id)
    np.testing.assert_allclose(
        users.distance, np.linalg.norm(profiles - clusters.transform("mean"), axis=1)
    )
    assert (users.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    cluster_summary = pd.read_parquet(tmp_path / "clusters").sort_values("cluster_id")
    assert cluster_summary.n_users.tolist() == clusters.size().tolist()
    np.testing.assert_allclose(np.stack(cluster_summary.mean_profile), clusters.mean())


def test_users_with_identical_hourly_profiles_share_cluster(spark, tmp_path):
    hours = {1: [3] * 10, 2: [3] * 20, 3: [14] * 9, 4: [14] * 9, None: [14] * 10}
    question_rows = [
        {"owner_id": owner, "creation_date": hour * 3600}
        for owner in hours
        for hour in hours[owner]
    ]
    answer_rows = [{"answer_id": 1, "owner_id": 3, "creation_date": 15 * 3600}] * 2 + [
        {"answer_id": 2, "owner_id": 4}
    ]
    tables = create_df(spark, "questions", question_rows), create_df(
        spark, "answer_posts", answer_rows
    )
    actual = collect_sorted_tuples(
        segments.cluster_users_by_posting_hour(*tables, str(tmp_path))
    )
    assert actual == [(1, 10, 0, 0.0), (2, 20, 0, 0.0), (3, 10, 2, 0.0)]
