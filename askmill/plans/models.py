"""Named queries for features, clustering and prediction. Models and auxiliary tables are saved to an output folder."""

from pyspark.sql import DataFrame, SparkSession

from askmill.ml import (
    answerers,
    features,
    forecast,
    predictions,
    segments,
    subjects,
    tag_suggestions,
    topics,
)
from askmill.sources.storage import create_output_folder, save_table
from askmill.sources.tables import read_table, read_tables


def question_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each question's title words and tags."""
    return features.compute_tfidf_weights(read_table(spark, data_dir, "questions"))


def posting_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time features as of each question's posting time and return the saved table."""
    features_df = features.build_posting_time_features(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )
    return save_table(
        features_df, f"{create_output_folder(spark, 'features')}/questions"
    )


def cluster_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each question to one of twelve subject clusters."""
    return subjects.cluster_questions(
        read_table(spark, data_dir, "questions"),
        create_output_folder(spark, "subjects"),
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering cost and silhouette score across several cluster counts."""
    return subjects.choose_cluster_count(
        read_table(spark, data_dir, "questions"),
        create_output_folder(spark, "clusterings"),
    )


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's distribution over twelve topics."""
    return topics.question_topics(
        read_table(spark, data_dir, "questions"), create_output_folder(spark, "topics")
    )


def cluster_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster questions into four segments by score, answers and views."""
    return segments.cluster_engagement(read_table(spark, data_dir, "questions"))


def cluster_user_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular users into four segments by their posting hours."""
    questions, answers = read_tables(spark, data_dir, "questions", "answer_posts")
    return segments.cluster_users_by_posting_hour(
        questions, answers, create_output_folder(spark, "rhythms")
    )


def answered_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts whether a question is answered using only its first tag."""
    return predictions.evaluate_answered_baseline(
        read_table(spark, data_dir, "questions")
    )


def predict_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent question gets an answer."""
    questions = read_table(spark, data_dir, "questions")
    return predictions.predict_answered(
        questions, create_output_folder(spark, "answered")
    ).rows


def backtest_answered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the answer prediction model with monthly retraining."""
    return predictions.backtest_answered(
        read_table(spark, data_dir, "questions"),
        create_output_folder(spark, "backtest"),
    )


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the view count and score of each recent question."""
    questions = read_table(spark, data_dir, "questions")
    return predictions.predict_popularity(
        questions, create_output_folder(spark, "popularity")
    ).rows


def predict_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time to first answer for each recent question."""
    questions, answers = read_tables(spark, data_dir, "questions", "answer_posts")
    return predictions.predict_response_time(
        questions, answers, create_output_folder(spark, "response-time")
    ).rows


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each recent question based on its title and body."""
    questions = read_table(spark, data_dir, "questions")
    return tag_suggestions.suggest_tags(
        questions, create_output_folder(spark, "suggestions")
    ).rows


def recommend_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five users most likely to answer each recent question."""
    questions, answers = read_tables(spark, data_dir, "questions", "answer_posts")
    return answerers.recommend_answerers(
        questions, answers, create_output_folder(spark, "answerers")
    ).rows


def forecast_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly question volume four weeks ahead for each established tag."""
    return forecast.forecast_tag_volume(read_table(spark, data_dir, "questions"))
