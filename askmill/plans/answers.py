"""Named queries about answers: response times, answerers, scores and acceptance."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics import audits, community, response_times, sketches
from askmill.sources.tables import read_tables


def first_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's first answer, with the time to its first and accepted answers."""
    return response_times.first_answer_times(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def response_time_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time to first answer by tag."""
    return response_times.response_time_by_tag(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def response_time_by_posting_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time to first answer by posting weekday and hour."""
    return response_times.response_time_by_posting_hour(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def answer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the probability that a question is still unanswered after each hour."""
    return response_times.answer_survival(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unanswered questions."""
    return response_times.unanswered_backlog(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def acceptance_by_answer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate answer acceptance and score by posting order."""
    return response_times.acceptance_by_answer_order(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate response time percentiles, by month and overall."""
    return sketches.response_percentiles(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def reconcile_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the questions' answer counts and the answers export."""
    return audits.reconcile_answer_counts(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def top_answerers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five answerers for each tag."""
    return community.top_answerers(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def asker_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of new askers with and without a quick first answer."""
    return community.asker_retention(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )
