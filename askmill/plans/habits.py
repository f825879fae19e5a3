"""Named queries about when users post."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics import habits
from askmill.sources.tables import read_table, read_tables


def activity_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions, answers and users by weekday and hour."""
    return habits.activity_by_weekday_hour(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def working_hours_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each tag's questions by working hours, nights and weekends."""
    return habits.working_hours_by_tag(read_table(spark, data_dir, "questions"))


def posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's posts into sessions."""
    return habits.posting_sessions(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def user_posting_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's active days, streaks, peak hour and share of posts during working hours."""
    return habits.posting_habits(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )


def local_posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each user's posts by working hours, nights and weekends in their local time zone."""
    return habits.local_posting_hours(
        *read_tables(spark, data_dir, "questions", "answer_posts", "user_profiles")
    )


def procrastination_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by the share of their posts that answer questions unrelated to their own during working hours."""
    return habits.procrastination_scores(
        *read_tables(spark, data_dir, "questions", "answer_posts")
    )
