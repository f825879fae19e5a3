"""Named queries for tag trends, tag engagement and the tag graph."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics import sketches, tag_graph, tag_trends
from askmill.sources.tables import read_table


def tag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's monthly count, share and change."""
    return tag_trends.monthly_trends(read_table(spark, data_dir, "questions"))


def top_tags_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used tags for each week."""
    return tag_trends.top_tags_weekly(read_table(spark, data_dir, "questions"))


def tag_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify rising and falling tags by the slope of their monthly share."""
    return tag_trends.trend_slopes(read_table(spark, data_dir, "questions"))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a tag's question count spiked relative to the preceding weeks."""
    return tag_trends.detect_bursts(read_table(spark, data_dir, "questions"))


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, score, favourites and unanswered share per tag."""
    return tag_trends.engagement(read_table(spark, data_dir, "questions"))


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring questions for each tag."""
    return tag_trends.top_questions(read_table(spark, data_dir, "questions"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs and their lift."""
    return tag_graph.cooccurrence(read_table(spark, data_dir, "questions"))


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of strongly co-occurring tags."""
    return tag_graph.find_tag_families(read_table(spark, data_dir, "questions"))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect technology communities in the tag graph."""
    return tag_graph.detect_communities(read_table(spark, data_dir, "questions"))


def compute_tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the co-occurrence graph."""
    return tag_graph.centrality(read_table(spark, data_dir, "questions"))


def approx_frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three tags."""
    return tag_graph.frequent_tag_sets(read_table(spark, data_dir, "questions"))


def approx_active_askers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct askers per tag over a rolling four-week window."""
    return sketches.active_askers(read_table(spark, data_dir, "questions"))


def tag_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return askers' transitions from one tag to another."""
    return tag_graph.tag_transitions(read_table(spark, data_dir, "questions"))
