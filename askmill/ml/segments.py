"""Segment questions by engagement and users by hourly posting activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.analytics.habits import get_posts_with_owner
from askmill.functions.columns import floor_div, signed_log
from askmill.functions.times import utc_hour
from askmill.operators.kmeans import (
    assign_clusters,
    compute_centroids,
    refine_until_converged,
    refine_centroids,
    with_distance,
)
from askmill.operators.running import with_row_number
from askmill.sources.storage import checkpoint, save_table

ENGAGEMENT_COLUMNS = ("score", "answer_count", "view_count")
MIN_ACTIVE_USER_POSTS = 10
HOURS = 24


def cluster_engagement(
    questions: DataFrame, k: int = 4, iterations: int = 10
) -> DataFrame:
    """Run k-means on the standardized logs of score, answers and views, initialized from view count quantiles."""
    valid_df = questions.select("question_id", *ENGAGEMENT_COLUMNS).dropna()
    features = [signed_log(name) for name in ENGAGEMENT_COLUMNS]
    moments = [
        F.struct(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
        for col in features
    ]
    n_questions, *stats = valid_df.agg(F.count("*"), *moments).first()
    vector = F.array(
        *[
            (col - mean) / sd if sd else F.lit(0.0)
            for col, (mean, sd) in zip(features, stats)
        ]
    )

    initial_cluster = floor_div((F.col("place") - 1) * k, max(n_questions, 1))
    ranked = with_row_number(valid_df, "place", ["view_count", "question_id"])
    initial_assignments = ranked.withColumns(
        {"vector": vector, "weight": F.lit(1), "cluster_id": initial_cluster}
    )
    centroids = compute_centroids(initial_assignments, len(features))
    # Many questions have identical counts, so iterate over the distinct combinations, weighted by frequency.
    points = valid_df.groupBy(*ENGAGEMENT_COLUMNS).agg(
        vector.alias("vector"), F.count("*").alias("weight")
    )
    centroids = refine_centroids(
        checkpoint(points), centroids, len(features), iterations - 1
    )
    assignments = with_distance(
        assign_clusters(valid_df.withColumn("vector", vector), centroids), centroids
    )
    return assignments.select("question_id", "cluster_id", "distance")


def cluster_users_by_posting_hour(
    questions: DataFrame, answers: DataFrame, folder: str
) -> DataFrame:
    """Group active users into four clusters by the distribution of their posts over the hours of the day.

    Users are initially assigned to the six-hour period in which they post most. Each cluster's size and mean
    profile are written to ``<folder>/clusters``.
    """
    hourly_counts = (
        get_posts_with_owner(questions, answers)
        .groupBy("owner_id", utc_hour("creation_date").alias("hour"))
        .count()
    )
    count_map = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    shares = F.transform(
        F.lit(list(range(HOURS))),
        lambda hour: F.zeroifnull(F.col("counts")[hour]) / F.col("n_posts"),
    )
    profiles = checkpoint(
        hourly_counts.groupBy("owner_id")
        .agg(F.sum("count").alias("n_posts"), count_map.alias("counts"))
        .filter(F.col("n_posts") >= MIN_ACTIVE_USER_POSTS)
        .select("owner_id", "n_posts", shares.alias("vector"), F.lit(1).alias("weight"))
    )
    initial_centroids = {
        quarter: [(hour // 6 == quarter) / 6 for hour in range(HOURS)]
        for quarter in range(4)
    }
    assignments = assign_clusters(
        profiles, refine_until_converged(profiles, initial_centroids, HOURS)
    )

    mean_profile = F.array(*[F.expr(f"avg(vector[{hour}])") for hour in range(HOURS)])
    clusters = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n_users"), mean_profile.alias("mean_profile")
    )
    centroids = {
        row.cluster_id: row.mean_profile
        for row in save_table(clusters, f"{folder}/clusters").collect()
    }
    return with_distance(assignments, centroids).select(
        "owner_id", "n_posts", "cluster_id", "distance"
    )
