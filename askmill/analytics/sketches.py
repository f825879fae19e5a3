"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.analytics.response_times import with_wait_seconds
from askmill.functions.tags import explode_tags
from askmill.functions.times import period_label, utc_day, utc_month, utc_week

# HyperLogLog sketches with 2 ** 14 registers take at most about 16 KB and have about 0.8% relative error.
SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def monthly_question_sketches(archive_rows: DataFrame) -> DataFrame:
    """Count archive rows with a question id and build an HLL ``sketch`` of those ids, per fetch month."""
    return (
        archive_rows.filter(F.col("question_id").isNotNull())
        .groupBy(utc_month(F.unix_seconds("fetched_at")).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("question_id", SKETCH_BITS).alias("sketch"),
        )
    )


def unique_question_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct question counts from ``monthly_question_sketches`` output."""
    # An unpartitioned window is safe: there are only twelve small sketches per year, regardless of archive size.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month"))
    return sketches.select(
        "month",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("est_unique"),
        F.hll_sketch_estimate(cumulative_sketch).alias("est_cumulative"),
    )


def active_askers(questions: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Estimate distinct askers per tag over a rolling ``n_weeks`` window ending with each week the tag is used."""
    weekly = (
        questions.dropna(subset=["creation_date", "owner_id"])
        .select(
            explode_tags(), utc_week("creation_date").alias("week_start"), "owner_id"
        )
        .groupBy("tag", "week_start")
        .agg(
            F.count("*").alias("n_questions"),
            F.hll_sketch_agg("owner_id", SKETCH_BITS).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * (n_weeks - 1), 0)
    )
    est_askers = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window))
    return weekly.select(
        "tag", "week_start", "n_questions", est_askers.alias("est_askers")
    )


def response_percentiles(
    questions: DataFrame, answers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the time to first answer, per creation month and overall (period ``all``)."""
    periods = F.array(period_label(utc_day("creation_date"), "yyyy-MM"), F.lit("all"))
    estimates = F.percentile_approx(
        "wait_seconds", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_wait_seconds(questions, answers)
        .filter(F.col("wait_seconds").isNotNull())
        .select(F.explode(periods).alias("period"), "wait_seconds")
        .groupBy("period")
        .agg(
            F.count("*").alias("n_waits"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("period", "n_waits", F.explode("estimates").alias("pct", "est_seconds"))
        .select("period", "pct", "n_waits", "est_seconds")
    )
