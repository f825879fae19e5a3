"""Data quality audits: reconciliation between feeds and ingestion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.times import DAY, period_label, utc_day, utc_month
from askmill.operators.quantiles import histogram_percentile, value_histogram


def reconcile_answer_counts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Reconcile each question's ``answer_count`` with the answers export, aggregated by creation month.

    Missing answers are gaps in the export, which inflate wait times. Surplus answers indicate stale counters.
    """
    exported_counts = answers.groupBy("question_id").agg(
        F.count_distinct("answer_id").alias("n_exported")
    )
    count_diff = F.zeroifnull("n_exported") - F.col("answer_count")
    return (
        questions.dropna(subset=["answer_count"])
        .join(exported_counts, "question_id", "left")
        .groupBy(period_label(utc_day("creation_date"), "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("n_questions"),
            F.count_if(count_diff == 0).alias("n_agreeing"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("answers_missing"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("answers_surplus"),
        )
    )


def landing_delays(manifest: DataFrame, answers: DataFrame) -> DataFrame:
    """Summarise the ingestion latency of snapshots and answers per feed and month.

    This shows how long late-arriving data keeps changing recent metrics.
    """

    def get_feed_delays(
        df: DataFrame, feed: str, key: str, event_time_expr: str
    ) -> DataFrame:
        events = (
            df.selectExpr(
                key, f"{event_time_expr} AS at", "unix_seconds(landed_at) AS landed"
            )
            .dropna()
            .distinct()
        )
        delay = F.col("landed") - F.col("at")
        return events.select(
            F.lit(feed).alias("feed"),
            utc_month("at").alias("month"),
            delay.alias("delay"),
        )

    delays = get_feed_delays(
        manifest, "snapshots", "snapshot_id", "unix_seconds(saved_at)"
    ).unionByName(get_feed_delays(answers, "answers", "answer_id", "creation_date"))
    return (
        value_histogram(delays, ["feed", "month"], "delay")
        .groupBy("feed", "month")
        .agg(
            F.sum("n").alias("n_deliveries"),
            F.sum(F.when(F.col("value") > DAY, F.col("n")).otherwise(0)).alias(
                "n_over_a_day"
            ),
            histogram_percentile(0.5).alias("median_seconds"),
            histogram_percentile(0.99).alias("p99_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )
