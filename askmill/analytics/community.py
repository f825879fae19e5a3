"""Community reports: top answerers per tag and asker cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.analytics.response_times import with_wait_seconds
from askmill.functions.tags import explode_tags
from askmill.functions.times import DAY, utc_month
from askmill.operators.dedupe import top_per_key
from askmill.operators.skew import lookup_join


def top_answerers(questions: DataFrame, answers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` users per tag by accepted answers, then by total answers, excluding self-answers."""
    owned_answers = answers.select(
        "question_id", "answer_id", "owner_id", "is_accepted"
    ).dropna(subset=["owner_id"])
    question_lookup = questions.select(
        "question_id", "tags", F.col("owner_id").alias("asker_id")
    )
    counts = (
        lookup_join(
            owned_answers.distinct(),
            question_lookup,
            ["question_id"],
            spread_by=["answer_id"],
            sample_from=answers,
        )
        .filter(~F.col("owner_id").eqNullSafe(F.col("asker_id")))
        .select(explode_tags(), "owner_id", "is_accepted")
        .groupBy("tag", "owner_id")
        .agg(
            F.count_if("is_accepted").alias("n_accepted"),
            F.count("*").alias("n_answers"),
        )
    )
    top_k = top_per_key(
        counts,
        ["tag"],
        [F.desc("n_accepted"), F.desc("n_answers"), F.asc("owner_id")],
        k,
        "place",
    )
    return top_k.select("tag", "place", "owner_id", "n_accepted", "n_answers")


def asker_retention(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort of new askers who ask in each later month, omitting inactive months.

    Cohorts are split by ``welcomed`` (first question answered within a day) to show its effect on retention.
    """
    question_waits = with_wait_seconds(questions.dropna(subset=["owner_id"]), answers)
    answered_within_day = F.coalesce(F.col("wait_seconds") <= DAY, F.lit(False))
    monthly_activity = question_waits.groupBy(
        "owner_id", utc_month("creation_date").alias("month")
    ).agg(
        F.min_by(answered_within_day, F.struct("creation_date", "question_id")).alias(
            "first_was_quick"
        )
    )
    # Askers and cohorts now have at most one row per month, so these windows need no skew handling.
    asker_window = Window.partitionBy("owner_id").orderBy("month")
    cohort_columns = {
        "cohort": F.first("month").over(asker_window),
        "welcomed": F.first("first_was_quick").over(asker_window),
    }
    cohort_size = F.max("n_askers").over(Window.partitionBy("cohort", "welcomed"))
    return (
        monthly_activity.withColumns(cohort_columns)
        .groupBy(
            "cohort",
            "welcomed",
            F.months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("n_askers"))
        .withColumn("share", F.col("n_askers") / cohort_size)
    )
