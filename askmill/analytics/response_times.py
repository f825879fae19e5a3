"""Response time metrics for questions and their answers.

An answer is *valid* if both it and its question have a creation date and the answer does not predate
the question. A question's *wait time* is the time to its earliest valid answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.analytics.tag_trends import filter_dated
from askmill.functions.tags import explode_tags
from askmill.functions.times import (
    DAY,
    HOUR,
    day_number,
    utc_hour,
    utc_month,
    utc_weekday,
)
from askmill.operators.quantiles import (
    histogram_mean,
    histogram_percentile,
    value_histogram,
)
from askmill.operators.running import (
    next_row,
    sum_before,
    with_row_number,
    with_window_measures,
)
from askmill.operators.skew import lookup_join
from askmill.sources.storage import checkpoint


def answer_delays(
    questions: DataFrame, answers: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return answers that match a question, adding ``delay`` in seconds (null for invalid answers)."""
    question_times = questions.select(
        "question_id", F.col("creation_date").alias("asked_at")
    )
    matched = lookup_join(
        answers,
        question_times,
        ["question_id"],
        spread_by=["answer_id"],
        sample_from=sample_from,
    )
    delay = F.col("creation_date") - F.col("asked_at")
    return matched.withColumn("delay", F.when(delay >= 0, delay)).drop("asked_at")


def with_wait_seconds(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return questions with a creation date, adding ``wait_seconds`` (null if there is no valid answer)."""
    wait_times = (
        answer_delays(questions, answers)
        .groupBy("question_id")
        .agg(F.min("delay").alias("wait_seconds"))
    )
    return filter_dated(questions).join(wait_times, "question_id", "left")


def first_answer_times(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each question's valid and invalid answer counts, first valid answer and time to the accepted answer."""
    deduped = answers.select(
        "question_id", "answer_id", "creation_date", "owner_id", "is_accepted"
    ).distinct()
    is_valid = F.col("delay").isNotNull()
    answer_stats = (
        answer_delays(questions, deduped, sample_from=answers)
        .groupBy("question_id")
        .agg(
            F.count_if(is_valid).alias("n_answers"),
            F.count_if(~is_valid).alias("n_invalid"),
            F.min(F.when(is_valid, F.struct("delay", "answer_id", "owner_id"))).alias(
                "first"
            ),
            F.min(F.when(F.col("is_accepted"), F.col("delay"))).alias(
                "accepted_wait_seconds"
            ),
        )
    )
    same_owner = F.coalesce(F.col("first.owner_id") == F.col("owner_id"), F.lit(False))
    return questions.join(answer_stats, "question_id", "left").select(
        "question_id",
        F.zeroifnull("n_answers").alias("n_answers"),
        F.zeroifnull("n_invalid").alias("n_invalid"),
        F.col("first.answer_id").alias("first_answer_id"),
        F.col("first.delay").alias("wait_seconds"),
        F.when(F.col("first").isNotNull(), same_owner).alias("self_answered"),
        "accepted_wait_seconds",
    )


def _question_counts() -> list[Column]:
    return [F.sum("n").alias("n_questions"), F.max("n_values").alias("n_answered")]


def response_time_by_tag(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of wait time per tag."""
    wait_times = with_wait_seconds(questions, answers).select(
        explode_tags(), "wait_seconds"
    )
    return (
        value_histogram(wait_times, ["tag"], "wait_seconds")
        .groupBy("tag")
        .agg(
            *_question_counts(),
            histogram_mean().alias("mean_seconds"),
            histogram_percentile(0.5).alias("median_seconds"),
            histogram_percentile(0.9).alias("p90_seconds"),
        )
    )


def response_time_by_posting_hour(
    questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Compute the median wait time and the shares answered within an hour and a day, by posting weekday and hour."""
    wait_times = with_wait_seconds(questions, answers).select(
        utc_weekday("creation_date").alias("weekday"),
        utc_hour("creation_date").alias("hour"),
        "wait_seconds",
    )

    def share_within(seconds: int) -> Column:
        return F.sum(
            F.when(F.col("value") <= seconds, F.col("n")).otherwise(0)
        ) / F.sum("n")

    return (
        value_histogram(wait_times, ["weekday", "hour"], "wait_seconds")
        .groupBy("weekday", "hour")
        .agg(
            *_question_counts(),
            share_within(HOUR).alias("share_within_hour"),
            share_within(DAY).alias("share_within_day"),
            histogram_percentile(0.5).alias("median_seconds"),
        )
    )


def answer_survival(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of remaining unanswered after each hour, by creation month.

    Unanswered questions are right-censored at the latest post in either table. The windows run over
    hourly counts, so a cohort's partition has at most one row for each hour that the data spans.
    """
    last_post = (
        questions.select("creation_date")
        .union(answers.select("creation_date"))
        .agg(F.max("creation_date"))
    )
    duration = F.coalesce("wait_seconds", last_post.scalar() - F.col("creation_date"))
    hourly = (
        with_wait_seconds(questions, answers)
        .select(
            utc_month("creation_date").alias("cohort"),
            F.floor(duration / HOUR).alias("hours"),
            "wait_seconds",
        )
        .groupBy("cohort", "hours")
        .agg(F.count("*").alias("n_exits"), F.count("wait_seconds").alias("n_answered"))
    )
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum("n_exits").over(cohort_window.orderBy(F.desc("hours")))
    survival_prob = F.product(1 - F.col("n_answered") / F.col("n_at_risk")).over(
        cohort_window.orderBy("hours")
    )
    events = hourly.select(
        "cohort", "hours", at_risk.alias("n_at_risk"), "n_answered"
    ).filter(F.col("n_answered") > 0)
    return events.withColumn("still_unanswered", survival_prob)


def unanswered_backlog(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count unanswered questions at the end of each day, including days with no activity."""
    grouped = with_wait_seconds(questions, answers).groupBy(
        day_number("creation_date").alias("asked"),
        day_number(F.col("creation_date") + F.col("wait_seconds")).alias("answered"),
    )
    week_later = F.col("asked") + 7
    over_week = F.col("answered").isNull() | (F.col("answered") > week_later)
    events = ["asked", "answered", "aged", "aged_answered"]
    changes = checkpoint(
        grouped.count()
        .withColumns(
            {
                "aged": F.when(over_week, week_later),
                "aged_answered": F.when(over_week, F.col("answered")),
            }
        )
        .unpivot("count", events, "kind", "day")
        .dropna()
        .groupBy("day")
        .agg(
            *[
                F.sum(
                    F.when(F.col("kind") == event, F.col("count")).otherwise(0)
                ).alias(event)
                for event in events
            ]
        )
    )
    net_open = F.col("asked") - F.col("answered")
    net_aged = F.col("aged") - F.col("aged_answered")
    totals = with_window_measures(
        changes,
        [],
        ["day"],
        open=sum_before(net_open),
        old=sum_before(net_aged),
        next=next_row("day"),
    )

    last_day = (
        changes.filter(F.col("asked") + F.col("answered") > 0)
        .agg(F.max("day"))
        .scalar()
    )
    fill_days = F.sequence("day", F.coalesce(F.col("next.day") - 1, "day"))
    is_change_day = (F.col("date") == F.col("day")).cast("int")
    return (
        totals.withColumn("date", F.explode(fill_days))
        .filter(F.col("date") <= last_day)
        .select(
            F.date_from_unix_date(F.col("date").cast("int")).alias("day"),
            (F.col("asked") * is_change_day).alias("n_asked"),
            (F.col("answered") * is_change_day).alias("n_first_answered"),
            (F.col("open") + net_open).alias("backlog"),
            (F.col("old") + net_aged).alias("backlog_over_week"),
        )
    )


def acceptance_by_answer_order(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute acceptance rate, mean score and mean delay by an answer's chronological position in its question."""
    deduped = answers.select(
        "question_id", "answer_id", "creation_date", "score", "is_accepted"
    ).distinct()
    valid_answers = answer_delays(questions, deduped, sample_from=answers).filter(
        F.col("delay").isNotNull()
    )
    ranked = with_row_number(
        valid_answers,
        "answer_order",
        ["creation_date", "answer_id"],
        ["question_id"],
        answers,
    )
    return ranked.groupBy("answer_order").agg(
        F.count("*").alias("n_answers"),
        (F.count_if("is_accepted") / F.count("*")).alias("accepted_share"),
        F.avg("score").alias("mean_score"),
        F.avg("delay").alias("mean_delay_seconds"),
    )
