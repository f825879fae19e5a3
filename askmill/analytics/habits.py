"""Posting behaviour reports: weekly activity patterns, sessions, streaks and procrastination scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.analytics.tag_trends import filter_dated
from askmill.functions.columns import share_where
from askmill.functions.tags import distinct_tags, explode_tags
from askmill.functions.times import (
    DAY,
    creation_timestamp,
    day_number,
    in_working_hours,
    is_weekend,
    utc_hour,
    utc_weekday,
    to_local_seconds,
)
from askmill.operators.running import (
    OrderedGroups,
    previous_value,
    sum_before,
    with_window_measures,
)
from askmill.operators.skew import lookup_join
from askmill.session import known_time_zones
from askmill.sources.storage import checkpoint, materialize

SESSION_GAP_SECONDS = 1800
NIGHT_END_HOUR = 6
OWN_TOPIC_SECONDS = 30 * DAY
PRIOR_POSTS = 10


def posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Union questions and deduplicated answers as ``owner_id``, ``creation_date`` and ``is_question``.

    Undated posts are dropped.
    """
    question_posts = questions.select(
        "owner_id", "creation_date", F.lit(True).alias("is_question")
    )
    answer_posts = (
        answers.select("answer_id", "owner_id", "creation_date")
        .distinct()
        .drop("answer_id")
    )
    return filter_dated(
        question_posts.unionByName(answer_posts.withColumn("is_question", F.lit(False)))
    )


def get_posts_with_owner(questions: DataFrame, answers: DataFrame) -> DataFrame:
    return posts(questions, answers).filter(F.col("owner_id").isNotNull())


def _build_owner_timelines(
    questions: DataFrame, answers: DataFrame
) -> tuple[OrderedGroups, DataFrame]:
    """Return the per-owner ordering and post counts per owner and second, with the ``pause`` since the previous post."""
    keys = ["owner_id", "creation_date"]
    owner_groups = OrderedGroups(
        ["owner_id"],
        ["creation_date"],
        questions.select(keys).union(answers.select(keys)),
    )
    post_counts = get_posts_with_owner(questions, answers).groupBy(keys)
    post_counts = post_counts.agg(
        F.count("*").alias("n_posts"), F.count_if("is_question").alias("n_questions")
    )
    timeline = owner_groups.annotate(
        owner_groups.split(post_counts), last_post=previous_value("creation_date")
    )
    return owner_groups, timeline.withColumn(
        "pause", F.col("creation_date") - F.col("last_post")
    )


def activity_by_weekday_hour(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count questions, answers and distinct users in each of the 168 hours of the week (UTC)."""
    counts = (
        posts(questions, answers)
        .groupBy(
            utc_weekday("creation_date").alias("weekday"),
            utc_hour("creation_date").alias("hour"),
        )
        .agg(
            F.count_if("is_question").alias("n_questions"),
            F.count_if(~F.col("is_question")).alias("n_answers"),
            F.count_distinct("owner_id").alias("n_users"),
        )
    )
    hour_spine = questions.sparkSession.range(7 * 24).selectExpr(
        "int(id DIV 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    hourly_counts = checkpoint(
        hour_spine.join(counts, ["weekday", "hour"], "left").fillna(0)
    )
    n_posts = F.col("n_questions") + F.col("n_answers")
    return hourly_counts.withColumn(
        "share", F.try_divide(n_posts, hourly_counts.agg(F.sum(n_posts)).scalar())
    )


def working_hours_by_tag(questions: DataFrame) -> DataFrame:
    """Return the shares of each tag's questions asked during working hours, at weekends and at night."""
    weekend_share = share_where(is_weekend("creation_date"))
    shares = (
        filter_dated(questions)
        .select(explode_tags(), "creation_date")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_questions"),
            share_where(in_working_hours("creation_date")).alias("work_share"),
            weekend_share.alias("weekend_share"),
            share_where(utc_hour("creation_date") < NIGHT_END_HOUR).alias(
                "night_share"
            ),
        )
    )
    return shares.withColumn(
        "weekend_lift",
        F.try_divide("weekend_share", questions.agg(weekend_share).scalar()),
    )


def posting_sessions(
    questions: DataFrame, answers: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionise each owner's posts, starting a new session after more than ``gap_seconds`` of inactivity."""
    owner_groups, timeline = _build_owner_timelines(questions, answers)
    new_session_flag = F.coalesce(F.col("pause") > gap_seconds, F.lit(True)).cast("int")
    numbered = owner_groups.annotate(
        timeline, starts_before=sum_before(new_session_flag)
    )
    session_start = F.min("creation_date")
    return numbered.groupBy(
        "owner_id", (F.col("starts_before") + new_session_flag).alias("session_no")
    ).agg(
        creation_timestamp(session_start).alias("started_at"),
        (F.max("creation_date") - session_start).alias("duration_seconds"),
        F.sum("n_questions").alias("n_questions"),
        F.sum(F.col("n_posts") - F.col("n_questions")).alias("n_answers"),
        in_working_hours(session_start).alias("at_work"),
    )


def posting_habits(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each owner's active days, longest streak and pause, peak hour and share of posts in working hours."""
    _, timeline = _build_owner_timelines(questions, answers)
    n_posts = F.col("n_posts")
    hour = utc_hour("creation_date")
    hourly_activity = timeline.groupBy(
        "owner_id", day_number("creation_date").alias("day"), hour.alias("hour")
    ).agg(
        F.sum(n_posts).alias("n_posts"),
        F.sum(n_posts * in_working_hours("creation_date").cast("int")).alias(
            "n_at_work"
        ),
        F.max("pause").alias("pause"),
    )
    # Each owner now has at most one row per calendar hour, so these windows need no skew handling.
    day_rank = F.dense_rank().over(Window.partitionBy("owner_id").orderBy("day"))
    streak_start = F.min("day").over(
        Window.partitionBy("owner_id", F.col("day") - F.col("day_rank"))
    )
    hour_posts = F.sum(n_posts).over(Window.partitionBy("owner_id", "hour"))
    return (
        hourly_activity.withColumn("day_rank", day_rank)
        .withColumns(
            {"streak": F.col("day") - streak_start + 1, "hour_posts": hour_posts}
        )
        .groupBy("owner_id")
        .agg(
            F.sum(n_posts).alias("n_posts"),
            F.max("day_rank").cast("bigint").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            F.coalesce(F.max("pause"), F.when(F.sum(n_posts) > 1, 0)).alias(
                "longest_pause_seconds"
            ),
            F.min_by("hour", F.struct(-F.col("hour_posts"), "hour")).alias("peak_hour"),
            (F.sum("n_at_work") / F.sum(n_posts)).alias("work_share"),
        )
    )


def local_posting_hours(
    questions: DataFrame, answers: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each owner's shares of posts in working hours, at night and at weekends, in DST-aware local time.

    Time zone names are trimmed and matched case-insensitively. The local shares are null for owners without
    a known time zone. ``utc_work_share`` is included to show the error from using UTC instead.
    """
    zones = known_time_zones(questions.sparkSession)
    names, lowercase_names = (
        F.split(F.lit(text), " ") for text in (" ".join(zones), " ".join(zones).lower())
    )
    canonical_zone = F.map_from_arrays(lowercase_names, names)[
        F.lower(F.trim("time_zone"))
    ]
    owner_zones = profiles.select(
        F.col("user_id").alias("owner_id"), canonical_zone.alias("time_zone")
    )
    owner_ids = questions.select("owner_id").union(answers.select("owner_id"))
    posts_with_zone = lookup_join(
        get_posts_with_owner(questions, answers),
        owner_zones,
        ["owner_id"],
        ["creation_date"],
        "left",
        owner_ids,
    )
    return (
        posts_with_zone.withColumn(
            "clock", to_local_seconds("creation_date", F.col("time_zone"))
        )
        .groupBy("owner_id", "time_zone")
        .agg(
            F.count("*").alias("n_posts"),
            share_where(in_working_hours("creation_date")).alias("utc_work_share"),
            share_where(in_working_hours("clock")).alias("work_share"),
            share_where(utc_hour("clock") < NIGHT_END_HOUR).alias("night_share"),
            share_where(is_weekend("clock")).alias("weekend_share"),
        )
    )


def procrastination_scores(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Score each owner from 0 to 1 by the share of their posts that are diversions from work.

    Questions count as work, and posts outside working hours as leisure. A *diversion* is an answer
    posted in working hours to another user's question that shares no tag with any question the answerer
    asked in the previous 30 days. Answers to unknown or untagged questions do not count as diversions.
    The score is the owner's diversion rate, smoothed towards the global rate with a pseudo-count of
    ``PRIOR_POSTS`` posts, so that a single answer cannot produce an extreme score.
    """
    activity = (
        get_posts_with_owner(questions, answers)
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(in_working_hours("creation_date")).alias("n_at_work"),
        )
    )
    diversions = (
        _find_diversions(questions, answers)
        .groupBy("owner_id")
        .agg(F.count("*").alias("n_diversions"))
    )
    owner_stats = checkpoint(activity.join(diversions, "owner_id", "left").fillna(0))
    global_rate = owner_stats.agg(
        F.try_divide(F.sum("n_diversions"), F.sum("n_posts"))
    ).scalar()
    score = (F.col("n_diversions") + global_rate * PRIOR_POSTS) / (
        F.col("n_posts") + PRIOR_POSTS
    )
    return owner_stats.withColumn("procrastination_score", score)


def _find_diversions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the ``owner_id`` and ``answer_id`` of each diversion, as defined in ``procrastination_scores``."""
    work_answers = answers.filter(
        in_working_hours("creation_date") & F.col("owner_id").isNotNull()
    )
    work_answers = work_answers.select(
        "question_id", "answer_id", "owner_id", "creation_date"
    ).distinct()
    question_tags = questions.select(
        "question_id",
        F.col("owner_id").alias("asker_id"),
        distinct_tags().alias("tags"),
    )
    answer_events = (
        lookup_join(
            work_answers,
            question_tags,
            ["question_id"],
            spread_by=["answer_id"],
            sample_from=answers,
        )
        .filter(~F.col("owner_id").eqNullSafe(F.col("asker_id")))
        .select(
            "owner_id", F.explode("tags").alias("tag"), "creation_date", "answer_id"
        )
    )
    question_events = (
        questions.select("owner_id", explode_tags(), "creation_date")
        .dropna()
        .distinct()
    )
    events = materialize(
        answer_events.unionByName(question_events, allowMissingColumns=True)
    )
    is_answer = F.col("answer_id").isNotNull()
    last_asked = previous_value(F.when(~is_answer, F.col("creation_date")))
    return (
        with_window_measures(
            events,
            ["owner_id", "tag"],
            ["creation_date", "answer_id"],
            last_asked=last_asked,
        )
        .filter(is_answer)
        .groupBy("owner_id", "answer_id")
        .agg(
            F.count_if(
                F.col("creation_date") - F.col("last_asked") <= OWN_TOPIC_SECONDS
            ).alias("n_own_topics")
        )
        .filter(F.col("n_own_topics") == 0)
    )
