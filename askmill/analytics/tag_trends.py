"""Tag usage trends and per-tag engagement metrics.

Each report first aggregates questions to counts per tag and period. A tag's row count is then bounded by
the number of periods, regardless of its popularity, so windows partitioned by tag are safe from skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import share_where
from askmill.functions.tags import explode_tags
from askmill.functions.times import utc_day, utc_month, utc_week
from askmill.operators.dedupe import top_per_key
from askmill.operators.quantiles import histogram_percentile, value_histogram
from askmill.operators.running import with_row_number
from askmill.sources.storage import materialize

BURST_BASELINE_DAYS = 28
BURST_DEVIATIONS = 3
BURST_MIN_QUESTIONS = 5
FLAT_SLOPE = 1e-15


def filter_dated(questions: DataFrame) -> DataFrame:
    return questions.filter(F.col("creation_date").isNotNull())


def tag_counts(
    questions: DataFrame, period_fn: Callable[[str], Column], period_col: str
) -> DataFrame:
    """Return ``n_questions`` per tag and period in which it is used, with the period in ``period_col``."""
    tag_rows = filter_dated(questions).select(
        explode_tags(), period_fn("creation_date").alias(period_col)
    )
    return tag_rows.groupBy("tag", period_col).agg(F.count("*").alias("n_questions"))


def _month_totals(questions: DataFrame) -> DataFrame:
    """Count questions per month, including untagged ones. At twelve rows a year, the result is safe to broadcast."""
    return (
        filter_dated(questions)
        .groupBy(utc_month("creation_date").alias("month"))
        .agg(F.count("*").alias("month_total"))
    )


def monthly_trends(questions: DataFrame) -> DataFrame:
    """Compute each tag's monthly count, share and change since its first use, zero-filling missing months."""
    totals = _month_totals(questions)
    tag_window = Window.partitionBy("tag").orderBy("month")
    next_use = F.lead("month").over(tag_window)
    intervals = tag_counts(questions, utc_month, "month").withColumns(
        {
            "used": F.col("month"),
            "until": F.coalesce(
                F.add_months(next_use, -1), totals.agg(F.max("month")).scalar()
            ),
        }
    )
    n_months = F.months_between("until", "used").cast("int")
    filled = intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), n_months))
    ).select(
        "tag",
        F.add_months("used", "step").alias("month"),
        F.when(F.col("step") == 0, F.col("n_questions"))
        .otherwise(0)
        .alias("n_questions"),
    )
    count = F.col("n_questions")
    prev_count = F.lag("n_questions").over(tag_window)
    return filled.join(F.broadcast(totals), "month", "left").select(
        "tag",
        "month",
        "n_questions",
        (count / F.col("month_total")).alias("share"),
        (count - prev_count).alias("change"),
        F.try_divide(count - prev_count, prev_count).alias("growth"),
    )


def top_tags_weekly(questions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most used tags per week, with their rank among all tags in the previous week."""
    counts = materialize(tag_counts(questions, utc_week, "week_start"))
    ranked = with_row_number(
        counts, "place", [-F.col("n_questions"), "tag"], keys=["week_start"]
    )
    rank = F.col("place").cast("int")
    prev_ranks = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        "tag",
        rank.alias("previous_rank"),
    )
    top_k = ranked.filter(rank <= k).join(prev_ranks, ["week_start", "tag"], "left")
    return top_k.select(
        "week_start", rank.alias("tag_rank"), "tag", "n_questions", "previous_rank"
    )


def trend_slopes(questions: DataFrame) -> DataFrame:
    """Compute the mean, least-squares slope and peak month of each tag's monthly share.

    Months in which a tag is unused contribute nothing to the sums, so no zero-filling is needed.
    """
    x = F.year("month") * 12 + F.month("month")
    totals = _month_totals(questions)
    x_stats = totals.agg(
        F.struct(
            F.count("*").alias("n"),
            F.avg(x).alias("mean"),
            F.var_pop(x).alias("variance"),
        )
    )
    monthly = tag_counts(questions, utc_month, "month").join(
        F.broadcast(totals), "month"
    )
    monthly = monthly.withColumn("axis", x_stats.scalar())
    share = F.col("n_questions") / F.col("month_total")
    slope = F.sum(
        F.try_divide(
            share * (x - F.col("axis.mean")), F.col("axis.variance") * F.col("axis.n")
        )
    )
    return monthly.groupBy("tag").agg(
        F.sum("n_questions").alias("n_questions"),
        F.sum(share / F.col("axis.n")).alias("mean_share"),
        F.when(F.abs(slope) < FLAT_SLOPE, 0.0).otherwise(slope).alias("slope"),
        F.min_by("month", F.struct(-share, "month")).alias("peak_month"),
    )


def detect_bursts(questions: DataFrame) -> DataFrame:
    """Find days when a tag's count is more than three standard deviations above its mean over the prior four weeks."""
    n_days = BURST_BASELINE_DAYS
    window = (
        Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-n_days, -1)
    )
    n = F.col("n_questions").cast("decimal(14, 0)")
    first_day = questions.agg(utc_day(F.min("creation_date"))).scalar()
    daily_stats = tag_counts(questions, utc_day, "day").withColumns(
        {
            "total": F.zeroifnull(F.sum(n).over(window)),
            "squares": F.zeroifnull(F.sum(n * n).over(window)),
        }
    )
    # Scale both sides by the number of days and square them, so the comparison uses exact integer arithmetic.
    scaled_diff = n * n_days - F.col("total")
    scaled_var = F.col("squares") * n_days - F.col("total") * F.col("total")
    is_burst = (
        (n >= BURST_MIN_QUESTIONS)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > scaled_var * BURST_DEVIATIONS**2)
    )
    return daily_stats.filter(
        is_burst & (F.date_diff("day", first_day) >= n_days)
    ).select(
        "tag",
        "day",
        "n_questions",
        (F.col("total").cast("double") / n_days).alias("baseline_mean"),
        (F.sqrt(scaled_var) / n_days).alias("baseline_sd"),
    )


def engagement(questions: DataFrame) -> DataFrame:
    """Aggregate askers, views, favourites, score and the share of unanswered questions per tag."""
    tag_rows = questions.select(
        explode_tags(),
        "owner_id",
        "view_count",
        "favorite_count",
        "score",
        "answer_count",
    )
    view_histogram = value_histogram(tag_rows, ["tag"], "view_count")
    medians = view_histogram.groupBy("tag").agg(
        histogram_percentile(0.5).alias("median_views")
    )
    totals = tag_rows.groupBy("tag").agg(
        F.count("*").alias("n_questions"),
        F.count_distinct("owner_id").alias("n_askers"),
        F.sum("view_count").alias("total_views"),
        F.sum("favorite_count").alias("total_favorites"),
        F.avg("score").alias("mean_score"),
        share_where(F.col("answer_count") == 0).alias("unanswered_share"),
    )
    return totals.join(medians, "tag").select(
        *totals.columns[:-2], "median_views", *totals.columns[-2:]
    )


def top_questions(questions: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-scoring questions per tag, breaking ties by view count and then id."""
    tag_rows = questions.select(
        explode_tags(), "question_id", "title", "score", "view_count"
    )
    order_by = [
        F.desc_nulls_last(name) for name in ("score", "view_count", "question_id")
    ]
    top_k = top_per_key(tag_rows, ["tag"], order_by, k, "place")
    return top_k.select("tag", "place", "question_id", "title", "score", "view_count")
