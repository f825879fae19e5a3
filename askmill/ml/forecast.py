"""Forecast weekly question counts for tags with sufficient history.

A tag's forecast is its recency-weighted share of the site's questions, times the site's recent weekly
volume. Sharing one volume estimate lets small tags use a long history without lagging behind the site's
growth. The decay half-life is selected by holding out the last weeks of the history for validation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.analytics.tag_trends import filter_dated, tag_counts
from askmill.functions.times import WEEK, epoch_seconds
from askmill.sources.storage import checkpoint

ORIGIN = date(2026, 5, 4)
HORIZON_WEEKS = 4
RECENT_WEEKS = 8
MIN_HISTORY_QUESTIONS = 50
HALF_LIVES = (4, 8, 16, 32)


def _count_between(start_week: int, end_week: int) -> Column:
    in_range = F.col("week").between(start_week, end_week - 1)
    return F.sum(F.when(in_range, F.col("n_questions")).otherwise(0))


def _estimate_weekly_level(
    site_totals: dict[int, int], end_week: int, half_life: int
) -> Column:
    """Return an aggregate expression for a tag's expected weekly count, using only weeks before ``end_week``."""
    history = {week: total for week, total in site_totals.items() if week < end_week}
    weighted_total = sum(
        total * 2 ** (week / half_life) for week, total in history.items()
    )
    if not weighted_total:
        return F.lit(0.0)
    recent_weeks = range(max(end_week - RECENT_WEEKS, min(history)), end_week)
    site_level = sum(history.get(week, 0) for week in recent_weeks) / len(recent_weeks)
    weighted_count = F.when(
        F.col("week") < end_week,
        F.col("n_questions") * 2 ** (F.col("week") / half_life),
    ).otherwise(0.0)
    return F.sum(weighted_count) * (site_level / weighted_total)


def forecast_tag_volume(questions: DataFrame, origin: date = ORIGIN) -> DataFrame:
    """Return each tag's ``forecast``, ``actual`` count and eight-week ``baseline`` for the four weeks from ``origin``."""

    def to_week_offset(epoch_col: str) -> Column:
        return F.floor((F.col(epoch_col) - epoch_seconds(origin)) / WEEK)

    def build_forecast_struct(end_week: int) -> Column:
        levels = [
            _estimate_weekly_level(site_totals, end_week, half_life)
            for half_life in HALF_LIVES
        ]
        actuals = [
            _count_between(week, week + 1)
            for week in range(end_week, end_week + HORIZON_WEEKS)
        ]
        return F.struct(
            F.array(*levels).alias("levels"), F.array(*actuals).alias("actuals")
        )

    # Safe to collect: one row per week.
    site_totals = dict(
        filter_dated(questions)
        .groupBy(to_week_offset("creation_date"))
        .count()
        .collect()
    )
    tag_forecasts = checkpoint(
        tag_counts(questions, to_week_offset, "week")
        .groupBy("tag")
        .agg(
            F.sum(F.when(F.col("week") < 0, F.col("n_questions"))).alias("n_history"),
            (_count_between(-RECENT_WEEKS, 0) / RECENT_WEEKS).alias("baseline"),
            build_forecast_struct(-HORIZON_WEEKS).alias("rehearsal"),
            build_forecast_struct(0).alias("final"),
        )
        .filter(F.col("n_history") >= MIN_HISTORY_QUESTIONS)
    )
    validation_df = tag_forecasts.select(
        "rehearsal.levels", F.explode("rehearsal.actuals").alias("actual")
    )
    abs_errors = [
        F.abs(F.col("levels")[index] - F.col("actual"))
        for index in range(len(HALF_LIVES))
    ]
    total_errors = validation_df.agg(
        *[F.zeroifnull(F.sum(error)) for error in abs_errors]
    ).first()

    return tag_forecasts.select(
        "*", F.posexplode("final.actuals").alias("week", "actual")
    ).select(
        "tag",
        F.date_add(F.lit(origin), F.col("week") * 7).alias("week_start"),
        "actual",
        "baseline",
        F.col("final.levels")[total_errors.index(min(total_errors))].alias("forecast"),
    )
