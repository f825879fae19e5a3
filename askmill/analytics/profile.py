"""Dataset profiling: column statistics, volumes over time and metric correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.times import period_label, utc_day
from askmill.operators.running import sum_before, total, with_window_measures
from askmill.operators.skew import lookup_join
from askmill.schema import QUESTION_TYPES
from askmill.sources.storage import materialize

METRICS = ("answer_count", "favorite_count", "score", "view_count")


def dataset_profile(questions: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count, min, max and mean of each column in the question schema.

    For string columns, the min, max and mean are computed on the string length.
    """

    def to_struct(name: str, dtype: str) -> Column:
        text, number = (
            (F.col(name), F.length(name))
            if dtype == "string"
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.alias("text"),
            number.cast("bigint").alias("number"),
        )

    unpivoted = questions.select(
        F.inline(
            F.array(*[to_struct(name, dtype) for name, dtype in QUESTION_TYPES.items()])
        )
    )
    n, number = F.col("count"), F.col("number")
    profiles = (
        unpivoted.groupBy("column_name", "text", "number")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(F.when(number.isNull(), n)).alias("n_nulls"),
            F.count(number).alias("n_distinct"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (
                F.sum(number.cast("double") * n) / F.sum(F.when(number.isNotNull(), n))
            ).alias("mean_value"),
        )
    )
    columns = questions.sparkSession.tvf.explode(F.lit(list(QUESTION_TYPES))).toDF(
        "column_name"
    )
    return columns.join(profiles, "column_name", "left").fillna(
        0, ["n_nulls", "n_distinct"]
    )


def volume_rollup(questions: DataFrame) -> DataFrame:
    """Roll up questions, answered questions, distinct askers and views by day, month and year, with a grand total."""
    daily = questions.groupBy(utc_day("creation_date").alias("day"), "owner_id").agg(
        F.count("*").alias("n_questions"),
        F.count_if(F.col("answer_count") > 0).alias("n_answered"),
        F.sum(F.zeroifnull("view_count")).alias("total_views"),
    )
    periods = {
        "day": period_label("day", "yyyy-MM-dd"),
        "month": period_label("day", "yyyy-MM"),
        "year": period_label("day", "yyyy"),
        "total": F.lit("all"),
    }
    return (
        daily.withColumns(periods)
        .unpivot(
            ["owner_id", "n_questions", "n_answered", "total_views"],
            list(periods),
            "level",
            "period",
        )
        .groupBy("level", "period")
        .agg(
            F.sum("n_questions").alias("n_questions"),
            F.sum("n_answered").alias("n_answered"),
            F.count_distinct("owner_id").alias("n_askers"),
            F.sum("total_views").alias("total_views"),
        )
    )


def metric_correlations(questions: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of metrics, over questions where both are non-null.

    Questions are pre-aggregated to counts per value pair, and ranks are derived from value histograms.
    """
    pair_keys = ["column_a", "column_b"]
    pairs = list(combinations(METRICS, 2))
    values = F.array(
        *[
            F.struct(F.lit(a), F.lit(b), F.col(a).alias("x"), F.col(b).alias("y"))
            for a, b in pairs
        ]
    )
    observations = (
        questions.select(F.inline(values)).toDF(*pair_keys, "x", "y").dropna()
    )
    value_counts = materialize(observations.groupBy(*pair_keys, "x", "y").count())

    deviations = materialize(_deviations(value_counts, pair_keys))
    centred = value_counts
    for axis in ("x", "y"):
        axis_deviations = deviations.filter(F.col("axis") == axis).select(
            *pair_keys, F.col("value").alias(axis), F.col("deviation").alias(f"d{axis}")
        )
        centred = lookup_join(
            centred,
            axis_deviations,
            [*pair_keys, axis],
            spread_by=["x", "y"],
            sample_from=value_counts,
        )

    def compute_correlation(field: str) -> Column:
        n = F.col("count")
        dx = F.col("dx")[field]
        dy = F.col("dy")[field]
        has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
        return F.when(
            has_variance,
            F.try_divide(
                F.sum(n * dx * dy), F.sqrt(F.sum(n * dx * dx) * F.sum(n * dy * dy))
            ),
        )

    correlations = centred.groupBy(*pair_keys).agg(
        F.sum("count").alias("n_questions"),
        compute_correlation("value").alias("pearson"),
        compute_correlation("rank").alias("spearman"),
    )
    all_pairs = questions.sparkSession.tvf.inline(
        F.array(*[F.struct(F.lit(a), F.lit(b)) for a, b in pairs])
    )
    return (
        all_pairs.toDF(*pair_keys)
        .join(correlations, pair_keys, "left")
        .fillna(0, ["n_questions"])
    )


def _deviations(value_counts: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Compute the deviations of each value and its average rank from their means, per metric pair and axis."""
    keys = [*pair_keys, "axis"]
    histogram = value_counts.unpivot([*pair_keys, "count"], ["x", "y"], "axis", "value")
    n = F.col("n")
    value = F.col("value").cast("double")
    ranked = with_window_measures(
        histogram.groupBy(*keys, "value").agg(F.sum("count").alias("n")),
        keys,
        ["value"],
        histogram,
        n_below=sum_before(n),
        n_all=total(n),
        value_sum=total(n * value),
    )
    deviation = F.struct(
        (value - F.col("value_sum") / F.col("n_all")).alias("value"),
        (F.col("n_below") + (n - F.col("n_all")) / 2).alias("rank"),
    )
    return ranked.select(*keys, "value", deviation.alias("deviation"))
