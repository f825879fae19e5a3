"""Exact percentiles of groups that are too large for one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.operators.running import sum_before, total, with_window_measures
from askmill.sources.storage import materialize


def value_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct ``value``, including null, with its row count ``n``.

    ``n_below`` counts the group's smaller values, and ``n_values`` counts all its non-null values.
    """
    counts = materialize(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(F.count("*").alias("n"))
    )
    n_non_null = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    return with_window_measures(
        counts,
        keys,
        ["value"],
        n_below=sum_before(n_non_null),
        n_values=total(n_non_null),
    )


def histogram_percentile(fraction: float) -> Column:
    """Aggregate a ``value_histogram`` to a percentile, interpolating linearly between the closest ranks."""
    rank = (F.col("n_values") - 1) * fraction
    value = F.col("value").cast("double")
    lower = F.max(F.when(F.col("n_below") <= F.floor(rank), value))
    upper = F.max(F.when(F.col("n_below") <= F.ceil(rank), value))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def histogram_mean() -> Column:
    """Aggregate a ``value_histogram`` to the mean of its non-null values."""
    return F.try_divide(
        F.sum(F.col("value").cast("double") * F.col("n")), F.max("n_values")
    )
