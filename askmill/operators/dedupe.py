"""Deduplication and top-k selection per key. Every operator reduces rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, named, sort_key


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable,
) -> DataFrame:
    values = F.struct(*[named(name) for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(values, sort_key(*order)).alias("_winner")
    )
    return selected.select(*keys, "_winner.*").select(*map(named, df.columns))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order``.

    Null keys compare as equal, and nulls in the selected row are never filled from other rows.
    """
    return _select_row_per_key(df, keys, order, F.min_by)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key in ascending ``order``, with nulls sorted first."""
    return _select_row_per_key(df, keys, order, F.max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows for each key, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit: each task sends at most ``k`` rows per key to the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)
