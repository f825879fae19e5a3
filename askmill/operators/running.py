"""Skew-tolerant window operations: row numbers, running sums and lag/lead values.

A standard window processes each group in one task. Here a hot group is first split into contiguous
blocks at sampled sort keys. The window is computed per block, then combined with cross-block values
from a table with one row per block. Groups that are not hot cost the same as a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from askmill.functions.columns import ColumnOrName, as_column, sort_key
from askmill.operators.skew import SAMPLES_PER_BLOCK, sample_blocks

BLOCK_COL = "_block"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window expression that can be computed per block and merged across blocks.

    ``summarise(value, order)`` aggregates a block to one value. ``over(value, window)`` is applied both to
    the rows of a block and to a group's block summaries. ``merge(within, across)`` combines the two results.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over the group's preceding rows, or 0 if there are none."""
    return WindowMeasure(
        as_column(value),
        summarise=lambda value, _: F.sum(value),
        over=lambda value, window: F.zeroifnull(
            F.sum(value).over(_preceding_rows(window))
        ),
        merge=lambda within, across: within + F.zeroifnull(across),
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows in the group."""
    return sum_before(F.lit(1))


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum over the group's preceding rows."""
    return WindowMeasure(
        as_column(value),
        summarise=lambda value, _: F.max(value),
        over=lambda value, window: F.max(value).over(_preceding_rows(window)),
        merge=F.greatest,
    )


def previous_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null value in the group's preceding rows."""
    return WindowMeasure(
        as_column(value),
        summarise=lambda value, order: F.max_by(
            value, F.when(value.isNotNull(), order)
        ),
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        merge=F.coalesce,
    )


def next_row(*columns: ColumnOrName) -> WindowMeasure:
    """Return a measure for a struct of ``columns`` from the group's next row, or null on its last row."""
    return WindowMeasure(
        F.struct(*columns),
        summarise=F.min_by,
        over=lambda value, window: F.lead(value).over(window),
        merge=F.coalesce,
    )


def total(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        as_column(value),
        summarise=lambda value, _: F.sum(value),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        merge=lambda within, across: F.coalesce(across, within),
    )


class OrderedGroups:
    """A skew-tolerant window partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be ascending and have no ties. Empty ``keys`` puts all rows in one group.

    Block boundaries are sampled from ``sample_from``. Any DataFrame with these columns gives the same
    results, so it can be a cheaper scan with a similar distribution. Multiple ``annotate`` calls on the
    result of one ``split`` reuse its shuffle. ``sample_options`` are passed to ``sample_blocks``.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        sample_from: DataFrame,
        **sample_options: int,
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._group = sort_key(*keys) if keys else F.lit(0)
        self._place = sort_key(*order)
        self._point = F.struct(self._group.alias("group"), self._place.alias("place"))
        range_key_type = sample_from.select(self._point).schema[0].dataType.toNullable()

        bounds = _choose_block_boundaries(sample_from, self._point, **sample_options)
        self.n_blocks = len(bounds) + 1
        # The first block's lower bound is an all-null key, which sorts before every row.
        bounds_json = F.lit(
            "[" + ",".join(["{}", *(bound.point for bound in bounds)]) + "]"
        )
        self._starts = F.sort_array(
            F.from_json(bounds_json, ArrayType(range_key_type), _LOSSLESS_JSON_OPTIONS)
        )
        group_hash = F.xxhash64(self._group.cast(range_key_type["group"].dataType))
        self._in_cut_group = group_hash.isin(
            list({bound.group_hash for bound in bounds})
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Add the block number, defined as the number of blocks that start at or before the row.

        The binary search is unrolled into one projection per step so that it stays in whole-stage codegen.
        """
        df = df.withColumn("_point", self._point)
        block = F.lit(0)
        for bit in reversed(range(self.n_blocks.bit_length())):
            reached_bound = F.get(self._starts, block + ((1 << bit) - 1)) <= F.col(
                "_point"
            )
            df = df.withColumn(
                BLOCK_COL, block + F.when(reached_bound, 1 << bit).otherwise(0)
            )
            block = F.col(BLOCK_COL)
        return df.drop("_point")

    def annotate(self, split_df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to the output of ``split``."""
        window = Window.partitionBy(*self._keys, BLOCK_COL).orderBy(*self._order)
        within_block_cols = {
            name: m.over(m.value, window) for name, m in measures.items()
        }
        if self.n_blocks == 1:
            return split_df.withColumns(within_block_cols)
        # Safe to broadcast: only split groups are included, so there are at most two rows per boundary.
        cross_block_df = F.broadcast(self._carried(split_df, measures))
        # Repartition explicitly, or input already partitioned by the keys alone would not be redistributed.
        return (
            split_df.repartition(*self._keys, BLOCK_COL)
            .withColumns(within_block_cols)
            .join(
                cross_block_df,
                sort_key(*self._keys, BLOCK_COL).eqNullSafe(F.col("_carried_to")),
                "left",
            )
            .withColumns(
                {
                    name: m.merge(F.col(name), F.col("_carried")[name])
                    for name, m in measures.items()
                }
            )
            .drop("_carried_to", "_carried")
        )

    def _carried(
        self, split_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the cross-block measure values for each block of a split group."""
        summaries = (
            split_df.filter(self._in_cut_group)
            .groupBy(*self._keys, BLOCK_COL)
            .agg(
                *[
                    m.summarise(m.value, self._place).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(BLOCK_COL)
        cross_block = F.struct(
            *[m.over(F.col(name), window).alias(name) for name, m in measures.items()]
        )
        return summaries.select(
            sort_key(*self._keys, BLOCK_COL).alias("_carried_to"),
            cross_block.alias("_carried"),
        )


def _choose_block_boundaries(
    df: DataFrame, range_key: Column, **sample_options: int
) -> list[Row]:
    """Sample evenly spaced boundaries within each hot group and return them as JSON with their group hash."""
    sample = sample_blocks(df, range_key, **sample_options)
    if sample is None:
        return []
    keys_df = sample.select(
        F.to_json("value", _LOSSLESS_JSON_OPTIONS), F.xxhash64("value.group")
    ).toDF("point", "group_hash")
    groups = groupby(keys_df.collect(), key=lambda row: row.group_hash)
    return [
        bound
        for _, group_rows in groups
        for bound in list(group_rows)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
    ]


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sample_from: DataFrame | None = None,
    known_size: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order``."""
    groups = OrderedGroups(
        keys, order, df if sample_from is None else sample_from, known_size=known_size
    )
    return groups.annotate(groups.split(df), **measures).drop(BLOCK_COL)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    known_size: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group of ``keys``, or globally if there are no keys."""
    counted_df = with_window_measures(
        df, keys, order, sample_from, known_size, **{output_col: count_before()}
    )
    return counted_df.withColumn(output_col, F.col(output_col) + 1)
