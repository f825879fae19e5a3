"""Point-in-interval matching with an equi-join instead of a range join.

The integers are covered by nested grids, each 32 times coarser than the last. An interval is the disjoint
union of a few cells per grid, and a point lies in one cell per grid. A point is in an interval if and only if
the two share a cell, in which case they share exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

CELL_KEY = ["level", "cell"]

_BITS_PER_LEVEL = 5
_MAX_LEVELS = 13


def count_grid_levels(max_length: int) -> int:
    """Return the number of grid levels needed for intervals of up to ``max_length`` integers."""
    return min(_MAX_LEVELS, max(max_length.bit_length() - 1, 0) // _BITS_PER_LEVEL + 1)


def _explode_levels(n_levels: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1)))


def _cell_id(value: Column) -> Column:
    return F.call_function("shiftright", value, F.col("level") * _BITS_PER_LEVEL)


def _range_array(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def explode_point_cells(
    points: DataFrame, value: ColumnOrName, n_levels: int
) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``cell`` that contains its value."""
    return points.withColumn("level", _explode_levels(n_levels)).withColumn(
        "cell", _cell_id(as_column(value))
    )


def explode_open_interval_cells(
    intervals: DataFrame, low: ColumnOrName, high: ColumnOrName, n_levels: int
) -> DataFrame:
    """Explode each open interval (``low``, ``high``) into one row per covering cell, at most 62 per level."""
    start = _cell_id(as_column(low)) + 1
    end = _cell_id(as_column(high))
    coarse_start = F.shiftleft(
        F.shiftright(start - 1, _BITS_PER_LEVEL) + 1, _BITS_PER_LEVEL
    )
    coarse_end = F.shiftleft(F.shiftright(end, _BITS_PER_LEVEL), _BITS_PER_LEVEL)
    boundary_cells = F.concat(
        _range_array(start, coarse_start), _range_array(coarse_end, end)
    )
    cells = F.when(coarse_start < coarse_end, boundary_cells).otherwise(
        _range_array(start, end)
    )
    return intervals.withColumn("level", _explode_levels(n_levels)).withColumn(
        "cell", F.explode(cells)
    )
