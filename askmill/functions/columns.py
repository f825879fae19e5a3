"""Helpers for column expressions and sort keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.schema import QUESTION_TYPES

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def source_file(df: DataFrame) -> Column:
    """Return the source file path of each row."""
    return df.metadataColumn("_metadata")["file_path"]


def floor_div(col: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    col, divisor = as_column(col), F.lit(divisor)
    return F.call_function("div", col - F.pmod(col, divisor), divisor)


def signed_log(col: ColumnOrName) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)`` to compress heavy tails on both sides of zero."""
    col = as_column(col).cast("double")
    return F.signum(col) * F.log1p(F.abs(col))


def share_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def nulls_last(col: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that put nulls last.

    Unlike ``asc_nulls_last``, these are ordinary expressions, so they also work inside ``min_by`` and structs.
    """
    col = as_column(col)
    return [col.isNull(), col]


def descending(col: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that put an integer column in descending order, nulls last."""
    col = as_column(col)
    return [col.isNull(), F.bitwise_not(col)]


def sort_key(*keys: ColumnOrName) -> Column:
    """Combine ascending sort keys into a single comparable struct."""
    return F.struct(
        *[as_column(key).alias(f"k{index}") for index, key in enumerate(keys)]
    )


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make names single-line and case-insensitively unique: ``Title`` becomes ``Title_1`` to avoid ``title``."""
    reserved, result = {"", *QUESTION_TYPES}, []
    for name in names:
        candidate = base_name = " ".join(name.splitlines())
        suffix = 0
        while candidate.lower() in reserved and (
            name not in QUESTION_TYPES or name in result
        ):
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        reserved.add(candidate.lower())
        result.append(candidate)
    return result
