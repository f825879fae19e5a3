"""Newest-first ordering of questions: by creation date, then id, both descending with nulls last."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import (
    descending,
    deduplicate_column_names,
    floor_div,
    named,
    source_file,
)
from askmill.operators.running import with_row_number
from askmill.schema import PAGE_SIZE


def newest_first() -> list[Column]:
    return [F.desc_nulls_last("creation_date"), F.desc_nulls_last("question_id")]


def sort_newest_first(questions: DataFrame) -> DataFrame:
    return questions.orderBy(*newest_first())


def number_newest_first(
    questions: DataFrame,
    sample_from: DataFrame | None = None,
    known_size: int | None = None,
    parts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``sort_pos``, a global 1-based row number in newest-first order.

    ``parts`` is the result of ``count_rows_per_part`` for a dataset that was written newest first and is read
    in full. Its files are consecutive ranges of the feed, so each is numbered by one task and no extra pass
    is needed to find range boundaries.
    """
    order = [*descending("creation_date"), *descending("question_id")]
    if not parts:
        return with_row_number(
            questions, "sort_pos", order, sample_from=sample_from, known_size=known_size
        )
    file_col, part_col, offset_col = deduplicate_column_names(
        [*questions.columns, "_file", "_part", "_rows_before"]
    )[-3:]
    offsets = list(accumulate(parts.values(), initial=0))[:-1]
    file_offsets = pa.table(
        {
            file_col: list(parts),
            part_col: pa.array(range(len(parts)), "int32"),
            offset_col: offsets,
        }
    )
    by_file = questions.withColumn(file_col, source_file(questions))
    by_file = by_file.join(
        questions.sparkSession.createDataFrame(file_offsets), file_col
    ).repartitionById(len(parts), part_col)
    numbered = with_row_number(
        by_file, "sort_pos", order, keys=[part_col], known_size=0
    )
    return numbered.withColumn("sort_pos", F.col(offset_col) + F.col("sort_pos")).drop(
        file_col, part_col, offset_col
    )


def paginate(questions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add each question's ``page`` in the feed and its ``page_pos`` within that page, both 1-based."""
    offset = F.col("sort_pos") - 1
    page_columns = {
        "page": floor_div(offset, page_size) + 1,
        "page_pos": (offset % page_size + 1).cast("int"),
    }
    return number_newest_first(questions).withColumns(page_columns).drop("sort_pos")


def newest_page(
    questions: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the feed using top-k rather than a full sort. Use ``paginate`` for deep pagination."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    return sort_newest_first(questions).offset((page - 1) * page_size).limit(page_size)


def preview(questions: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` newest questions, numbered in ``sort_pos``."""
    newest = number_newest_first(sort_newest_first(questions).limit(n), known_size=n)
    return newest.select(F.col("sort_pos").cast("int"), *map(named, questions.columns))
