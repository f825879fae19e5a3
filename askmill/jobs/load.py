"""Load the final dataset for analysis and report its shape."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askmill.sources.dataset import (
    count_rows_per_part,
    read_stored_dataset,
    with_analysis_types,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedDataset:
    """The typed questions and the stored dataset's shape. ``parts`` holds the row count of each part file."""

    questions: DataFrame
    n_rows: int
    n_columns: int
    parts: dict[str, int]


def load_dataset(
    spark: SparkSession, path: str, file_format: str = "csv", infer_types: bool = False
) -> LoadedDataset:
    stored_df = read_stored_dataset(spark, path, file_format, infer_types)
    rows_per_part = count_rows_per_part(stored_df)
    dataset = LoadedDataset(
        with_analysis_types(stored_df),
        sum(rows_per_part.values()),
        len(stored_df.columns),
        rows_per_part,
    )
    log.info(
        "loaded %d rows and %d columns from %s", dataset.n_rows, dataset.n_columns, path
    )
    return dataset
