"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askmill.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_pages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw API responses, one row per run and page, from Parquet, JSON Lines or another Spark format."""
    return (
        spark.read.schema(TABLE_SCHEMAS["api_responses"]).format(file_format).load(path)
    )


def read_runs(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the collection runs with their row limits and completion times."""
    return (
        spark.read.schema(TABLE_SCHEMAS["collect_runs"]).format(file_format).load(path)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
