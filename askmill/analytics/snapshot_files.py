"""Snapshot file profiling: row counts, inferred schemas and nested owner data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.cells import TYPE_NAMES, infer_type, is_missing
from askmill.functions.columns import sort_key
from askmill.functions.names import claimed_rows
from askmill.functions.owners import with_owner
from askmill.operators.running import with_row_number
from askmill.sources.csv_records import (
    get_cell,
    is_header,
    has_extra_cells,
    is_valid_record,
)
from askmill.sources.snapshots import merge_order
from askmill.sources.storage import checkpoint


def summarise_files(records: DataFrame) -> DataFrame:
    """Return ``header``, ``n_records`` and ``n_overlong`` (records with extra cells) for each non-blank file."""
    return records.groupBy("root_rank", "snapshot", "file_path", "header").agg(
        F.count_if(~is_header()).alias("n_records"),
        F.count_if(has_extra_cells()).alias("n_overlong"),
    )


def snapshot_counts(
    manifest: DataFrame, records: DataFrame, summarised: bool = False
) -> DataFrame:
    """Compare the actual row count of each snapshot in the manifest with the count in its file name.

    Set ``summarised`` if ``records`` has already been aggregated by ``summarise_files``.
    """
    n_records = F.sum("n_records") if summarised else F.count_if(~is_header())
    counts = records.groupBy("root_rank", "snapshot").agg(
        F.max(F.size("header")).alias("n_columns"), n_records.alias("n_records")
    )
    return (
        manifest.join(counts, ["root_rank", "snapshot"], "left")
        .fillna(0, ["n_columns", "n_records"])
        .select(
            "file_path",
            "file_rank",
            "n_columns",
            "n_records",
            claimed_rows("snapshot").alias("claimed_rows"),
        )
        .withColumn("count_matches", F.col("claimed_rows") == F.col("n_records"))
    )


def union_schema(records: DataFrame) -> DataFrame:
    """Return the union of all snapshot columns in first-seen order, with types inferred from all values."""
    cells = records.filter(~has_extra_cells()).select(
        "*", F.posexplode("cells").alias("pos", "cell")
    )
    value = F.when(~is_header(), F.col("cell"))
    # Only header cells have a sort key, so all values of a column fall into one group of a hash aggregation.
    header_sort_key = F.when(is_header(), sort_key(*merge_order(), "pos"))
    column_stats = (
        cells.groupBy(
            F.get("header", "pos").alias("column_name"), header_sort_key.alias("place")
        )
        .agg(
            F.count_if(is_header()).alias("n_files"),
            F.count_if(~is_missing(value)).alias("n_values"),
            infer_type(value).alias("inferred_type"),
        )
        .groupBy("column_name")
        .agg(
            F.min("place").alias("first_seen"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_values").alias("n_values"),
            F.coalesce(F.max("inferred_type"), F.lit("empty")).alias("inferred_type"),
        )
    )
    return (
        with_row_number(checkpoint(column_stats), "column_pos", ["first_seen"])
        .replace(TYPE_NAMES, subset=["inferred_type"])
        .select(
            "column_name",
            F.col("column_pos").cast("int"),
            "n_files",
            "n_values",
            "inferred_type",
        )
    )


def extract_owners(records: DataFrame) -> DataFrame:
    """Return one row per asker in the ``owner`` column. Identical cells are grouped first and parsed only once."""
    cell_counts = (
        records.filter(is_valid_record())
        .groupBy(get_cell("owner").alias("cell"))
        .count()
    )
    owners = (
        with_owner(cell_counts, "cell")
        .select("count", "owner.*")
        .filter(F.col("user_id").isNotNull())
    )
    return owners.groupBy("user_id").agg(
        F.min("display_name").alias("display_name"),
        F.sum("count").alias("n_records"),
        F.min("reputation").alias("min_reputation"),
        F.max("reputation").alias("max_reputation"),
    )
