"""Parse CSV files into rows of cells, using each file's own header.

Spark's CSV source maps all files in a scan onto one schema by position, and it cannot distinguish a short
record from one with empty cells. Snapshots need per-file headers and that distinction, so they are read as
text and split into cells with column expressions. This takes one scan regardless of how many headers differ.

A *record table* has ``file_path``, ``record_no``, ``header`` and ``cells``. Record 0 is the header row.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from askmill.functions.cells import (
    PARSERS,
    ends_in_quotes,
    is_missing,
    split_cells,
    split_records,
)
from askmill.operators.running import OrderedGroups, previous_value, sum_before
from askmill.operators.skew import lookup_join
from askmill.schema import QUESTION_TYPES
from askmill.sources.listing import is_compressed, with_text
from askmill.sources.storage import frees_scratch, materialize, save_table

MAX_WHOLE_FILE_BYTES_SETTING = "spark.askmill.maxWholeFileBytes"
DEFAULT_MAX_WHOLE_FILE_BYTES = 64 << 20
# Estimated cost of opening a file, as the number of bytes a task could read in the same time.
OPEN_COST_BYTES = 1 << 20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_PATTERN = r"[^\n]*+\n|[^\n]++"


def _get_max_whole_file_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_WHOLE_FILE_BYTES_SETTING, str(DEFAULT_MAX_WHOLE_FILE_BYTES))
    )


def _strip_bom() -> Column:
    text = F.col("file_text")
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _parse_whole_files(files: DataFrame) -> DataFrame:
    """Build a record table by parsing each file in a single task, without a shuffle."""
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    return (
        files.select(*passthrough_cols, split_records(_strip_bom()).alias("records"))
        .withColumn("header", split_cells(F.get("records", 0)))
        .select(
            *passthrough_cols,
            "header",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(F.col("record").isNotNull())
        .select(
            *passthrough_cols,
            F.col("record_no").cast("bigint"),
            "header",
            split_cells("record").alias("cells"),
        )
    )


@frees_scratch
def _parse_file_splits(pieces: DataFrame) -> DataFrame:
    """Build a record table in parallel from line-aligned file splits that begin at byte offset ``start``.

    Only the grouping of lines into records differs from ``_parse_whole_files``. A line starts a record unless
    it begins inside a quoted cell. Each line either *resets* the quote state to a fixed value, *toggles* it,
    or leaves it unchanged. The state is therefore determined by the last reset and the number of toggles since.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("file_text", "start")
    ]
    text = F.when(F.col("start") == 0, _strip_bom()).otherwise(F.col("file_text"))
    lines = pieces.select(
        *passthrough_cols,
        "start",
        F.posexplode(F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0)),
    )
    lines = materialize(lines.withColumnRenamed("col", "line"))
    file_groups = OrderedGroups(["file_path"], ["start", "pos"], lines)

    line = F.col("line")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    transitions = {
        "opens": ends_in_quotes(line, False).cast("int"),
        "stays_open": ends_in_quotes(line, True).cast("int"),
    }
    blocks = file_groups.split(lines).withColumns(transitions)
    with_toggles = file_groups.annotate(
        blocks, flips=sum_before((opens > stays_open).cast("int"))
    )
    with_resets = file_groups.annotate(
        with_toggles,
        settled=previous_value(F.when(opens == stays_open, opens + F.col("flips"))),
    )
    starts_record = 1 - (F.zeroifnull("settled") + F.col("flips")) % 2
    record_lines = with_resets.filter(
        (starts_record == 0) | ~line.isin("\n", "\r\n", "\r")
    )

    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "pos", "line")))["line"], ""
    )
    records = materialize(
        file_groups.annotate(record_lines, starts_before=sum_before(starts_record))
        .groupBy(
            *passthrough_cols,
            (F.col("starts_before") + starts_record - 1).alias("record_no"),
        )
        .agg(split_cells(F.get(split_records(record), 0)).alias("cells"))
    )
    headers = records.filter(is_header()).select(
        "file_path", F.col("cells").alias("header")
    )
    return lookup_join(records, headers, ["file_path"], spread_by=["record_no"])


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse a DataFrame with ``file_path`` and ``file_text`` into a record table, preserving other columns."""
    is_large = F.octet_length("file_text") > _get_max_whole_file_bytes(
        files.sparkSession
    )
    if files.filter(is_large).isEmpty():
        return _parse_whole_files(files)
    large_file_records = _parse_file_splits(
        files.filter(is_large).withColumn("start", F.lit(0))
    )
    return _parse_whole_files(files.filter(~is_large)).unionByName(large_file_records)


def get_file_stats(files: DataFrame) -> Row:
    """Return ``n_files``, ``n_bytes``, the ``largest`` file size and ``n_compressed`` for a file listing."""
    size_aggs = F.expr("zeroifnull(sum(size)) AS n_bytes"), F.expr(
        "zeroifnull(max(size)) AS largest"
    )
    return files.agg(
        F.count("*").alias("n_files"),
        *size_aggs,
        F.count_if(is_compressed()).alias("n_compressed"),
    ).first()


def read_csv_records(files: DataFrame, file_stats: Row | None = None) -> DataFrame:
    """Read a record table from a materialized file listing with ``file_path`` and ``size``, preserving other columns.

    Files up to ``spark.askmill.maxWholeFileBytes`` are parsed by the task that reads them. Larger files are
    read in parallel in splits of that size and produce the same records. A compressed file, whose uncompressed
    size is unknown, is decompressed into splits by a single task and then parsed in parallel.
    """
    spark = files.sparkSession
    max_bytes = _get_max_whole_file_bytes(files.sparkSession)
    size = F.col("size")
    n_files, n_bytes, largest, n_compressed = file_stats or get_file_stats(files)
    cost_bytes = n_bytes + n_files * OPEN_COST_BYTES
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(cost_bytes / (2 * DEFAULT_MAX_WHOLE_FILE_BYTES)),
    )

    def read_splits(predicate: Column) -> DataFrame:
        offsets = F.sequence(
            F.lit(0), F.when(is_compressed(), 0).otherwise(size - 1), F.lit(max_bytes)
        )
        splits = files.filter(predicate & (size > 0)).withColumn(
            "start", F.explode(offsets)
        )
        splits = splits.withColumn("end", F.col("start") + max_bytes).repartition(
            n_partitions, "file_path", "start"
        )
        return with_text(splits, "file_text").drop("size", "end")

    needs_split = (size > max_bytes) | is_compressed()
    records = _parse_whole_files(read_splits(~needs_split).drop("start"))
    return (
        records.unionByName(_parse_file_splits(read_splits(needs_split)))
        if largest > max_bytes or n_compressed
        else records
    )


def is_header() -> Column:
    return F.col("record_no") == 0


def has_extra_cells() -> Column:
    return F.size("cells") > F.size("header")


def has_missing_cells() -> Column:
    return F.size("cells") < F.size("header")


def is_valid_record() -> Column:
    """Return whether a record is a data row with no more cells than its header."""
    return ~is_header() & ~has_extra_cells()


def get_cell(name: str) -> Column:
    """Return the cell text for column ``name``, or null if the file lacks the column or the record is too short."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def typed_cell(
    name: str, na_in_text: bool = False, undocumented_type: str = "string"
) -> Column:
    """Parse a cell using its type in the data dictionary, falling back to ``undocumented_type``."""
    text = (
        F.when(~is_missing(get_cell(name)), get_cell(name))
        if na_in_text
        else get_cell(name)
    )
    return PARSERS[QUESTION_TYPES.get(name, undocumented_type)](text).alias(name)


def quarantine_overlong_records(records: DataFrame, quarantine_table: str) -> DataFrame:
    """Write records with more cells than their header to ``quarantine_table`` and return that table."""
    return save_table(
        records.filter(has_extra_cells()).select(
            "file_path", "record_no", "header", "cells"
        ),
        quarantine_table,
    )
