"""Operators for DataFrames whose schema is only known at runtime."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from askmill.functions.cells import PARSERS, TYPE_NAMES, infer_type, is_missing
from askmill.functions.columns import (
    ColumnOrName,
    as_column,
    deduplicate_column_names,
    named,
    sort_key,
)
from askmill.schema import REQUIRED_COLUMNS

_TYPE_REPLACEMENTS = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}
_FIELD_OR_TYPE = re.compile(r"`[^`]*`|\w+:|OBJECT|VOID|VARIANT|DECIMAL\((\d+),(\d+)\)")
# The number of digits in a 64-bit integer, and the precision Spark uses when widening one to a decimal.
_LONG_DIGITS, _WIDENED_LONG_DIGITS = 19, 20


def require_columns(columns: Iterable[str], source_name: str) -> None:
    """Raise ValueError if any column required to identify and sort questions is missing."""
    present = set(columns)
    if missing := [name for name in REQUIRED_COLUMNS if name not in present]:
        raise ValueError(
            f"required columns are absent from {source_name}: {', '.join(missing)}"
        )


def union_snapshots(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping first-seen column order and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_ordered_column_names(
    df: DataFrame, names_col: ColumnOrName, order: Sequence[ColumnOrName]
) -> list[str]:
    """Return the distinct column names in an array column, ordered by the row and position of first occurrence."""
    name_lists = df.select(
        as_column(names_col).alias("names"), sort_key(*order).alias("row")
    )
    distinct_lists = name_lists.groupBy("names").agg(F.min("row").alias("row"))
    positions = distinct_lists.select("row", F.posexplode("names").alias("pos", "name"))
    first_positions = (
        positions.groupBy("name")
        .agg(F.min(F.struct("row", "pos")).alias("place"))
        .coalesce(1)
    )
    return first_positions.agg(
        F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    ).first()[0]


def _to_column_type(match: re.Match) -> str:
    """Map a variant type to a column type. Decimals become doubles unless they hold integers beyond 64 bits."""
    if not match[1]:
        return _TYPE_REPLACEMENTS.get(match[0], match[0])
    precision, scale = int(match[1]), int(match[2])
    exceeds_long = precision - scale > _WIDENED_LONG_DIGITS or (
        scale == 0 and precision >= _LONG_DIGITS
    )
    return match[0] if exceeds_long else "DOUBLE"


def infer_record_schema(
    records: DataFrame, order: Sequence[ColumnOrName]
) -> StructType:
    """Infer the merged schema of the JSON objects in the ``item`` column, with fields in first-seen order."""
    variant_ddl = records.agg(
        F.schema_of_variant_agg(F.try_parse_json("item"))
    ).first()[0]
    if variant_ddl == "VOID":
        return StructType()
    if not variant_ddl.startswith("OBJECT"):
        raise ValueError("every item must be a JSON object")
    fields = StructType.fromDDL(_FIELD_OR_TYPE.sub(_to_column_type, variant_ddl))
    return StructType(
        [
            fields[name]
            for name in get_ordered_column_names(
                records, F.json_object_keys("item"), order
            )
        ]
    )


def records_to_table(
    records: DataFrame,
    schema: StructType | str | None = None,
    order: Sequence[ColumnOrName] = ("run_id", "row_pos"),
) -> DataFrame:
    """Replace the JSON column ``item`` with one typed column per field. Nested values are not flattened.

    A field whose name collides with another column, ignoring case, gets a suffix such as ``_1``.
    """
    schema = infer_record_schema(records, order) if schema is None else schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    other_cols = [name for name in records.columns if name != "item"]
    field_names = deduplicate_column_names([*other_cols, *schema.names])[
        len(other_cols) :
    ]
    item_type = StructType(
        [StructField(name, field.dataType) for name, field in zip(field_names, schema)]
    )
    return records.withColumn(
        "item", F.from_json("item", schema).cast(item_type)
    ).select(*map(named, other_cols), "item.*")


def encode_nested(df: DataFrame) -> DataFrame:
    """Encode array, struct and map columns as JSON strings so they can be written to CSV."""
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    return df.withColumns({name: F.to_json(named(name)) for name in nested_cols})


def coerce_types(
    df: DataFrame, types: Mapping[str, str] | None = None, na_in_text: bool = False
) -> DataFrame:
    """Cast string columns to ``boolean``, ``bigint``, ``double`` or ``string``.

    Columns not listed in ``types`` get the first type that fits all their values, inferred in one pass.
    Unparseable values become null. String columns keep markers such as ``NA`` unless ``na_in_text`` is set.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    types = dict(types or {})
    if untyped_cols := [name for name in string_cols if name not in types]:
        inferred_types = df.agg(
            *[infer_type(named(name)) for name in untyped_cols]
        ).first()
        types.update(
            {
                name: dtype or "string"
                for name, dtype in zip(untyped_cols, inferred_types)
            }
        )

    def cast_column(name: str):
        column = named(name)
        return PARSERS[types[name]](
            F.when(~is_missing(column), column) if na_in_text else column
        )

    return df.withColumns({name: cast_column(name) for name in string_cols})


def typed_cells(df: DataFrame, columns: Mapping[str, Column]) -> Column:
    """Build an array with one struct per column in ``columns``.

    Each struct has ``column_name``, ``stored_type`` and one value field per type, such as ``float_value``.
    """

    def build_cell(name: str, column: Column, column_type: str) -> Column:
        values = [
            (column if dtype == column_type else F.lit(None).cast(dtype)).alias(
                f"{label}_value"
            )
            for dtype, label in TYPE_NAMES.items()
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(TYPE_NAMES[column_type]).alias("stored_type"),
            *values,
        )

    types = [dtype for _, dtype in df.select(*columns.values()).dtypes]
    cells = list(map(build_cell, columns, columns.values(), types))
    return (
        F.array(*cells)
        if cells
        else F.array_repeat(build_cell("", F.lit(""), "string"), 0)
    )


def count_distinct_keys(
    df: DataFrame, keys: Sequence[str] = ("question_id",)
) -> DataFrame:
    """Return the exact number of distinct keys, counting null as one value."""
    return df.select(*keys).distinct().agg(F.count("*").alias("unique_questions"))


def dataset_shape(df: DataFrame) -> DataFrame:
    """Return one row with counts of rows, columns, distinct questions and duplicates that a merge would drop."""
    rows_per_question = df.groupBy("question_id").count()
    return rows_per_question.agg(
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.count("*").alias("unique_questions"),
    ).withColumn("surplus_rows", F.col("n_rows") - F.col("unique_questions"))
