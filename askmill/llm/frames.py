"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askmill.operators.skew import lookup_join
from askmill.session import setting

MAX_BROADCAST_SETTING = "spark.askmill.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 10 << 20
MAX_CLASSES = 256
SMALL_BATCH_BYTES = 7_800_000

_DRAWS = 1 << 52
_MAX_SLICES, _ROWS_PER_SLICE = 100, 50


def whole_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a non-null key shared by duplicate rows. It sorts by ``doc_id``, with null ids last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return docs.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack(packed: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input columns nested by ``pack``, adding or replacing the given columns."""
    names = packed.schema["row"].dataType.names
    restored_cols = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return packed.select(
        *restored_cols, *[column.alias(name) for name, column in columns.items()]
    )


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    return docs.withColumns(
        {name: struct[name] for name in docs.select(struct).schema[0].dataType.names}
    )


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the size of Arrow batches sent to Python workers, for memory-intensive stages."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", SMALL_BATCH_BYTES
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``lookup`` with unique keys. Broadcast it if its measured size allows, otherwise salt."""
    n_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if fits_broadcast(df.sparkSession, n_bytes):
        return df.join(F.broadcast(lookup), join_key, how)
    return lookup_join(df, lookup, [join_key], [salt_col], how)


def sample_per_class(
    df: DataFrame, label_col: str, limit: int, hash_cols: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return a sample of at most ``limit`` rows per non-null ``label_col`` value, and each value's total row count.

    Rows with the lowest hash of ``hash_cols`` are selected, so the sample is independent of partitioning.
    Most other rows are filtered out before the shuffle, and the remainder are ranked within several hash buckets.
    """
    sizes = dict(
        df.dropna(subset=[label_col])
        .groupBy(label_col)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    row_hash = F.pmod(F.xxhash64(*hash_cols), F.lit(_DRAWS))
    cutoff = F.when(F.col(label_col).isNull(), 0)
    for value, size in sizes.items():
        cutoff = cutoff.when(
            F.col(label_col) == value, int(_DRAWS * min(1.0, (1.2 * limit + 50) / size))
        )
    n_buckets = min(_MAX_SLICES, ceil(limit / _ROWS_PER_SLICE))
    rank = F.row_number().over(
        Window.partitionBy(label_col, row_hash % n_buckets).orderBy(row_hash)
    )
    is_sampled = (F.col("_place") <= limit // n_buckets) | F.col(label_col).isin(
        [v for v in sizes if sizes[v] <= limit]
    )
    ranked = df.filter(row_hash < cutoff).withColumn("_place", rank)
    return ranked.filter(is_sampled).drop("_place"), dict(sorted(sizes.items()))


def sample_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` documents and return their ``text``."""
    rows = docs.select("doc_id", "text", F.lit(0).alias("everything"))
    return sample_per_class(rows, "everything", limit, ["doc_id", "text"])[0].select(
        whole_text().alias("text")
    )
