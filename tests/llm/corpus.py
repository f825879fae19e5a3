"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
LONG_TEXT = "\n".join(
    f"line {n % 1000} of one very long and repetitive document" for n in range(60_000)
)

# Covers nulls in every column, blank texts, duplicate content, a duplicate row, unusual whitespace and a 3 MB text.
EDGE_CASE_ROWS = [
    (1, "The quick brown fox\njumps over the lazy dog", "en", "web"),
    (2, None, None, None),
    (3, "", "en", "web"),
    (4, " \t\r\n\x0b\x0c ", None, "web"),
    (5, "  THE quick\tbrown fox \r\nJUMPS over the lazy dog\n", "en", None),
    (6, "Ünïcode İ wörds 🙂\x1c\0 stay WHOLE too", "de", "books"),
    (6, "Ünïcode İ wörds 🙂\x1c\0 stay WHOLE too", "de", "books"),
    (None, "jumps over the lazy dog", "en", "books"),
    (-7, "one", "en", "web"),
    (2**40, LONG_TEXT, "en", "logs"),
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "line",
    "lines",
    "place",
    "draw",
    "block",
    "shard",
    "frame",
    "findings",
    "origin",
    "a.b",
    "fingerprint",
    "score",
    "spans",
    "grade",
    "n_tokens",
    "n_lines",
    "weight",
    "contaminated",
)


def create_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def create_numbered_documents(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return create_documents(spark, list(enumerate(texts)))


def create_edge_case_documents(
    spark: SparkSession, extra_rows: list[tuple] = ()
) -> DataFrame:
    return create_documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_corpus_sql(query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(
                f"{data_dir('sf0.01')}/{table_name}.parquet"
            ).create_view(table_name)
        return pa.table(connection.sql(query))
