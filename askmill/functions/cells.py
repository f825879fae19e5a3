"""Column expressions for CSV parsing, formatting and type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

# Strings that CSV tools commonly write for a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching time linear and stack depth constant on long bodies.
# A quote opens a quoted section only at the start of a cell. Anywhere else it is a literal, as in: 5" disk.
_QUOTED_CELL_PREFIX = r'(?<![^,\n])"(?:[^"]+|"")*+'
_RECORD = rf'(?:[^"\r\n]+|{_QUOTED_CELL_PREFIX}"?|"|\r(?!\n|\z))++'
_COMMA_AND_CELL = rf",((?:{_QUOTED_CELL_PREFIX})?[^,]*)"
_UNCLOSED_QUOTE = rf'\A(?:[^"]+|{_QUOTED_CELL_PREFIX}"|(?<=[^,])")*+"'
_DOUBLED_OR_CLOSING_QUOTE = r'(?s)"("|.*)'
_INTEGER = r"\A-?[0-9]+(?=(?:\.0)?\z)"
_DECIMAL = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping blank lines. Line breaks inside quotes do not end a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted cell."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _UNCLOSED_QUOTE
    )


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into unquoted cells, without padding or truncating. Text after a closing quote is preserved."""

    def unquote(cell: Column) -> Column:
        content = F.regexp_replace(
            F.substr(cell, F.lit(2)), _DOUBLED_OR_CLOSING_QUOTE, "$1"
        )
        return F.when(cell.startswith('"'), content).otherwise(cell)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_COMMA_AND_CELL), 1),
        unquote,
    )


def format_record(cells: ColumnOrName) -> Column:
    """Format an array of cells as a newline-terminated CSV record. Nulls are written as empty cells."""

    def quote(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return F.concat(F.array_join(F.transform(cells, quote), ",", ""), F.lit("\n"))


def is_missing(cell: ColumnOrName) -> Column:
    return F.coalesce(cell, F.lit("")).isin(*MISSING_MARKERS)


def parse_text(cell: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.nullif(as_column(cell), F.lit(""))


def parse_integer(cell: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and ``.0`` suffix. Return null on invalid input or overflow."""
    return F.regexp_substr(cell, F.lit(_INTEGER)).try_cast("bigint")


def parse_float(cell: ColumnOrName) -> Column:
    cell = as_column(cell)
    return F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))


def parse_boolean(cell: ColumnOrName) -> Column:
    cell = as_column(cell)
    return F.when(cell.rlike(r"(?i)\A(?:true|false)\z"), cell.try_cast("boolean"))


PARSERS = {
    "boolean": parse_boolean,
    "bigint": parse_integer,
    "double": parse_float,
    "string": parse_text,
}
# Display names for Spark types in reports.
TYPE_NAMES = {
    "boolean": "boolean",
    "bigint": "integer",
    "double": "float",
    "string": "string",
}


def infer_type(cell: ColumnOrName) -> Column:
    """Aggregate to the first Spark type in ``PARSERS`` that parses all non-missing cells; null if all are missing."""
    has_value = ~is_missing(cell)
    type_checks = [
        F.bool_and(F.when(has_value, parse(cell).isNotNull()))
        for parse in PARSERS.values()
    ]
    return F.coalesce(
        *[F.when(check, data_type) for check, data_type in zip(type_checks, PARSERS)]
    )
