"""Strict parsing of strings that must contain exactly one JSON value.

Spark's parsers ignore trailing content after a value. To detect it, the input is wrapped in an array and
followed by a checksum. If the checksum is parsed as the second element, there was no trailing content.
The checksum is a hash of the input, so the input cannot spoof it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName

_CHECKSUM_FIELD = "hash_of_the_text"
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_checksum(text: ColumnOrName) -> Column:
    return F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_CHECKSUM_FIELD}":'),
        F.xxhash64(text),
        F.lit("}]"),
    )


def parse_strictly(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON object into a struct with the given fields, returning null for any other input."""
    parsed = F.from_json(
        _wrap_with_checksum(text),
        f"array<struct<{fields}, {_CHECKSUM_FIELD}: bigint>>",
        _STRICT_OPTIONS,
    )
    return F.transform(
        F.array(parsed),
        lambda pair: F.when(
            F.get(pair, 1)[_CHECKSUM_FIELD] == F.xxhash64(text), pair[0]
        ),
    )[0]


def parse_variant(text: ColumnOrName) -> Column:
    """Parse any JSON value into a variant, returning null for invalid JSON."""

    def verify_and_unwrap(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(
            pair, f"$[1].{_CHECKSUM_FIELD}", "bigint"
        ) == F.xxhash64(text)
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(
        F.array(F.try_parse_json(_wrap_with_checksum(text))), verify_and_unwrap
    )[0]
