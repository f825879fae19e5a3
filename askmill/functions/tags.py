"""Parse tag lists stored as strings: ``['a', 'b']``, ``["a","b"]`` or ``[]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_TAG_LIST = rf"\A\s*\[\s*+(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*+)?\s*\]\s*\z"
_TAG = r"""['"]((?<=')[^']*|[^"]*)['"]"""


def is_tag_list(text: ColumnOrName = "tags") -> Column:
    return as_column(text).rlike(_TAG_LIST)


def parse_tags(text: ColumnOrName = "tags") -> Column:
    """Parse a tag list, preserving order, case and duplicates. Return null for null or malformed input."""
    return F.when(is_tag_list(text), F.regexp_extract_all(text, F.lit(_TAG), 1))


def distinct_tags(text: ColumnOrName = "tags") -> Column:
    """Return a question's distinct tags, or an empty array for null or malformed input."""
    return F.coalesce(F.array_distinct(parse_tags(text)), F.array())


def first_tag(text: ColumnOrName = "tags") -> Column:
    return F.get(parse_tags(text), 0)


def explode_tags(text: ColumnOrName = "tags") -> Column:
    """Explode a tag list into one row per distinct tag, in a column named ``tag``."""
    return F.explode(distinct_tags(text)).alias("tag")
