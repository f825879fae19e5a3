"""Tokenisation and term extraction for question titles and bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName
from askmill.functions.tags import distinct_tags

LETTERS = r"\p{L}+"
LETTERS_OR_DIGITS = r"[\p{L}\p{N}]+"


def words(text: ColumnOrName, pattern: str = LETTERS_OR_DIGITS) -> Column:
    """Lowercase the text and extract the tokens matching ``pattern``. Return an empty array for null input."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0), F.array())


def prefixed(values: Column, prefix: str) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(prefix), value))


def plain_text() -> Column:
    """Concatenate a question's title and body, replacing each HTML tag in the body with a space."""
    return F.concat_ws(" ", "title", F.regexp_replace("body", "<[^>]*+>", " "))


def subject_terms() -> Column:
    """Return a question's title tokens, including duplicates, and its distinct tags prefixed with ``tag:``."""
    return F.concat(words("title"), prefixed(distinct_tags(), "tag:"))


def has_code() -> Column:
    return F.coalesce(F.col("body").contains("<code>"), F.lit(False))
