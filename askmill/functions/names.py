"""Snapshot file names: ``[<run>~]<prefix>_<rows>_<YYYYMMDD_HHMM>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName
from askmill.functions.times import HOUR, utc_day, utc_hour

_RUN_SEPARATOR = "~"


def snapshot_name(prefix: str, n_rows: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Build a snapshot file name from its row count and save time, truncated to the minute in UTC."""
    seconds = F.unix_seconds(timestamp)
    day = F.date_format(utc_day(seconds), "yyyyMMdd")
    minute = F.floor(F.pmod(seconds, HOUR) / 60)
    return F.format_string(
        "%s_%d_%s_%02d%02d.csv", F.lit(prefix), n_rows, day, utc_hour(seconds), minute
    )


def name_stamp(file_name: ColumnOrName) -> Column:
    """Extract the ``YYYYMMDD_HHMM`` string preceding ``.csv``, or null if there is none."""
    return F.regexp_substr(file_name, F.lit(r"[0-9]{8}_[0-9]{4}(?=\.csv\z)"))


def saved_at(file_name: ColumnOrName) -> Column:
    """Parse the UTC timestamp in a file name, returning null if it is missing or invalid."""
    field_spans = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2))
    year, *rest = (
        F.substring(name_stamp(file_name), start, length).cast("int")
        for start, length in field_spans
    )
    return F.try_make_timestamp(F.nullif(year, F.lit(0)), *rest, F.lit(0), F.lit("UTC"))


def claimed_rows(file_name: ColumnOrName) -> Column:
    """Extract the row count declared in a file name, or null if there is none."""
    return F.regexp_extract(
        file_name, r"raw_([0-9]+)_[0-9]{8}_[0-9]{4}\.csv\z", 1
    ).try_cast("bigint")


def name_with_run(run_id: ColumnOrName, file_name: ColumnOrName) -> Column:
    """Prefix a file name with its run id so that runs with the same row count and finish minute cannot collide.

    The run id is percent-encoded, including dots and underscores, because Spark skips files that start with either.
    """
    encoded = F.replace(
        F.replace(F.url_encode(run_id), F.lit("_"), F.lit("%5F")),
        F.lit("."),
        F.lit("%2E"),
    )
    return F.concat_ws(_RUN_SEPARATOR, encoded, file_name)


def run_in_name(stored_name: ColumnOrName) -> Column:
    return F.try_url_decode(F.substring_index(stored_name, _RUN_SEPARATOR, 1))


def name_without_run(stored_name: ColumnOrName) -> Column:
    return F.substring_index(stored_name, _RUN_SEPARATOR, -1)


def rows_in_stored_name(stored_name: ColumnOrName) -> Column:
    """Extract the row count from a name built by ``snapshot_name``, regardless of its prefix."""
    return F.try_element_at(F.split(stored_name, "_"), F.lit(-3)).try_cast("bigint")
