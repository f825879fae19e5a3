"""Validate snapshot records against the data dictionary and quarantine the invalid ones."""

from __future__ import annotations

import logging
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.cells import is_missing, parse_integer
from askmill.functions.tags import is_tag_list
from askmill.schema import COUNTER_COLUMNS, INTEGER_COLUMNS, QUESTION_COLUMNS
from askmill.sources.csv_records import (
    get_cell,
    is_header,
    has_extra_cells,
    has_missing_cells,
    typed_cell,
)
from askmill.sources.dataset import with_analysis_types
from askmill.sources.snapshots import SnapshotSet
from askmill.sources.storage import save_table, temporary_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Output tables: typed ``clean`` records, and ``rejected`` records with their raw cells and failed ``rules``."""

    clean: DataFrame
    rejected: DataFrame
    n_clean: int
    n_rejected: int


def failed_rules() -> Column:
    """Return the names of the rules a record fails. A record with the wrong cell count skips all other checks."""
    missing = {name: is_missing(get_cell(name)) for name in (*INTEGER_COLUMNS, "tags")}
    parsed = {name: parse_integer(get_cell(name)) for name in INTEGER_COLUMNS}
    rules = {
        "no_id": missing["question_id"],
        "no_date": missing["creation_date"],
        "bad_integer": reduce(
            operator.or_,
            [~missing[name] & parsed[name].isNull() for name in INTEGER_COLUMNS],
        ),
        "negative_count": F.least(*[parsed[name] for name in COUNTER_COLUMNS]) < 0,
        "bad_tags": ~missing["tags"] & ~is_tag_list(get_cell("tags")),
    }
    rule_results = F.array(
        *[F.when(failed, rule).otherwise("passed") for rule, failed in rules.items()]
    )
    return (
        F.when(has_missing_cells(), F.lit(["too_short"]))
        .when(has_extra_cells(), F.lit(["too_long"]))
        .otherwise(F.array_remove(rule_results, "passed"))
    )


def validate_snapshots(snapshots: SnapshotSet, folder: str) -> ValidationResult:
    """Write ``<folder>/clean`` and ``<folder>/rejected``, and reconcile their row counts with the input."""
    with temporary_table(
        snapshots.records().filter(~is_header()).withColumn("rules", failed_rules())
    ) as records:
        is_valid = F.size("rules") == 0
        typed = records.filter(is_valid).select(
            "file_path", "record_no", *map(typed_cell, QUESTION_COLUMNS), _extra_cells()
        )
        clean = save_table(with_analysis_types(typed), f"{folder}/clean")
        invalid = records.filter(~is_valid).select(
            "file_path", "record_no", "header", "cells", "rules"
        )
        rejected = save_table(invalid, f"{folder}/rejected")
        n_read = records.count()
    result = ValidationResult(clean, rejected, clean.count(), rejected.count())
    if result.n_clean + result.n_rejected != n_read:
        raise RuntimeError(
            f"read {n_read} records, but wrote {result.n_clean} clean and {result.n_rejected} rejected"
        )
    log.info(
        "validated %d records: %d clean, %d rejected",
        n_read,
        result.n_clean,
        result.n_rejected,
    )
    return result


def _extra_cells() -> Column:
    """Return a map of column name to cell value for columns that are not in the data dictionary."""
    fields = F.map_from_arrays("header", "cells")
    return F.map_filter(fields, lambda name, _: ~name.isin(*QUESTION_COLUMNS)).alias(
        "extras"
    )
