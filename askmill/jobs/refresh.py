"""Incrementally refresh a stored dataset from the snapshot archive, writing only changed rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.analytics.archive import (
    ARCHIVE_ROW_KEY,
    FETCH_ORDER,
    get_rows_by_keys,
    get_first_copy_keys,
)
from askmill.operators.dedupe import latest_by_key
from askmill.operators.skew import lookup_join
from askmill.schema import TABLE_SCHEMAS
from askmill.sources.storage import (
    materialize,
    save_table,
    get_stored_bytes,
    temporary_table,
)
from askmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

STORE_SCHEMA = f"{TABLE_SCHEMAS['questions']}, source_snapshot_id bigint"
# The action and table version of the last upsert that changed the row.
_LAST_CHANGE = "last_change struct<action: string, version: bigint>"


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed dataset, the quarantined records and the number of questions per action."""

    questions: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def open_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the stored dataset. ``source_snapshot_id`` is null for rows that did not come from the archive."""
    return VersionedTable(
        spark, path, f"{STORE_SCHEMA}, {_LAST_CHANGE}", keys=["question_id"]
    )


def create_store(questions: DataFrame, path: str) -> VersionedTable:
    """Initialise a store from a release of the questions dataset. An existing store is left unchanged."""
    store = open_store(questions.sparkSession, path)
    store.replace(questions, version=0)
    return store


def _quarantine_rows(invalid_rows: DataFrame, path: str) -> DataFrame:
    reason = F.when(F.col("question_id").isNull(), "no_id").otherwise(
        "unknown_snapshot"
    )
    return save_table(
        invalid_rows.dropDuplicates(ARCHIVE_ROW_KEY).withColumn("reason", reason), path
    )


def append_unseen(
    store: VersionedTable,
    archive_rows: DataFrame,
    manifest: DataFrame,
    quarantine_path: str,
) -> RefreshResult:
    """Insert the first archived record of each question missing from the store.

    Existing rows are never updated, so reruns are idempotent. Records without a question id or a
    manifest entry are written to ``quarantine_path``.
    """
    has_id = F.col("question_id").isNotNull()
    unknown_snapshots = materialize(
        archive_rows.select("snapshot_id")
        .distinct()
        .join(manifest, "snapshot_id", "left_anti")
    )
    orphaned_rows = lookup_join(
        archive_rows.filter(has_id),
        unknown_snapshots,
        ["snapshot_id"],
        spread_by=["row_pos"],
        how="left_semi",
    )
    quarantined = _quarantine_rows(
        archive_rows.filter(~has_id).unionByName(orphaned_rows), quarantine_path
    )

    n_existing = store.read().count()
    new_keys = materialize(
        get_first_copy_keys(archive_rows.filter(has_id), manifest).join(
            store.near(archive_rows), "question_id", "left_anti"
        )
    )
    store.append(
        get_rows_by_keys(archive_rows, new_keys).withColumnRenamed(
            "snapshot_id", "source_snapshot_id"
        )
    )

    counts = {"inserted": new_keys.count(), "kept": n_existing}
    log.info("appended to %s: %s", store.path, counts)
    return RefreshResult(store.read().drop("last_change"), quarantined, counts)


def upsert_newer(
    store: VersionedTable, archive_rows: DataFrame, quarantine_path: str
) -> RefreshResult:
    """Insert new questions and update those whose archived record has a strictly later ``last_activity_date``.

    The returned questions include an ``action`` column: ``inserted``, ``updated`` or ``kept``. All changes
    are committed atomically, so an interrupted upsert leaves the table unchanged. Only the affected id
    ranges are rewritten. Records without a question id are written to ``quarantine_path``.
    """
    has_id = F.col("question_id").isNotNull()
    quarantined = _quarantine_rows(archive_rows.filter(~has_id), quarantine_path)

    candidates = latest_by_key(
        archive_rows.filter(has_id),
        ["question_id"],
        ["last_activity_date", *FETCH_ORDER],
    )
    # Wrap the date in a struct so that null compares as earlier than any date.
    activity = F.struct("last_activity_date")
    existing = store.near(
        archive_rows, known_bytes=get_stored_bytes(archive_rows)
    ).select("question_id", activity.alias("stored_activity"))
    action = F.when(F.col("stored_activity").isNull(), "inserted").when(
        activity > F.col("stored_activity"), "updated"
    )
    changes = (
        candidates.join(existing, "question_id", "left")
        .withColumn("action", action)
        .filter(action.isNotNull())
    )
    version = store.next_version()
    n_existing = store.count()
    with temporary_table(
        changes.withColumnRenamed("snapshot_id", "source_snapshot_id")
    ) as changes:
        counts = {"inserted": 0, "updated": 0} | dict(
            changes.groupBy("action").count().collect()
        )
        last_change = F.struct("action", F.lit(version).alias("version"))
        store.add(changes.withColumn("last_change", last_change), version, staged=True)

    counts["kept"] = n_existing - counts["updated"]
    log.info("upserted into %s: %s", store.path, counts)
    latest_action = F.when(
        F.col("last_change.version") == version, F.col("last_change.action")
    ).otherwise("kept")
    return RefreshResult(
        store.read().withColumn("action", latest_action).drop("last_change"),
        quarantined,
        counts,
    )
