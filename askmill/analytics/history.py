"""Change history derived from the snapshot archive: versions, view growth, coverage gaps and deletions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.analytics.archive import FETCH_ORDER
from askmill.functions.tags import distinct_tags, is_tag_list
from askmill.functions.times import DAY, MICROS_PER_SECOND, day_number
from askmill.operators.dedupe import latest_by_key
from askmill.operators.intervals import (
    CELL_KEY,
    count_grid_levels,
    explode_open_interval_cells,
    explode_point_cells,
)
from askmill.operators.running import (
    OrderedGroups,
    count_before,
    next_row,
    max_before,
    previous_value,
    sum_before,
    total,
    with_window_measures,
)
from askmill.operators.skew import lookup_join
from askmill.sources.storage import materialize

VERSIONED_COLUMNS = ("title", "tags", "score", "answer_count")


def question_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 question history, collapsing consecutive copies that match on the versioned columns."""
    copies = archive.filter(F.col("question_id").isNotNull()).select(
        "question_id", *FETCH_ORDER, *VERSIONED_COLUMNS
    )
    question_groups = OrderedGroups(["question_id"], FETCH_ORDER, sample_from=copies)
    values = F.struct(*VERSIONED_COLUMNS)
    observations = question_groups.annotate(
        question_groups.split(copies.distinct()),
        before=previous_value(values),
        offset=count_before(),
        n_sightings=total(F.lit(1)),
    )
    version_starts = question_groups.annotate(
        observations.filter(~values.eqNullSafe(F.col("before"))),
        versions_before=count_before(),
        successor=next_row("fetched_at", "offset"),
    )
    return version_starts.select(
        "question_id",
        (F.col("versions_before") + 1).cast("int").alias("version_no"),
        *VERSIONED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        F.col("successor.fetched_at").alias("valid_to"),
        (F.coalesce("successor.offset", "n_sightings") - F.col("offset")).alias(
            "n_copies"
        ),
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each question in a ``question_history`` that was valid at ``timestamp``."""
    ts = F.lit(timestamp)
    return history.filter(
        (F.col("valid_from") <= ts)
        & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    )


def tag_edits(archive: DataFrame) -> DataFrame:
    """Count each tag's additions and removals between consecutive observations of a question with parseable tags."""
    copies = archive.filter(F.col("question_id").isNotNull() & is_tag_list()).select(
        "question_id", *FETCH_ORDER, "tags"
    )
    observations = with_window_measures(
        copies.distinct(),
        ["question_id"],
        FETCH_ORDER,
        archive,
        old_tags=previous_value("tags"),
    )
    is_added = F.array_contains("new", F.col("tag"))
    return (
        observations.filter(F.col("tags") != F.col("old_tags"))
        .select(
            distinct_tags("old_tags").alias("old"), distinct_tags("tags").alias("new")
        )
        .withColumn(
            "tag",
            F.explode(
                F.concat(F.array_except("new", "old"), F.array_except("old", "new"))
            ),
        )
        .groupBy("tag")
        .agg(
            F.count_if(is_added).alias("n_added"),
            F.count_if(~is_added).alias("n_removed"),
        )
    )


def view_growth_by_age(archive: DataFrame) -> DataFrame:
    """Aggregate view growth between consecutive observations of a question by its age in days at the earlier one."""
    age_seconds = F.unix_seconds("fetched_at") - F.col("creation_date")
    valid_rows = archive.dropna(subset=["question_id", "view_count"]).filter(
        age_seconds >= 0
    )
    valid_rows = valid_rows.select(
        "question_id",
        *FETCH_ORDER,
        "view_count",
        day_number(age_seconds).alias("age_days"),
    )
    observations = latest_by_key(
        valid_rows, ["question_id", "fetched_at"], ["snapshot_id", "row_pos"]
    )
    previous = previous_value(F.struct("fetched_at", "view_count", "age_days"))
    pairs = with_window_measures(
        observations, ["question_id"], ["fetched_at"], archive, earlier=previous
    ).dropna(subset=["earlier"])

    view_delta = F.col("view_count") - F.col("earlier.view_count")
    elapsed_days = (
        F.unix_micros("fetched_at") - F.unix_micros("earlier.fetched_at")
    ) / (DAY * MICROS_PER_SECOND)
    return pairs.groupBy(F.col("earlier.age_days").alias("age_days")).agg(
        F.count("*").alias("n_steps"),
        F.count_if(view_delta < 0).alias("n_falling"),
        F.sum(view_delta).alias("views_gained"),
        (F.sum(view_delta) / F.sum(elapsed_days)).alias("views_per_day"),
    )


def snapshot_spans(archive: DataFrame) -> DataFrame:
    """Return the ``oldest`` and ``newest`` creation dates and ``first_fetch`` time of each snapshot with dated rows."""
    spans = archive.groupBy("snapshot_id").agg(
        F.min("creation_date").alias("oldest"),
        F.max("creation_date").alias("newest"),
        F.min("fetched_at").alias("first_fetch"),
    )
    return spans.dropna()


def coverage_gaps(archive: DataFrame, questions: DataFrame) -> DataFrame:
    """Find the gaps in creation time between snapshot spans and count the known questions in each.

    A single sweep-line pass processes span starts and questions in time order. An event after the maximum end
    of all earlier spans belongs to the gap that opens at that end, and the first such span start closes the gap.
    """
    dates = questions.select(F.col("creation_date").alias("at")).dropna()
    span_starts = (
        snapshot_spans(archive)
        .groupBy(F.col("oldest").alias("at"))
        .agg(F.max("newest").alias("reach"))
    )
    events = span_starts.join(dates.groupBy("at").count(), "at", "full")
    uncovered = with_window_measures(
        events, [], ["at"], dates, gap_start=max_before("reach")
    ).filter("at > gap_start")
    is_span_start = F.col("reach").isNotNull()
    gaps = uncovered.groupBy("gap_start").agg(
        F.min(F.when(is_span_start, F.col("at"))).alias("gap_end"),
        F.sum(F.when(is_span_start, 0).otherwise(F.col("count"))).alias(
            "n_known_questions"
        ),
    )
    duration = F.col("gap_end") - F.col("gap_start")
    return gaps.dropna().select(
        "gap_start", "gap_end", duration.alias("gap_seconds"), "n_known_questions"
    )


def find_deleted_questions(archive: DataFrame) -> DataFrame:
    """Find likely deletions: questions whose creation time is covered by snapshots started after they were last seen.

    A range join between questions and snapshot spans would be quadratic. Instead, both are bucketed into
    grid cells by creation time, and each cell is scanned in descending fetch order, with a running count
    giving the number of later snapshots for each question.
    """
    spans = materialize(snapshot_spans(archive))
    n_levels = count_grid_levels(
        spans.agg(F.max(F.col("newest") - F.col("oldest"))).first()[0] or 0
    )
    coverage = explode_open_interval_cells(spans, "oldest", "newest", n_levels)
    coverage = coverage.groupBy(*CELL_KEY, F.col("first_fetch").alias("at")).agg(
        F.count("*").alias("n_covers")
    )
    coverage = materialize(coverage)

    last_seen = archive.groupBy("question_id").agg(
        F.max("creation_date").alias("creation_date"), F.max("fetched_at").alias("at")
    )
    latest_coverage = coverage.groupBy(*CELL_KEY).agg(F.max("at").alias("last_cover"))
    candidates = lookup_join(
        explode_point_cells(last_seen.dropna(), "creation_date", n_levels),
        latest_coverage,
        CELL_KEY,
        spread_by=["question_id"],
        sample_from=explode_point_cells(archive, "creation_date", n_levels),
    ).filter(F.col("at") < F.col("last_cover"))

    events = materialize(
        candidates.drop("last_cover").unionByName(coverage, allowMissingColumns=True)
    )
    is_snapshot_event = F.col("n_covers").isNotNull()
    annotated_events = with_window_measures(
        events,
        CELL_KEY,
        [-F.unix_micros("at"), is_snapshot_event, "question_id"],
        n_missed=sum_before("n_covers"),
        missed_at=previous_value(F.when(is_snapshot_event, F.col("at"))),
    )
    return (
        annotated_events.filter(~is_snapshot_event)
        .groupBy("question_id", "creation_date", F.col("at").alias("last_seen_at"))
        .agg(
            F.min("missed_at").alias("first_missed_at"),
            F.sum("n_missed").alias("n_missed"),
        )
    )
