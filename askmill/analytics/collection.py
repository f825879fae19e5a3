"""Ingestion reports: run outcomes, API schema discovery, pagination drift and quota usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import floor_div
from askmill.functions.times import MICROS_PER_SECOND, utc_day
from askmill.operators.pages import (
    PAGE_KEY,
    check_pages,
    request_failed,
    get_requested_pages,
    summarise_runs,
)
from askmill.operators.running import previous_value, sum_before, with_window_measures
from askmill.operators.skew import lookup_join, repartition_if_small
from askmill.sources.storage import materialize

DAILY_QUOTA = 30000
REQUESTS_PER_MINUTE = 300

_STRING_BODY = r'(?:[^"\\]+|\\.)*+'
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")'
_UP_TO_DIGITS = rf'\G(?<skipped>(?:[^"0-9-]+|"{_STRING_BODY}")*+)-?[0-9]+'
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "BIGINT": "integer",
    "DECIMAL": "float",
    "DOUBLE": "float",
}


def ingest_summary(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the page count, row count and stop reason for each run."""
    return summarise_runs(get_requested_pages(pages, runs), runs)


def _mask_json_values(json: Column) -> Column:
    """Reduce valid JSON to its shape by emptying string values and replacing each digit sequence in numbers with 0."""
    return F.regexp_replace(
        F.regexp_replace(json, _KEY_OR_STRING, "$1$2$3"), _UP_TO_DIGITS, "${skipped}0"
    )


def _extract_field_types(shapes: DataFrame) -> DataFrame:
    """Collect the field paths and JSON types of each ``shape`` into ``fields``, traversing breadth-first.

    Shapes with no fields are omitted.
    """
    level = shapes.withColumns(
        {"field_path": F.lit(None).cast("string"), "value": F.try_parse_json("shape")}
    )
    all_fields = None
    while all_fields is None or not level.isEmpty():
        entries = F.explode(
            F.try_variant_get("value", "$", "map<string, variant>")
        ).alias("key", "value")
        fields = level.select("shape", "field_path", entries).select(
            "shape",
            F.concat_ws(".", "field_path", "key").alias("field_path"),
            F.regexp_extract(F.schema_of_variant("value"), "[A-Z]+", 0).alias(
                "json_type"
            ),
            "value",
        )
        all_fields = fields if all_fields is None else all_fields.unionByName(fields)
        level = fields.filter(F.col("json_type") == "OBJECT")
    field_types = all_fields.drop("value").replace(_JSON_TYPES, subset=["json_type"])
    return field_types.groupBy("shape").agg(
        F.collect_set(F.struct("field_path", "json_type")).alias("fields")
    )


def discover_record_fields(pages: DataFrame) -> DataFrame:
    """Return each field path and JSON type found in the items of valid pages, with its item and run counts.

    Payloads are reduced to their JSON shapes before any shuffle, and each distinct item shape is traversed once.
    """
    masked_payload = F.when(
        F.col("page_class") == "ok", _mask_json_values(F.col("payload"))
    )
    shape_counts = materialize(
        repartition_if_small(
            check_pages(pages).select(*PAGE_KEY, masked_payload.alias("payload")),
            *PAGE_KEY,
        )
        .dropDuplicates(PAGE_KEY)
        .select(
            "run_id",
            F.explode(F.from_json("payload", "items array<string>")["items"]).alias(
                "shape"
            ),
        )
        .groupBy("run_id", "shape")
        .count()
    )
    # Never broadcast shapes: their cardinality is unbounded and they compress too well for a reliable size estimate.
    fields = _extract_field_types(
        materialize(shape_counts.select("shape").distinct())
    ).hint("merge")
    joined = lookup_join(shape_counts, fields, ["shape"], spread_by=["run_id"])
    # Co-locate each run's shapes so that their shared fields are partially aggregated before the next shuffle.
    # Rebalancing on a hash of run_id, rather than run_id itself, still allows a skewed run to be split.
    rebalanced = joined.withColumn("run_hash", F.hash("run_id")).hint(
        "rebalance", "run_hash"
    )
    return (
        rebalanced.select("run_id", "count", F.inline("fields"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("count").alias("n_records"),
            F.count_distinct("run_id").alias("n_runs"),
        )
        .withColumn(
            "share", F.col("n_records") / shape_counts.agg(F.sum("count")).scalar()
        )
        .select("field_path", "json_type", "n_records", "share", "n_runs")
    )


def page_drift(pages: DataFrame) -> DataFrame:
    """Count each run's duplicate questions and newest-first order violations caused by pagination drift."""
    parsed = check_pages(
        pages, "struct<question_id: bigint, creation_date: bigint>"
    ).select(
        *PAGE_KEY,
        "n_items",
        F.array_compact("items.question_id").alias("ids"),
        F.array_compact("items.creation_date").alias("dates"),
    )
    nonempty_pages = materialize(
        parsed.dropDuplicates(PAGE_KEY).filter(F.col("n_items") > 0)
    )

    def is_out_of_order(date: Column, index: Column) -> Column:
        return date > F.coalesce(F.get("dates", index - 1), "date_before")

    with_previous_date = with_window_measures(
        nonempty_pages,
        ["run_id"],
        ["page"],
        date_before=previous_value(F.try_element_at("dates", F.lit(-1))),
    )
    totals = with_previous_date.groupBy("run_id").agg(
        F.sum("n_items").alias("n_items"),
        F.sum(F.size("ids")).alias("n_with_id"),
        F.sum(F.size(F.filter("dates", is_out_of_order))).alias("n_order_breaks"),
    )
    distinct_counts = (
        nonempty_pages.select("run_id", F.explode("ids"))
        .distinct()
        .groupBy("run_id")
        .count()
    )
    return totals.join(distinct_counts, "run_id", "left").select(
        "run_id",
        "n_items",
        (F.col("n_items") - F.col("n_with_id")).alias("n_without_id"),
        F.zeroifnull("count").alias("n_unique"),
        (F.col("n_with_id") - F.zeroifnull("count")).alias("n_repeats"),
        "n_order_breaks",
    )


def quota_usage(
    pages: DataFrame,
    daily_quota: int = DAILY_QUOTA,
    per_minute: int = REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Return each UTC day's request count and the peak count in any sliding 60-second window ending on that day.

    Each request increments a running count and decrements it a minute later, which avoids a self-join.
    """
    requests = pages.select(
        *PAGE_KEY,
        F.unix_micros("fetched_at").alias("at"),
        request_failed().alias("failed"),
    )
    deltas = F.array(
        F.struct("at", F.lit(1).alias("step")),
        F.struct(
            (F.col("at") + 60 * MICROS_PER_SECOND).alias("at"), F.lit(-1).alias("step")
        ),
    )
    events = requests.distinct().select(F.inline(deltas)).groupBy("at")
    events = events.agg(
        F.sum("step").alias("change"), (F.max("step") > 0).alias("has_request")
    )
    day = utc_day(floor_div("at", MICROS_PER_SECOND)).alias("day")
    peaks = (
        with_window_measures(
            events, [], ["at"], requests, load_before=sum_before("change")
        )
        .filter("has_request")
        .groupBy(day)
        .agg(F.max(F.col("load_before") + F.col("change")).alias("peak_per_minute"))
    )
    totals = (
        requests.distinct()
        .groupBy(day)
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("run_id").alias("n_runs"),
            F.count_if("failed").alias("n_failed"),
        )
        .withColumn("quota_share", F.col("n_requests") / daily_quota)
    )
    over_limit = (F.col("peak_per_minute") > per_minute) | (
        F.col("n_requests") > daily_quota
    )
    return totals.join(peaks, "day").withColumn("over_limit", over_limit)
