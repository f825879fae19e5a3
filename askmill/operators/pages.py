"""Validation of landed response pages and selection of the pages that each collection run accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import floor_div
from askmill.functions.strict_json import parse_strictly, parse_variant
from askmill.operators.running import sum_before, with_window_measures
from askmill.operators.skew import HotKeys
from askmill.schema import PAGE_SIZE, MAX_ROWS

PAGE_KEY = ["run_id", "page"]


def request_failed() -> Column:
    return ~F.col("status_code").eqNullSafe(200)


def check_pages(pages: DataFrame, item_type: str = "struct<>") -> DataFrame:
    """Add ``page_class``, ``n_items`` and ``items``. Only the fields named in ``item_type`` are decoded.

    The class is the first match among ``http_error``, ``bad_json``, ``api_error`` (no ``items`` key),
    ``exhausted`` (``items`` is not a non-empty array) and ``ok``. Only ``ok`` pages have items.
    A page that yields typed items is parsed once; any other is parsed again without a schema to classify it.
    """
    items = F.col("_typed.items")
    has_typed_items = F.coalesce(F.array_size(items) > 0, F.lit(False))
    untyped_items = F.try_variant_get("_untyped", "$.items", "array<variant>")
    n_items = F.when(has_typed_items, F.array_size(items)).otherwise(
        F.array_size(untyped_items)
    )
    page_class = (
        F.when(request_failed(), "http_error")
        .when(has_typed_items, "ok")
        .when(F.col("_untyped").isNull(), "bad_json")
        .when(F.try_variant_get("_untyped", "$.items", "variant").isNull(), "api_error")
        .when(n_items > 0, "ok")
        .otherwise("exhausted")
    )
    return (
        pages.withColumn(
            "_typed",
            F.when(
                ~request_failed(),
                parse_strictly("payload", f"items: array<{item_type}>"),
            ),
        )
        .withColumn("_untyped", F.when(~has_typed_items, parse_variant("payload")))
        .withColumn("page_class", page_class)
        .withColumn(
            "n_items",
            F.when(F.col("page_class") == "ok", n_items).otherwise(0).cast("bigint"),
        )
        .withColumn("items", F.when(has_typed_items, items))
        .drop("_typed", "_untyped")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return the class and item count of each distinct page. Payloads are dropped before the shuffle."""
    checked = check_pages(pages).select(
        *PAGE_KEY, "site", "status_code", "page_class", "n_items"
    )
    return checked.dropDuplicates(PAGE_KEY)


def filter_site(df: DataFrame, site: str) -> DataFrame:
    return df.filter(F.col("site") == site)


def find_skewed_runs(pages: DataFrame) -> HotKeys:
    """Find the runs with so many pages that joins carrying their payloads must be salted."""
    return HotKeys(pages, ["run_id"], row_weight=PAGE_SIZE)


def with_page_progress(
    classified: DataFrame, sample_from: DataFrame | None = None, all_short: bool = False
) -> DataFrame:
    """Add ``rows_before`` (items on the run's earlier pages) and ``reached`` (all earlier pages exist and are ok).

    Set ``all_short`` to skip skew detection when no run is long enough to need splitting.
    """
    progress = with_window_measures(
        classified.filter(F.col("page") >= 1),
        ["run_id"],
        ["page"],
        sample_from,
        known_size=0 if all_short else None,
        rows_before=sum_before("n_items"),
        good_before=sum_before((F.col("page_class") == "ok").cast("int")),
    )
    return progress.withColumn(
        "reached", F.col("good_before") == F.col("page") - 1
    ).drop("good_before")


def take_until_failure(progress: DataFrame) -> DataFrame:
    """Filter ``with_page_progress`` output to each run's consecutive ``ok`` pages, starting at page 1."""
    return progress.filter(F.col("reached") & (F.col("page_class") == "ok"))


def take_within_row_budget(
    progress: DataFrame, max_rows: Column | int = MAX_ROWS
) -> DataFrame:
    """Filter ``with_page_progress`` output to the pages that start below the row budget.

    Pages are never truncated, so a run can exceed the budget.
    """
    return progress.filter(F.col("rows_before") < max_rows)


def row_budget() -> Column:
    return F.coalesce("max_rows", F.lit(MAX_ROWS))


def get_requested_pages(
    pages: DataFrame,
    runs: DataFrame,
    sample_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the classified pages that each run reached: those it accepted and the one that stopped it, if any.

    Pass ``hot`` to reuse an existing ``find_skewed_runs`` result for these pages.
    """
    sample_from = pages if sample_from is None else sample_from
    hot = hot or find_skewed_runs(sample_from)
    budgets = runs.select("run_id", row_budget().alias("budget"))
    classified = hot.join(
        classify_pages(pages), budgets, ["run_id"], spread_by=["page"]
    )
    progress = with_page_progress(classified, sample_from, all_short=not hot.hashes)
    return (
        take_within_row_budget(progress, F.col("budget"))
        .filter("reached")
        .drop("budget")
    )


def get_accepted_payloads(pages: DataFrame, requested: DataFrame) -> DataFrame:
    """Return one payload per accepted page, with its ``rows_before`` and ``n_items``."""
    accepted = take_until_failure(requested).select(*PAGE_KEY, "rows_before", "n_items")
    successful_responses = pages.filter(F.col("status_code") == 200).select(
        *PAGE_KEY, "payload"
    )
    return successful_responses.join(accepted, PAGE_KEY).dropDuplicates(PAGE_KEY)


def explode_items(payloads: DataFrame, item_type: str = "string") -> DataFrame:
    """Explode ``get_accepted_payloads`` output into one row per ``item``, numbered per run in ``row_pos``.

    Items are JSON strings by default.
    """
    items = F.posexplode(
        F.from_json("payload", f"items array<{item_type}>")["items"]
    ).alias("pos", "item")
    exploded = payloads.select(*PAGE_KEY, "rows_before", items)
    return exploded.select(
        "run_id",
        (F.col("rows_before") + F.col("pos") + 1).alias("row_pos"),
        "page",
        "item",
    )


def summarise_runs(requested: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's page and row counts and its stop reason: ``budget``, ``missing_page`` or a page class."""
    failed = F.col("page_class") != "ok"
    totals = requested.groupBy("run_id").agg(
        F.count("*").alias("pages_requested"),
        F.sum("n_items").alias("rows_collected"),
        F.max(F.when(failed, F.col("page_class"))).alias("failure"),
        F.max(F.when(request_failed(), F.col("status_code"))).alias("failing_status"),
    )
    default_stop_reason = F.when(
        F.col("rows_collected") >= row_budget(), "budget"
    ).otherwise("missing_page")
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, ["pages_requested", "rows_collected"])
        .select(
            "run_id",
            "pages_requested",
            floor_div(row_budget(), F.col("page_size")).alias("pages_expected"),
            "rows_collected",
            F.coalesce("failure", default_stop_reason).alias("stop_reason"),
            "failing_status",
        )
    )
