"""Tests for ingesting raw API pages into snapshots. All responses, including malformed ones, are synthetic."""

import csv
import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from askmill.analytics.collection import ingest_summary
from askmill.jobs import collect, rebuild
from askmill.jobs.resume import resume_collection
from askmill.operators.pages import classify_pages
from askmill.operators.skew import MIN_BLOCK_ROWS_SETTING
from askmill.plans import collection, sql
from askmill.session import setting
from askmill.sources import dataset, named_files
from askmill.sources.versioned import VersionedTable
from tests.responses import NOON, make_response, make_responses, run
from tests.support import (
    create_arrow_table,
    data_dir,
    interrupt,
    run_sql,
    count_scanned_rows,
    create_df,
    collect_sorted_tuples,
)

GATEWAY_ERROR = (502, "<html>")
STOP_CASES = {
    "exact": ([100, 100, 100], 200, (2, 200, "budget", None)),
    "overshoot": ([100, 100, 100], 150, (2, 200, "budget", None)),
    "short_page": ([100, 40, 100, 100], 200, (3, 240, "budget", None)),
    "zero_budget": ([100], 0, (0, 0, "budget", None)),
    "error_after_budget": ([100, GATEWAY_ERROR], 100, (1, 100, "budget", None)),
    "standard_budget": ([100] * 201, None, (200, 20000, "budget", None)),
    "http_error": ([100, GATEWAY_ERROR, 100], None, (2, 100, "http_error", 502)),
    "timeout": ([100, (None, None)], None, (2, 100, "http_error", None)),
    "first_page_fails": ([(400, "{}"), 100], None, (1, 0, "http_error", 400)),
    "no_items_key": (
        [100, (200, '{"error": 1}'), 100],
        None,
        (2, 100, "api_error", None),
    ),
    "empty_items": ([100, 0, 100], None, (2, 100, "exhausted", None)),
    "null_items": ([100, (200, '{"items": null}')], None, (2, 100, "exhausted", None)),
    "bad_json": ([100, (200, "<html>"), 100], None, (2, 100, "bad_json", None)),
    "gap": ([100, None, 100], None, (1, 100, "missing_page", None)),
    "no_responses": ([], None, (0, 0, "missing_page", None)),
}


def create_inputs(spark, pages, runs):
    return create_df(spark, "api_responses", pages), create_df(
        spark, "collect_runs", runs
    )


def get_modification_times(folder):
    return {path.name: path.stat().st_mtime_ns for path in folder.iterdir()}


def test_ingest_summary_reports_counts_and_stop_reasons(spark):
    pages = [
        page
        for name, (contents, _, _) in STOP_CASES.items()
        for page in make_responses(name, *contents)
    ]
    summary = ingest_summary(
        *create_inputs(
            spark,
            pages + pages[:9],
            [run(name, case[1]) for name, case in STOP_CASES.items()],
        )
    )
    actual = collect_sorted_tuples(
        summary,
        "run_id",
        "pages_requested",
        "rows_collected",
        "stop_reason",
        "failing_status",
    )
    assert {row[0]: row[1:] for row in actual} == {
        name: case[2] for name, case in STOP_CASES.items()
    }


def test_classifies_edge_case_payloads_by_json_content(spark):
    cases = {
        ' {"has_more": [{"items": 1}], "items": [{}, null]}\n': ("ok", 2),
        '{"items": [1, "a", [{}], {"items": []}]}': ("ok", 4),
        '{"items": {"a": [1]}}': ("exhausted", 0),
        '{"items": ""}': ("exhausted", 0),
        '[{"items": [{}]}]': ("api_error", 0),
        "null": ("api_error", 0),
        "": ("bad_json", 0),
        "{'items': [{}]}": ("bad_json", 0),
        '{"items": [{"a": NaN}]}': ("bad_json", 0),
        '{"items": [{"a": "raw\nbreak"}]}': ("bad_json", 0),
        '{"items": [{},]}': ("bad_json", 0),
        '{"items": [{"a": 01}, {}]}': ("bad_json", 0),
        '{"items": [{}]}}': ("bad_json", 0),
        '{"items": [{}]': ("bad_json", 0),
        '{"items": [{"question_id": 1}]},"has_more":true': ("bad_json", 0),
        '{"items": [{}]}, {"items": [{}]}': ("bad_json", 0),
        '{"items": [{}]}, {"hash_of_the_text": 0}]': ("bad_json", 0),
    }
    pages = create_df(
        spark,
        "api_responses",
        make_responses("a", *[(200, payload) for payload in cases]),
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            classify_pages(pages), "page", "page_class", "n_items"
        )
    ]
    assert dict(zip(cases, actual)) == cases


def test_snapshot_preserves_source_columns_and_row_order(spark, tmp_path):
    first = {
        "title": ' Why "x",\r\nnot y? ',
        "question_id": 2,
        "tags": ["c++", "🙂"],
        "creation_date": 9,
    }
    second = {
        "question_id": 2,
        "owner": {"user_id": 7, "staff": False},
        "title": "",
        "a,b": 1.5,
    }
    pages = [
        *make_responses("a", [first], [second, {}]),
        *make_responses("b", GATEWAY_ERROR),
        make_response("c", 1, 3, site="meta"),
    ]
    report = collect.collect_snapshots(
        *create_inputs(spark, pages[::-1], [run("a"), run("b"), run("c")]),
        str(tmp_path)
    )

    name = "a~raw_3_20260102_1200.csv"
    assert collect_sorted_tuples(report) == [
        ("a", name, 3, 6, "missing_page", 0),
        ("b", None, 0, 0, "http_error", 0),
    ]
    assert list(get_modification_times(tmp_path)) == [name]
    with open(tmp_path / name, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["title", "question_id", "tags", "creation_date", "owner", "a,b"],
            [first["title"], "2", '["c++","🙂"]', "9", "", ""],
            ["", "2", "", "", '{"user_id":7,"staff":false}', "1.5"],
            [""] * 6,
        ]


def test_existing_snapshots_are_not_overwritten(spark, tmp_path):
    runs = [run("a"), run("b")]
    collect.collect_snapshots(
        *create_inputs(spark, make_responses("a", 2) + make_responses("b", 2), runs),
        str(tmp_path)
    )
    mtimes_before = get_modification_times(tmp_path)
    collect.collect_snapshots(
        *create_inputs(spark, make_responses("a", [{"title": "other"}] * 2), runs),
        str(tmp_path)
    )
    assert len(mtimes_before) == 2 and get_modification_times(tmp_path) == mtimes_before


def test_late_arriving_pages_do_not_rewrite_saved_run(spark, tmp_path):
    runs = [run("a"), run("b")]
    collect.collect_snapshots(
        *create_inputs(spark, make_responses("a", 2), runs), str(tmp_path)
    )
    report = collect.collect_snapshots(
        *create_inputs(spark, make_responses("a", 2, 2) + make_responses("b", 1), runs),
        str(tmp_path)
    )
    expected = [
        ("a~raw_2_20260102_1200.csv", 2, 2),
        ("b~raw_1_20260102_1200.csv", 1, 0),
    ]
    assert collect_sorted_tuples(report, "snapshot", "n_rows", "n_unsaved") == expected
    assert collect_sorted_tuples(
        collect.read_collected(spark, str(tmp_path)), "run_id", "row_pos"
    ) == [("a", 1), ("a", 2), ("b", 1)]


def test_failure_during_commit_hides_snapshots_until_rerun(
    spark, tmp_path, monkeypatch
):
    tables = create_inputs(
        spark,
        make_responses("long", 3, 3) + make_responses("short", 1),
        [run("long"), run("short")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(named_files, "_clear_mark", lambda *_: 1 / 0)
        collect.collect_snapshots(*tables, str(tmp_path), rows_per_file=2)
    assert (
        len(get_modification_times(tmp_path)) == 4
        and collect.read_collected(spark, str(tmp_path)).isEmpty()
    )
    collect.collect_snapshots(*tables, str(tmp_path), rows_per_file=2)
    assert (
        len(get_modification_times(tmp_path)) == 2
        and collect.read_collected(spark, str(tmp_path)).count() == 7
    )


def test_large_run_is_split_into_part_files(spark, tmp_path, tiny_blocks):
    pages = make_responses("long", *[3] * 60)
    collect.collect_snapshots(
        *create_inputs(spark, pages, [run("long")]), str(tmp_path), rows_per_file=50
    )
    assert len(get_modification_times(tmp_path / "long~raw_180_20260102_1200.csv")) == 4
    ids = [page * 1000 + n for page in range(1, 61) for n in range(3)]
    assert collect_sorted_tuples(
        collect.read_collected(spark, str(tmp_path)), "row_pos", "question_id"
    ) == list(enumerate(ids, 1))


def test_failure_before_commit_leaves_no_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(collect, "move_into_place", interrupt)
    with pytest.raises(InterruptedError):
        collect.collect_snapshots(
            *create_inputs(spark, make_responses("a", 2), [run("a")]), str(tmp_path)
        )
    assert get_modification_times(tmp_path) == {}


def test_resume_completes_pending_runs_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    runs = [run("done", 2), run("late"), run("nothing", 0), run("silent")]
    initial_pages = [
        *make_responses("done", 2),
        *make_responses("late", 2, None, 0),
        *make_responses("nothing", 1),
    ]
    folder = tmp_path / "snapshots"

    def resume(pages):
        return collect_sorted_tuples(
            resume_collection(
                *create_inputs(spark, pages, runs),
                str(folder),
                str(tmp_path / "ledger")
            )
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "add", interrupt)
        resume(initial_pages)
    mtimes_at_failure = get_modification_times(folder)

    saved_row = ("done", "saved", 2, None, 2)
    empty_row = ("nothing", "empty", 0, None, 0)
    assert resume(initial_pages) == [saved_row, ("late", "pending", 2, 2, 0), empty_row]
    assert (
        len(mtimes_at_failure) == 1
        and get_modification_times(folder) == mtimes_at_failure
    )

    all_pages = [*initial_pages, make_response("late", 2, 3)]
    assert (
        resume(all_pages)
        == resume(all_pages)
        == [saved_row, ("late", "saved", 5, None, 5), empty_row]
    )
    assert mtimes_at_failure.items() < get_modification_times(folder).items()
    assert collect.read_collected(spark, str(folder)).count() == 7


def test_rebuild_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    pages = make_responses(
        "later",
        [{"question_id": 1, "title": "loser"}, {"question_id": 2, "tags": ["a"]}],
    )
    pages += make_responses("sooner", [{"question_id": 1, "title": "winner"}])
    tables = create_inputs(
        spark,
        pages,
        [run("later"), run("sooner", finished_at=NOON - timedelta(minutes=1))],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "merge_snapshots", interrupt)
        rebuild.rebuild_dataset(*tables, str(tmp_path))

    monkeypatch.setattr(rebuild, "collect_snapshots", interrupt)
    result = rebuild.rebuild_dataset(*tables, str(tmp_path))
    stage = rebuild.StageResult
    assert result.stages == (
        stage("collect", 2, 3, ran=False),
        stage("merge", 3, 2),
        stage("load", 2, 2),
    )
    actual = collect_sorted_tuples(
        result.questions, "question_id", "run_id", "title", "tags"
    )
    assert actual == [(1, "sooner", "winner", None), (2, "later", None, ["a"])]


def test_rebuild_scans_bounded_number_of_rows(spark, tmp_path):
    pq.write_table(
        create_arrow_table("api_responses", make_responses("a", *[100] * 10)),
        tmp_path / "api_responses.parquet",
    )
    pq.write_table(
        create_arrow_table("collect_runs", [run("a")]),
        tmp_path / "collect_runs.parquet",
    )
    n_scanned = count_scanned_rows(
        spark,
        lambda: collection.rebuild_dataset_from_responses(
            spark, str(tmp_path)
        ).collect(),
    )
    # Two scans of the raw records, three to sort and count the deduplicated rows, and two to load and number them.
    assert 1000 < n_scanned < 8 * 1000


def test_large_rebuild_scans_dataset_only_to_load_and_return_it(spark, tmp_path):
    pq.write_table(
        create_arrow_table("api_responses", make_responses("a", *[100] * 10)),
        tmp_path / "api_responses.parquet",
    )
    pq.write_table(
        create_arrow_table("collect_runs", [run("a")]),
        tmp_path / "collect_runs.parquet",
    )
    with setting(spark, MIN_BLOCK_ROWS_SETTING, 100):
        n_scanned = count_scanned_rows(
            spark,
            lambda: collection.rebuild_dataset_from_responses(
                spark, str(tmp_path)
            ).collect(),
        )
    # Data spanning multiple blocks should need no more scans than data that fits in a single block.
    assert 1000 < n_scanned < 8 * 1000


def test_rebuild_assigns_row_numbers_to_edge_cases_across_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset, "ROWS_PER_CSV_PART", 2)
    sort_keys = [
        (5, 9),
        (5, 8),
        (5, 7),
        (5, None),
        (0, 6),
        (-3, 5),
        (None, 4),
        (None, -1),
        (None, -2),
    ]
    edge_case_fields = {"_metadata": "x", "_part": 1, "body": "a\nb"}
    items = [
        {"creation_date": date, "question_id": question_id, **edge_case_fields}
        for date, question_id in sort_keys
    ]
    pages = make_responses("a", items[::-2], [*items, {}]) * 2
    pq.write_table(
        create_arrow_table("api_responses", pages), tmp_path / "api_responses.parquet"
    )
    pq.write_table(
        create_arrow_table("collect_runs", [run("a")]),
        tmp_path / "collect_runs.parquet",
    )
    numbered_df = collection.rebuild_dataset_from_responses(spark, str(tmp_path))
    assert len(numbered_df.inputFiles()) >= 5
    assert collect_sorted_tuples(
        numbered_df, "sort_pos", "creation_date", "question_id"
    ) == [(n, *key) for n, key in enumerate(sort_keys, 1)]

    pq.write_table(
        create_arrow_table("api_responses", make_responses("a", GATEWAY_ERROR)),
        tmp_path / "api_responses.parquet",
    )
    empty_df = collection.rebuild_dataset_from_responses(spark, str(tmp_path))
    assert empty_df.dtypes == numbered_df.dtypes and empty_df.isEmpty()


def test_rebuild_counts_duplicate_and_unmatched_pages_and_deduplicates_null_ids(
    spark, tmp_path
):
    matched_pages = make_responses(
        "a",
        [{"title": "first"}, {"question_id": 1, "title": ""}, {}, {"question_id": 1}],
        (200, None),
    )
    pages = [
        *matched_pages,
        *matched_pages,
        make_response("unknown", 1, 2),
        make_response(None, 1, 2),
        make_response("b", 1, 2, site="meta"),
    ]
    result = rebuild.rebuild_dataset(
        *create_inputs(spark, pages, [run("a"), run("b")]), str(tmp_path)
    )
    assert [(stage.rows_in, stage.rows_out) for stage in result.stages] == [
        (6, 4),
        (4, 2),
        (2, 2),
    ]
    assert collect_sorted_tuples(result.questions, "question_id", "title") == [
        (None, "first"),
        (1, None),
    ]


def test_rebuild_returns_empty_dataset_when_no_items_are_collected(spark, tmp_path):
    result = rebuild.rebuild_dataset(
        *create_inputs(spark, make_responses("a", GATEWAY_ERROR), [run("a")]),
        str(tmp_path)
    )
    assert result.questions.count() == 0 and "run_id" in result.questions.columns


def test_sample_items_convert_to_rows_and_columns_losslessly(spark):
    folder = data_dir("sf0.01")
    query = """-- uses: page_items, take_row_budget
        SELECT run_id, rows_before + pos AS row_pos, item FROM page_items JOIN take_row_budget USING (run_id, page)"""
    reference_rows = run_sql(folder, sql.with_dependencies(query)).to_pylist()
    items = {
        (row["run_id"], row["row_pos"]): json.loads(row["item"])
        for row in reference_rows
    }

    exploded = collect_sorted_tuples(
        collection.explode_items(spark, folder), "run_id", "row_pos", "item"
    )
    assert {
        (run_id, row_pos): json.loads(item) for run_id, row_pos, item in exploded
    } == items

    parsed_df = collection.records_to_table(spark, folder)
    assert parsed_df.columns[3:] == list(
        dict.fromkeys(name for key in sorted(items) for name in items[key])
    )
    scalar_columns = ("question_id", "title", "is_answered", "heat")
    expected = [(*key, *map(items[key].get, scalar_columns)) for key in sorted(items)]
    assert (
        collect_sorted_tuples(parsed_df, "run_id", "row_pos", *scalar_columns)
        == expected
    )
