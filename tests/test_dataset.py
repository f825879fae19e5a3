"""Tests for writing, loading, refreshing and publishing the dataset."""

import csv
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from askmill.analytics.history import as_of, question_history
from askmill.jobs import publish, refresh
from askmill.jobs.load import load_dataset
from askmill.operators import feed, tabular
from askmill.session import setting
from askmill.sources import storage, versioned
from askmill.sources.dataset import read_dataset, write_dataset
from askmill.sources.snapshots import write_snapshot
from tests.support import (
    parse_utc_datetime,
    interrupt,
    count_scanned_rows,
    to_epoch_seconds,
    create_df,
    collect_sorted_tuples,
)

SNAPSHOT_TIME = parse_utc_datetime("2026-01-02 09:00")


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    path = str(tmp_path / "final.csv")
    titles = [
        None,
        "NA",
        "null",
        *(
            "".join(chars)
            for n in range(5)
            for chars in product('a,"\\\r\n\t #é🙂\0', repeat=n)
        ),
    ]
    rows = [(title, n, None, title) for n, title in enumerate(titles)]
    write_dataset(
        create_df(
            spark,
            "title string, question_id bigint, creation_date bigint, body string",
            rows,
        ),
        path,
    )
    expected = [(n, title or None, title or None) for n, title in enumerate(titles)]
    assert (
        collect_sorted_tuples(read_dataset(spark, path), "question_id", "title", "body")
        == expected
    )


def test_rows_are_sorted_newest_first_across_part_files(spark, tmp_path):
    questions = spark.range(500).selectExpr(
        "id AS question_id", "nullif(id * 7 % 40, 0) AS creation_date"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_dataset(questions, str(tmp_path / "final.csv"))
    part_files = sorted((tmp_path / "final.csv").glob("part-*"))
    written_ids = [
        int(row["question_id"])
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert written_ids == sorted(
        range(500), key=lambda n: (n * 7 % 40, n), reverse=True
    )
    assert [
        row.question_id
        for row in feed.newest_page(questions, page=3, page_size=7).collect()
    ] == written_ids[14:21]


def test_write_overwrites_existing_dataset_but_not_unrelated_directory(spark, tmp_path):
    path = str(tmp_path / "final.csv")
    for question_id in (1, 2):
        questions = create_df(
            spark, "question_id bigint, creation_date bigint", [(question_id, 10**15)]
        )
        write_dataset(questions, path)
    with pytest.raises(FileExistsError, match="not part of an earlier output"):
        write_dataset(questions, str(tmp_path))
    assert collect_sorted_tuples(read_dataset(spark, path)) == [(2, 10**15, None)]


def test_overwrite_works_across_file_layouts_and_preserves_data_on_failure(
    spark, tmp_path
):
    path = tmp_path / "final.csv"
    failing_df = spark.range(1).selectExpr(
        "id AS question_id", "bigint(raise_error('stopped midway')) AS creation_date"
    )
    for question_id, single_file in enumerate([False, True, True, False]):
        questions = create_df(
            spark, "question_id bigint, creation_date bigint", [(question_id, None)]
        )
        write_dataset(questions, str(path), single_file=single_file)
        with pytest.raises(Exception, match="stopped midway"):
            write_dataset(failing_df, str(path), single_file=not single_file)
        assert path.is_file() == single_file
        assert collect_sorted_tuples(read_dataset(spark, str(path)), "question_id") == [
            (question_id,)
        ]
    assert len(list(tmp_path.glob("_replaced/final.csv-*"))) == 3


@pytest.mark.parametrize("row", ["1,a,b,100,5", "1,a,100"])
def test_load_rejects_row_with_wrong_field_count(spark, tmp_path, row):
    (tmp_path / "final.csv").write_text(
        f"question_id,title,creation_date,score\n{row}\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_dataset(spark, str(tmp_path / "final.csv")).select("score").collect()


def test_load_casts_known_columns_and_passes_others_through(spark, tmp_path):
    path = tmp_path / "final.csv"
    path.write_bytes(
        b"code,tags,creation_date,question_id\r\n007,\"['a', 'b']\",60.0,1\r\n"
    )
    result = load_dataset(spark, str(path))
    assert (result.n_rows, result.n_columns) == (1, 4)
    assert collect_sorted_tuples(result.questions) == [
        ("007", ["a", "b"], 60, 1, parse_utc_datetime("1970-01-01 00:01"))
    ]
    assert read_dataset(spark, str(path), infer_types=True).first().code == 7


def test_load_lists_part_files_in_numeric_order(spark, tmp_path):
    row_counts = {
        "part-00000-c999.csv": 2,
        "part-00000-c1000.csv": 1,
        "part-99999-c000.csv": 3,
        "part-100000-c000.csv": 1,
    }
    for name, n_rows in {**row_counts, "part-00001-c000.csv": 0}.items():
        (tmp_path / name).write_text("question_id,creation_date\n" + "1,\n" * n_rows)
    result = load_dataset(spark, str(tmp_path))
    assert [
        (path.rpartition("/")[2], n_rows) for path, n_rows in result.parts.items()
    ] == list(row_counts.items())
    assert result.n_rows == 7


def test_load_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "final.csv").write_text("question_id,title\n1,a\n")
    with pytest.raises(ValueError, match="absent from the dataset .*: creation_date"):
        read_dataset(spark, str(tmp_path / "final.csv"))


def test_snapshot_is_named_by_row_count_and_timestamp_and_not_overwritten(
    spark, tmp_path
):
    df = create_df(
        spark,
        "question_id bigint, creation_date bigint, tags array<string>",
        [(1, 5, ["a"]), (1, 5, None)],
    )
    path = write_snapshot(df, str(tmp_path), SNAPSHOT_TIME)
    with pytest.raises(FileExistsError):
        write_snapshot(df, str(tmp_path), SNAPSHOT_TIME)
    assert [entry.name for entry in tmp_path.iterdir()] == ["raw_2_20260102_0900.csv"]
    assert collect_sorted_tuples(read_dataset(spark, path), "tags") == [
        (None,),
        (["a"],),
    ]


def test_json_keys_become_columns_in_first_seen_order(spark):
    items = [
        '{"z": 1, "OBJECT": {"VOID": null}, "a b": [1]}',
        '{"y": "t", "z": 2.5, "mixed": 1}',
        '{"mixed": "x"}',
    ]
    parsed_df = tabular.records_to_table(
        create_df(spark, "n int, item string", list(enumerate(items))), order=["n"]
    )
    assert parsed_df.columns == ["n", "z", "OBJECT", "a b", "y", "mixed"]
    assert collect_sorted_tuples(tabular.encode_nested(parsed_df)) == [
        (0, 1.0, "{}", "[1]", None, None),
        (1, 2.5, None, None, "t", "1"),
        (2, None, None, None, None, "x"),
    ]


def test_preserves_values_of_colliding_keys_and_large_integers(spark):
    item = f'{{"tags": ["a"], "Tags": "b", "page": 9, "big": {10**30 + 1}}}'
    records = create_df(spark, "page int, item string", [(1, item), (2, '{"big": 1}')])
    parsed_df = tabular.records_to_table(records, order=["page"])
    assert parsed_df.columns == ["page", "tags", "Tags_1", "page_1", "big"]
    assert collect_sorted_tuples(parsed_df) == [
        (1, ["a"], "b", 9, 10**30 + 1),
        (2, None, None, None, 1),
    ]


def test_union_aligns_columns_by_name(spark):
    tables = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, None)]),
    ]
    union_df = tabular.union_snapshots(tables)
    assert union_df.columns == ["a", "b", "c"] and collect_sorted_tuples(union_df) == [
        (None, None, 3),
        (1, 2, None),
    ]
    assert collect_sorted_tuples(tabular.count_distinct_keys(union_df, ["a"])) == [(2,)]


def copy(row_pos, question_id, snapshot_id=1, fetched_at=SNAPSHOT_TIME, **fields):
    return dict(
        fields,
        snapshot_id=snapshot_id,
        row_pos=row_pos,
        fetched_at=fetched_at,
        question_id=question_id,
    )


@pytest.fixture
def store(spark, tmp_path):
    existing_rows = [
        {"question_id": 1, "title": "old", "last_activity_date": 5},
        {"question_id": 2, "title": "old"},
    ]
    return refresh.create_store(
        create_df(spark, "questions", existing_rows), str(tmp_path / "dataset")
    )


def test_append_inserts_new_questions_idempotently(spark, tmp_path, store):
    snapshot_rows = [
        copy(1, 1),
        copy(2, 3, title="new"),
        copy(3, 3),
        copy(4, None),
        copy(1, 4, snapshot_id=9),
    ]
    snapshot_df = create_df(spark, "snapshot_rows", snapshot_rows * 2)
    manifest = create_df(
        spark, "snapshot_manifest", [(1, 0, "raw_1.csv", None, SNAPSHOT_TIME)]
    )
    for expected_counts in ({"inserted": 1, "kept": 2}, {"inserted": 0, "kept": 3}):
        result = refresh.append_unseen(
            store, snapshot_df, manifest, str(tmp_path / "quarantine")
        )
        assert result.counts == expected_counts
        actual = collect_sorted_tuples(
            result.questions, "question_id", "title", "source_snapshot_id"
        )
        assert actual == [(1, "old", None), (2, "old", None), (3, "new", 1)]
        assert collect_sorted_tuples(result.quarantined, "question_id", "reason") == [
            (None, "no_id"),
            (4, "unknown_snapshot"),
        ]


def test_upsert_is_idempotent(spark, tmp_path, store):
    snapshot_rows = [copy(1, 1, last_activity_date=5), copy(2, 2, last_activity_date=0)]
    snapshot_rows += [copy(3, 3, title="new"), copy(4, None)]
    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        result = refresh.upsert_newer(
            store,
            create_df(spark, "snapshot_rows", snapshot_rows),
            str(tmp_path / "quarantine"),
        )
        actual = collect_sorted_tuples(
            result.questions, "question_id", "title", "action"
        )
        assert actual == list(zip((1, 2, 3), ("old", None, "new"), expected_actions))
        assert result.counts == {
            action: expected_actions.count(action)
            for action in ("inserted", "updated", "kept")
        }
        assert result.quarantined.count() == 1


def test_upsert_scans_large_archive_once_and_prunes_target_files_for_small_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 500)
    questions = create_df(
        spark, "questions", [{"question_id": n, "title": str(n)} for n in range(1000)]
    )
    store = refresh.create_store(questions, str(tmp_path / "dataset"))

    def count_rows_scanned_by_upsert(df):
        return count_scanned_rows(
            spark, lambda: refresh.upsert_newer(store, df, str(tmp_path / "quarantine"))
        )

    archive = storage.materialize(
        create_df(spark, "snapshot_rows", [copy(n, n % 1000) for n in range(3000)])
    )
    assert count_rows_scanned_by_upsert(archive) == 3000 + 1000
    assert (
        count_rows_scanned_by_upsert(create_df(spark, "snapshot_rows", [copy(1, 7)]))
        == 500
    )


def test_upsert_from_files_handles_nulls_and_duplicates(spark, tmp_path, store):
    snapshot_rows = [
        copy(1, 1, last_activity_date=6),
        copy(2, 2, title="undated"),
        copy(3, 3),
        copy(4, None),
        copy(5, None),
    ]
    archive = storage.materialize(create_df(spark, "snapshot_rows", snapshot_rows * 2))
    result = refresh.upsert_newer(store, archive, str(tmp_path / "quarantine"))
    actual = collect_sorted_tuples(result.questions, "question_id", "title", "action")
    assert actual == [(1, None, "updated"), (2, "old", "kept"), (3, None, "inserted")]
    assert result.counts == {"inserted": 1, "updated": 1, "kept": 1}
    assert collect_sorted_tuples(result.quarantined, "row_pos") == [(4,), (5,)]
    noop_result = refresh.upsert_newer(
        store, archive.limit(0), str(tmp_path / "quarantine")
    )
    assert noop_result.counts == {"inserted": 0, "updated": 0, "kept": 3}


def test_question_history_supports_point_in_time_lookup(spark):
    days = [parse_utc_datetime(f"2026-01-0{day}") for day in range(1, 6)]
    snapshot_rows = [
        copy(n, 1, fetched_at=day, title=title)
        for n, (day, title) in enumerate(zip(days[1:], "aaba"))
    ]
    history = question_history(create_df(spark, "snapshot_rows", snapshot_rows))
    assert [
        collect_sorted_tuples(as_of(history, day), "version_no") for day in days
    ] == [[], [(1,)], [(1,)], [(2,)], [(3,)]]


def create_monthly_questions(spark, view_count):
    dates = [
        to_epoch_seconds("2026-01-01"),
        to_epoch_seconds("2026-01-31 23:59:59"),
        to_epoch_seconds("2026-02-01"),
        None,
    ]
    rows = [
        dict(question_id=n, creation_date=date, view_count=view_count, tags="['a']")
        for n, date in enumerate(dates)
    ]
    return create_df(spark, "questions", rows)


def test_publish_overwrites_only_selected_month_partition(spark, tmp_path):
    publish.publish_monthly(create_monthly_questions(spark, 1), str(tmp_path))
    paths_before = set(tmp_path.glob("questions/*/part-*"))
    manifest = publish.publish_monthly(
        create_monthly_questions(spark, 10), str(tmp_path), months=["2026-01"]
    )

    assert collect_sorted_tuples(manifest) == [
        ("2026-01", 2, 1, 0, 20, 2),
        ("2026-02", 1, 2, 2, 1, 1),
        ("undated", 1, 3, 3, 1, 1),
    ]
    assert {
        part.parent.name
        for part in paths_before ^ set(tmp_path.glob("questions/*/part-*"))
    } == {"month=2026-01"}
    january = pq.read_table(tmp_path / "questions" / "month=2026-01").to_pydict()
    assert january["question_id"] == [1, 0] and january["tags"] == [["a"], ["a"]]


def test_publish_raises_on_partition_row_count_mismatch(spark, tmp_path):
    questions = create_monthly_questions(spark, 1)
    publish.publish_monthly(questions, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="2026-02 has 1 published rows for 0 questions"
    ):
        publish.publish_monthly(
            questions.filter(F.col("question_id") != 2),
            str(tmp_path),
            months=["2026-02"],
        )


def test_failed_row_count_check_leaves_published_partitions_unchanged(
    spark, tmp_path, monkeypatch
):
    publish.publish_monthly(create_monthly_questions(spark, 1), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    monkeypatch.setattr(publish, "_check_counts", interrupt)
    with pytest.raises(InterruptedError):
        publish.publish_monthly(create_monthly_questions(spark, 10), str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before
