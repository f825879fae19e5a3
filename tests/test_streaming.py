"""Tests for streaming jobs with late, duplicate and out-of-order rows. Each run uses a new job instance."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from askmill.ml.features import answered
from askmill.ml.posting_model import PostingModel
from askmill.streaming.answers import FirstAnswers
from askmill.streaming.archive import LatestCounters, QuestionScorer, TagTrends
from askmill.streaming.responses import ApiHealth, PageCollector
from askmill.streaming.snapshots import SnapshotMerger
from tests.responses import NOON, make_response, run
from tests.support import (
    create_arrow_table,
    parse_utc_datetime,
    interrupt,
    create_df,
    collect_sorted_tuples,
)


class LandingZone:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, parent, name):
        self.name, self.path = name, str(parent / name)
        os.mkdir(self.path)

    def land(self, *rows):
        pq.write_table(
            create_arrow_table(self.name, list(rows)),
            f"{self.path}/{len(os.listdir(self.path))}.parquet",
        )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def fail_before_commit(job):
    """Process the next micro-batch, then fail before Spark commits it so it is replayed on restart."""
    original_update = job.update

    def update_and_fail(batch_df, batch_id):
        original_update(batch_df, batch_id)
        raise InterruptedError

    job.update = update_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up()


def copy(snapshot_id, question_id, hours=0, **values):
    fetched_at = NOON + timedelta(hours=hours)
    return {
        "snapshot_id": snapshot_id,
        "row_pos": 1,
        "fetched_at": fetched_at,
        "question_id": question_id,
        **values,
    }


def test_health_windows_count_late_and_duplicate_responses_once(
    spark, tmp_path, folder
):
    landing = LandingZone(tmp_path, "api_responses")
    boundary_response = make_response(
        "a", 1, 1, fetched_at=parse_utc_datetime("2026-01-02 12:05")
    )
    landing.land(boundary_response, boundary_response)
    ApiHealth(spark, landing.path, folder).catch_up()
    landing.land(
        boundary_response,
        make_response("a", 2, (429, "")),
        make_response("b", 1, (None, None)),
    )
    fail_before_commit(ApiHealth(spark, landing.path, folder))
    assert collect_sorted_tuples(ApiHealth(spark, landing.path, folder).catch_up()) == [
        ("main", parse_utc_datetime("2026-01-02 11:55"), 2, 2, 1),
        ("main", parse_utc_datetime("2026-01-02 12:00"), 3, 2, 1),
        ("main", parse_utc_datetime("2026-01-02 12:05"), 1, 0, 0),
    ]


def test_out_of_order_pages_are_buffered_until_missing_pages_arrive(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(PageCollector, "BATCHES_PER_PURGE", 1)
    pages = LandingZone(tmp_path, "api_responses")
    runs = LandingZone(tmp_path, "collect_runs")

    def create_job():
        return PageCollector(spark, pages.path, runs.path, folder)

    runs.land(run("a", max_rows=4), run("failed"))
    responses_with_gap = [make_response("a", page, 2) for page in (1, 3, 4)]
    pages.land(
        *responses_with_gap,
        make_response("failed", 1, (502, "")),
        make_response("unlisted", 1, 1),
    )
    assert collect_sorted_tuples(
        create_job().catch_up(), "run_id", "row_pos", "question_id"
    ) == [("a", 1, 1000), ("a", 2, 1001)]
    assert collect_sorted_tuples(create_job().held.read(), "run_id", "page") == [
        ("a", 3),
        ("a", 4),
        ("unlisted", 1),
    ]

    runs.land(run("unlisted"))
    pages.land(
        make_response("a", 1, 2),
        make_response("a", 2, 1),
        make_response("a", 3, 2),
        make_response("failed", 2, 1),
    )
    fail_before_commit(create_job())
    assert collect_sorted_tuples(
        create_job().catch_up(), "run_id", "row_pos", "page", "question_id"
    ) == [
        ("a", 1, 1, 1000),
        ("a", 2, 1, 1001),
        ("a", 3, 2, 2000),
        ("a", 4, 3, 3000),
        ("a", 5, 3, 3001),
        ("unlisted", 1, 1, 1000),
    ]
    assert create_job().held.read().isEmpty()


def test_run_registered_during_downtime_loses_no_items(spark, tmp_path, folder):
    pages = LandingZone(tmp_path, "api_responses")
    runs = LandingZone(tmp_path, "collect_runs")
    runs.land(run("a"))
    pages.land(make_response("a", 1, 1), make_response("b", 1, 1))
    failing_job = PageCollector(spark, pages.path, runs.path, folder)
    failing_job.positions.add = interrupt
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_job.catch_up()

    runs.land(run("b"))
    pages.land(make_response("a", 2, 1))
    emitted_df = PageCollector(spark, pages.path, runs.path, folder).catch_up()
    assert collect_sorted_tuples(emitted_df, "run_id", "row_pos") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_late_older_snapshot_updates_only_first_seen(spark, tmp_path, folder):
    landing = LandingZone(tmp_path, "snapshot_rows")
    landing.land(copy(1, 7, score=1, view_count=5), copy(2, 7, score=2), copy(3, None))
    landing.land(copy(4, 7, hours=-900, score=9, view_count=9))
    fail_before_commit(LatestCounters(spark, landing.path, folder, files_per_batch=1))
    counters_df = LatestCounters(
        spark, landing.path, folder, files_per_batch=1
    ).catch_up()
    assert collect_sorted_tuples(counters_df) == [
        (7, 2, NOON, NOON - timedelta(hours=900), 2, None, None, None)
    ]


def test_question_is_counted_once_per_tag_across_snapshots(spark, tmp_path, folder):
    landing = LandingZone(tmp_path, "snapshot_rows")
    landing.land(
        copy(1, 7, creation_date=5, tags="['a', 'a']"), copy(2, 8, tags="['a']")
    )
    landing.land(copy(3, 7, creation_date=5, tags="['a']"))
    landing.land(
        copy(4, 7, creation_date=5, tags='["a","b"]'),
        copy(5, 8, creation_date=6, tags="['a']"),
    )
    counts_df = TagTrends(spark, landing.path, folder, files_per_batch=1).catch_up()
    assert collect_sorted_tuples(counts_df) == [
        (date(1970, 1, 1), "a", 2),
        (date(1970, 1, 1), "b", 1),
    ]


def test_late_arriving_earlier_answer_updates_first_answer(spark, tmp_path, folder):
    questions = LandingZone(tmp_path, "questions")
    answers = LandingZone(tmp_path, "answer_posts")

    def make_answer(answer_id, delay):
        return {
            "answer_id": answer_id,
            "question_id": 1,
            "creation_date": 100 + delay,
            "landed_at": NOON,
        }

    def run_and_collect():
        return collect_sorted_tuples(
            FirstAnswers(spark, questions.path, answers.path, folder).catch_up()
        )

    answers.land(make_answer(5, 86400), make_answer(6, 86401), make_answer(7, -1))
    assert run_and_collect() == []
    questions.land(
        *[
            {"question_id": n, "creation_date": ts}
            for n, ts in ((1, 100), (2, 100), (3, None))
        ]
    )
    assert run_and_collect() == [(1, 1, 5, 86400), (2, 0, None, None)]
    answers.land(make_answer(9, 0), make_answer(8, 0), make_answer(8, 0))
    assert run_and_collect() == [(1, 3, 8, 0), (2, 0, None, None)]
    answers.land(make_answer(4, -50))
    assert run_and_collect() == [(1, 3, 8, 0), (2, 0, None, None)]


def test_snapshot_merger_keeps_first_arriving_record_per_question(
    spark, tmp_path, folder
):
    root_dir = tmp_path / "top"

    def write_csv(name, mtime, text):
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_text(text)
        os.utime(root_dir / name, (mtime, mtime))

    write_csv(
        "data/raw_z [1]+%41.csv",
        2e9,
        "title,question_id\n\ntoo,long,\nfirst,1\nno id,\n",
    )
    write_csv("raw_a.csv", 2e9 + 1, "question_id,title\n1.0,second\n")
    write_csv("_raw_odd name.csv", 2e9, "question_id\n8\n")
    write_csv("old/raw_b.csv", 2e9, "question_id\n9\n")
    SnapshotMerger(spark, str(root_dir), folder).catch_up()
    write_csv(
        "raw_copied_with_its_old_time.csv",
        1e9,
        "question_id,title\n1,third\nNA,no id again\n2\n",
    )
    fail_before_commit(SnapshotMerger(spark, str(root_dir), folder))
    write_csv("raw_landed_during_the_stop.csv", 1, "question_id\n2\n3\n")

    job = SnapshotMerger(spark, str(root_dir), folder)
    assert collect_sorted_tuples(
        job.catch_up(), "question_id", "title", "file_path", "record_no"
    ) == [
        (None, "no id", "data/raw_z [1]+%41.csv", 3),
        (1, "first", "data/raw_z [1]+%41.csv", 2),
        (2, None, "raw_copied_with_its_old_time.csv", 3),
        (3, None, "raw_landed_during_the_stop.csv", 2),
        (8, None, "_raw_odd name.csv", 1),
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "record_no", "cells") == [
        (1, ["too", "long", ""])
    ]


def test_streaming_scores_match_batch_predictions(spark, tmp_path, folder):
    training_rows = [
        {"question_id": n, "title": ["good", "bad"][n % 2], "answer_count": 1 - n % 2}
        for n in range(60)
    ]
    model = PostingModel.fit(create_df(spark, "questions", training_rows), answered())
    model_path = str(tmp_path / "model")
    model.save(model_path)

    rows_to_score = [
        copy(1, 7, creation_date=50, title="good"),
        copy(2, 7, creation_date=50, title="bad", tags="["),
    ]
    landing = LandingZone(tmp_path, "snapshot_rows")
    for rows in (
        [
            rows_to_score[0],
            copy(3, 8, creation_date=49),
            copy(4, None, creation_date=50),
        ],
        rows_to_score,
    ):
        landing.land(*rows)
        stream_scores_df = QuestionScorer(
            spark, landing.path, model_path, folder, since=50
        ).catch_up()

    batch_scores_df = model.predict(
        create_df(spark, "snapshot_rows", rows_to_score), "probability"
    )
    assert collect_sorted_tuples(
        stream_scores_df, "snapshot_id", "probability"
    ) == collect_sorted_tuples(batch_scores_df, "snapshot_id", "probability")
    assert collect_sorted_tuples(stream_scores_df, "snapshot_id", "at_risk") == [
        (1, False),
        (2, True),
    ]
