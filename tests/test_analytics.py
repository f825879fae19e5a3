"""Test analytics reports on small tables against hand-computed results, focusing on boundary conditions."""

from datetime import date, timedelta

import pytest

from askmill.analytics import (
    archive,
    audits,
    collection,
    community,
    habits,
    history,
    profile,
    response_times,
    tag_graph,
    tag_trends,
)
from askmill.ml.features import build_posting_time_features
from tests.responses import NOON, make_response
from tests.support import (
    parse_utc_datetime,
    to_epoch_seconds,
    create_df,
    collect_sorted_tuples,
)

DAY = 86_400
MONDAY = to_epoch_seconds("2026-01-05")


def create_questions(spark, *rows):
    """Create questions with IDs starting at 1 from (creation_date[, tags[, owner_id]]) tuples."""
    columns = ("creation_date", "tags", "owner_id")
    return create_df(
        spark,
        "questions",
        [dict(zip(columns, row), question_id=n) for n, row in enumerate(rows, 1)],
    )


def answers(spark, *rows):
    columns = ("answer_id", "question_id", "creation_date", "owner_id", "is_accepted")
    return create_df(spark, "answer_posts", [dict(zip(columns, row)) for row in rows])


def create_archive_rows(spark, *rows):
    """Create archive rows from (snapshot_id, hours after noon, question_id[, creation_date[, view_count[, tags]]])."""
    columns = ("question_id", "creation_date", "view_count", "tags")
    records = [
        dict(
            zip(columns, values),
            snapshot_id=snapshot_id,
            row_pos=row_pos,
            fetched_at=NOON + timedelta(hours=hours),
        )
        for row_pos, (snapshot_id, hours, *values) in enumerate(rows, 1)
    ]
    return create_df(spark, "snapshot_rows", records)


def manifest(spark, *snapshot_ids):
    """Create a manifest of snapshots saved in the given order."""
    rows = [
        (snapshot_id, 0, "raw.csv", NOON + timedelta(days=n), NOON)
        for n, snapshot_id in enumerate(snapshot_ids)
    ]
    return create_df(spark, "snapshot_manifest", rows)


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    start = MONDAY + 9 * 3600 - 1
    questions = create_questions(
        spark, (start, None, 7), (start + 3601, None, 7), (start, None, None)
    )
    result_df = habits.posting_sessions(
        questions, answers(spark, *[(1, 99, start + 1800, 7)] * 2)
    )
    assert collect_sorted_tuples(result_df) == [
        (7, 1, parse_utc_datetime("2026-01-05 08:59:59"), 1800, 1, 1, False),
        (7, 2, parse_utc_datetime("2026-01-05 10:00:00"), 0, 1, 0, True),
    ]


def test_streaks_count_calendar_days_and_working_hours_end_at_6pm(spark):
    timestamps = [
        MONDAY + 18 * 3600 - 1,
        MONDAY + 18 * 3600,
        MONDAY + DAY,
        MONDAY + 3 * DAY + 17 * 3600,
    ]
    result_df = habits.posting_habits(
        create_questions(
            spark, *[(ts, None, 7) for ts in timestamps], (MONDAY, None, 8)
        ),
        answers(spark),
    )
    assert collect_sorted_tuples(result_df) == [
        (7, 4, 3, 2, 2 * DAY + 17 * 3600, 17, 0.5),
        (8, 1, 1, 1, None, 0, 0.0),
    ]


def test_local_working_hours_follow_daylight_saving(spark):
    before_dst = to_epoch_seconds("2026-03-27 07:00")
    during_dst = to_epoch_seconds("2026-03-30 07:00")
    questions = create_questions(
        spark, (before_dst, None, 7), (during_dst, None, 7), (during_dst, None, 8)
    )
    profiles = create_df(
        spark, "user_profiles", [(7, " europe/berlin"), (8, "Europe/Berln")]
    )
    assert collect_sorted_tuples(
        habits.local_posting_hours(questions, answers(spark), profiles)
    ) == [
        (7, "Europe/Berlin", 2, 0.0, 0.5, 0.0, 0.0),
        (8, None, 1, 0.0, None, None, None),
    ]


def test_rate_window_excludes_request_exactly_one_minute_earlier(spark):
    timestamps = ["01 23:59:30", "01 23:59:30.000001", "02 00:00:30", "02 00:00:30"]
    responses = [
        make_response(
            "a", page, (429, ""), fetched_at=parse_utc_datetime(f"2026-01-{ts}")
        )
        for page, ts in enumerate(timestamps, 1)
    ]
    result_df = collection.quota_usage(
        create_df(spark, "api_responses", responses + responses[:1]), per_minute=2
    )
    assert collect_sorted_tuples(
        result_df, "day", "n_requests", "n_failed", "peak_per_minute", "over_limit"
    ) == [
        (date(2026, 1, 1), 2, 2, 2, False),
        (date(2026, 1, 2), 2, 2, 3, True),
    ]


def test_tag_lookback_window_spans_one_second_to_one_week_inclusive(spark):
    questions = create_questions(
        spark, *[(ts, "['a']", 7) for ts in (0, 0, 1, 7 * DAY, 7 * DAY + 1)]
    )
    features = build_posting_time_features(questions, answers(spark, (1, 1, 7 * DAY)))
    assert collect_sorted_tuples(
        features, "question_id", "tag_recent", "owner_questions", "owner_answered"
    ) == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 2, 2, 0),
        (4, 3, 3, 0),
        (5, 2, 4, 1),
    ]


def test_exactly_three_stddevs_above_mean_is_not_a_burst(spark):
    # Two questions every other day give a mean and standard deviation of 1; with four, both are 2.
    daily_tags = ["['low', 'at', 'over']", "['at', 'over']"] * 2
    history_rows = [(day * DAY, tags) for day in range(0, 28, 2) for tags in daily_tags]
    counts = {"low": 4, "at": 8, "over": 9, "few": 4}
    last_day_rows = [
        (28 * DAY, f"['{tag}']") for tag, n in counts.items() for _ in range(n)
    ]
    warmup_rows = [(27 * DAY, "['early']")] * 50
    result_df = tag_trends.detect_bursts(
        create_questions(spark, *history_rows, *last_day_rows, *warmup_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        ("over", date(1970, 1, 29), 9, 2.0, 2.0)
    ]


def test_monthly_trends_zero_fill_missing_months_and_report_null_growth_after_them(
    spark,
):
    january = to_epoch_seconds("2026-01-31 23:59:59")
    march = to_epoch_seconds("2026-03-01")
    questions = create_questions(
        spark,
        (january, "['a', 'a']"),
        (january, "['a']"),
        (january, "["),
        (january,),
        (march, "['a']"),
    )
    assert collect_sorted_tuples(tag_trends.monthly_trends(questions)) == [
        ("a", date(2026, 1, 1), 2, 0.5, None, None),
        ("a", date(2026, 2, 1), 0, None, -2, -1.0),
        ("a", date(2026, 3, 1), 1, 1.0, 1, None),
    ]


def test_tag_transitions_exclude_tags_shared_by_consecutive_questions(spark):
    first_user_rows = [
        (1, "['a', 'x']", 7),
        (2, "[]", 7),
        (3, "['x', 'b', 'c']", 7),
        (3, "['a', 'c', 'x']", 7),
        (4, "['b']", 7),
    ]
    other_rows = [
        (1, "['a']", 8),
        (2, "['b', 'b']", 8),
        (None, "['z']", 8),
        (1, "['y']", None),
        (2, "['z']", None),
    ]
    assert collect_sorted_tuples(
        tag_graph.tag_transitions(
            create_questions(spark, *first_user_rows, *other_rows)
        )
    ) == [
        ("a", "b", 3, 2, 0.75, 2),
        ("a", "c", 1, 1, 0.25, 1),
        ("b", "a", 1, 1, 1.0, -2),
        ("c", "b", 1, 1, 1.0, 1),
        ("x", "b", 1, 1, 1.0, 1),
    ]


def test_deletion_requires_question_strictly_within_range_of_strictly_later_snapshot(
    spark,
):
    initial_rows = [
        (1, 0, question_id, ts) for question_id, ts in ((1, 10), (2, 11), (3, 20))
    ] + [(1, 1, 4, 15), (1, 0, 5)]
    later_rows = [
        (2, 1, None, 10),
        (2, 5, None, 20),
        (3, 2, None, 10),
        (3, 2, None, 12),
    ]
    result_df = history.find_deleted_questions(
        create_archive_rows(spark, *initial_rows, *later_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (2, 11, NOON, NOON + timedelta(hours=1), 2)
    ]


def test_snapshots_that_share_an_endpoint_leave_no_gap(spark):
    intervals = {
        1: (0, 10),
        2: (10, 20),
        3: (2, 3),
        4: (21, 21),
        5: (30, 40),
        6: (None, None),
    }
    archive_df = create_archive_rows(
        spark,
        *[
            (snapshot_id, 0, 1, ts)
            for snapshot_id, bounds in intervals.items()
            for ts in bounds
        ],
    )
    result_df = history.coverage_gaps(
        archive_df,
        create_questions(spark, *[(ts,) for ts in (5, 20, 21, 22, 29, 30, 50, None)]),
    )
    assert collect_sorted_tuples(result_df) == [(20, 21, 1, 0), (21, 30, 9, 2)]


def test_response_times_include_same_second_answers_and_exclude_earlier_ones(spark):
    questions = create_questions(
        spark, (100, "['a']", 7), (100, "['a']"), (100, "['a', 'b']"), (None, "['a']")
    )
    first_question_answers = [
        (1, 1, 99, 8, True),
        (3, 1, 100, 8),
        (2, 1, 100, 7),
        (4, 1, 130, 8, True),
    ]
    answers_df = answers(spark, *first_question_answers, (5, 2, 200), (6, 4, 9))
    assert collect_sorted_tuples(
        response_times.first_answer_times(questions, answers_df)
    ) == [
        (1, 3, 1, 2, 0, True, 30),
        (2, 1, 0, 5, 100, False, None),
        (3, 0, 0, None, None, None, None),
        (4, 0, 1, None, None, None, None),
    ]
    stats_by_tag = collect_sorted_tuples(
        response_times.response_time_by_tag(questions, answers_df)
    )
    assert stats_by_tag == [
        pytest.approx(("a", 3, 2, 50, 50, 90)),
        ("b", 1, 0, None, None, None),
    ]


def test_backlog_counts_question_as_week_old_after_seven_calendar_days(spark):
    result_df = response_times.unanswered_backlog(
        create_questions(spark, (0,), (DAY - 1,)), answers(spark, (1, 1, 8 * DAY))
    )
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == [
        (2, 0, 2, 0),
        *[(0, 0, 2, 0)] * 6,
        (0, 0, 2, 2),
        (0, 1, 1, 1),
    ]


def test_snapshot_comparison_uses_first_record_per_question(spark):
    old_rows = [(9, 0, 1, 5, 10), (9, 0, 2, 5, None), (9, 0, 3, 5, None), (9, 0, 4)]
    new_rows = [
        (8, 1, 1, 5, 10),
        (8, 1, 1, 5, 4),
        (8, 1, 2, 5, 0),
        (8, 1, 3, 6, None),
        (8, 1, 5),
        (8, 1, None),
    ]
    tables = create_archive_rows(spark, *old_rows, *new_rows), manifest(spark, 9, 8, 7)
    assert collect_sorted_tuples(archive.snapshot_diff(*tables)) == [
        (7, 8, 0, 4, 0, 0),
        (8, 9, 1, 1, 1, 2),
    ]
    assert collect_sorted_tuples(archive.find_stale_records(*tables)) == [
        (1, 9, 8, "view_count", -6),
        (2, 9, 8, "view_count", None),
    ]


def test_profile_treats_empty_string_as_non_null_and_measures_code_points(spark):
    rows = [
        {"question_id": n, "title": title}
        for n, title in enumerate(["", "🙂é", "NA", "NA", None])
    ]
    stats_by_column = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            profile.dataset_profile(create_df(spark, "questions", rows))
        )
    }
    assert (stats_by_column["title"], stats_by_column["score"]) == (
        (1, 3, 0, 2, 1.5),
        (5, 0, None, None, None),
    )


def test_weeks_start_on_monday_and_previous_rank_is_null_after_inactive_week(spark):
    rows = [(MONDAY - 1, "['a', 'b']"), (MONDAY, "['b']"), (MONDAY + 14 * DAY, "['b']")]
    assert collect_sorted_tuples(
        tag_trends.top_tags_weekly(create_questions(spark, *rows), k=1)
    ) == [
        (date(2025, 12, 29), 1, "a", 1, None),
        (date(2026, 1, 5), 1, "b", 1, 2),
        (date(2026, 1, 19), 1, "b", 1, None),
    ]


def test_slope_zero_fills_months_without_tag_and_skips_months_without_questions(spark):
    # The tag's share is 0, 1 and 1 in months 0, 1 and 3.
    rows = [
        (to_epoch_seconds("2026-01-09"), "[]"),
        (to_epoch_seconds("2026-02-09"), "['a']"),
        (to_epoch_seconds("2026-04-09"), "['a']"),
    ]
    ((*stats, peak_month),) = collect_sorted_tuples(
        tag_trends.trend_slopes(create_questions(spark, *rows))
    )
    assert (stats, peak_month) == (
        pytest.approx(["a", 2, 2 / 3, 2 / 7]),
        date(2026, 2, 1),
    )


def test_survival_censors_unanswered_questions_at_end_of_observation(spark):
    questions = create_questions(spark, (0,), (0,), (0,), (3600,))
    result_df = response_times.answer_survival(
        questions, answers(spark, (1, 1, 3599), (2, 2, 7200))
    )
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == [
        pytest.approx((0, 4, 1, 0.75)),
        pytest.approx((2, 2, 1, 0.375)),
    ]


def test_simultaneous_answers_are_ordered_by_id(spark):
    answers_df = answers(
        spark,
        (2, 1, 10, None, True),
        (1, 1, 10),
        (3, 2, 30, None, True),
        (4, 2, -1, None, True),
    )
    result_df = response_times.acceptance_by_answer_order(
        create_questions(spark, (0,), (0,)), answers_df
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 0.5, None, 20.0),
        (2, 1, 1.0, None, 10.0),
    ]


def test_view_growth_compares_last_records_of_consecutive_fetches(spark):
    created_at = int(NOON.timestamp())
    observations = [
        (1, -1, 900),
        (2, 0, 500),
        (3, 0, 10),
        (4, 12, 40),
        (5, 24, 35),
        (6, 72, 45),
    ]
    archive_df = create_archive_rows(
        spark,
        *[
            (snapshot_id, hours, 1, created_at, views)
            for snapshot_id, hours, views in observations
        ],
    )
    assert collect_sorted_tuples(history.view_growth_by_age(archive_df)) == [
        (0, 2, 1, 25, 25.0),
        (1, 1, 0, 10, 5.0),
    ]


def test_tag_edits_ignore_reordered_or_malformed_tags(spark):
    tag_lists = ["['a', 'b']", '["b","a"]', "['a", "['a', 'c']", "['a']"]
    archive_df = create_archive_rows(
        spark,
        *[(hours, hours, 1, None, None, tags) for hours, tags in enumerate(tag_lists)],
    )
    assert collect_sorted_tuples(history.tag_edits(archive_df)) == [
        ("b", 0, 1),
        ("c", 1, 1),
    ]


def test_snapshot_with_no_rows_after_deduplication_is_redundant(spark):
    archive_df = create_archive_rows(
        spark,
        (9, 0, 1),
        (9, 0, 1),
        (9, 0, None),
        (8, 0, None),
        (8, 0, 2),
        (7, 0, 1),
        (99, 0, 2),
    )
    assert collect_sorted_tuples(
        archive.snapshot_contribution(archive_df, manifest(spark, 9, 8, 7, 6))
    ) == [
        (6, 0, 0, 0, 0, True),
        (7, 1, 1, 0, 0, True),
        (8, 2, 2, 1, 1, False),
        (9, 3, 2, 2, 0, False),
    ]


def test_correlations_use_mean_rank_for_ties_and_are_null_for_constant_columns(spark):
    rows = [
        {"score": score, "view_count": views, "answer_count": 1}
        for score, views in ((1, 0), (2, 0), (9, 6))
    ]
    correlations = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            profile.metric_correlations(create_df(spark, "questions", rows))
        )
    }
    assert correlations["score", "view_count"] == pytest.approx(
        (3, 30 / (38 * 24) ** 0.5, 3**0.5 / 2)
    )
    assert correlations["answer_count", "score"] == (3, None, None)


def test_retention_counts_answer_at_exactly_one_day_and_ranking_excludes_self_answers(
    spark,
):
    february = to_epoch_seconds("1970-02-01")
    questions = create_questions(
        spark, (0, "['a']", 7), (0, "['a']", 8), (0, "['a']", 9), (february, "['a']", 8)
    )
    answers_df = answers(
        spark,
        (1, 1, DAY, 5),
        (2, 2, DAY + 1, 5),
        (3, 4, february, 6, True),
        (4, 4, february, 8, True),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            community.asker_retention(questions, answers_df)
        )
    ] == [
        (False, 0, 2, 1.0),
        (False, 1, 1, 0.5),
        (True, 0, 1, 1.0),
    ]
    assert collect_sorted_tuples(community.top_answerers(questions, answers_df)) == [
        ("a", 1, 6, 1, 1),
        ("a", 2, 5, 0, 2),
    ]


def test_reconciliation_counts_missing_and_extra_answers_separately(spark):
    questions = create_df(
        spark, "questions", [{"question_id": n, "answer_count": n} for n in range(3)]
    )
    result_df = audits.reconcile_answer_counts(
        questions, answers(spark, (1, 0), (2, 1), (2, 1))
    )
    assert collect_sorted_tuples(result_df) == [("undated", 3, 1, 2, 1)]


def test_landing_delay_of_exactly_one_day_is_not_counted_as_late(spark):
    rows = [
        (n, 0, "raw.csv", NOON, NOON + timedelta(seconds=delay))
        for n, delay in enumerate((0, DAY, DAY + 100))
    ]
    ((feed, _, *stats),) = collect_sorted_tuples(
        audits.landing_delays(
            create_df(spark, "snapshot_manifest", rows), answers(spark)
        )
    )
    assert (feed, stats) == (
        "snapshots",
        pytest.approx([3, 1, DAY, DAY + 98, DAY + 100]),
    )
