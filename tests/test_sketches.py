"""Test that approximate aggregates are within their error bounds of the exact values."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from askmill.analytics import sketches
from askmill.plans import answers, archive, sql, tags
from tests.awkward_tables import EdgeCaseTables
from tests.support import data_dir, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return data_dir("sf0.01")
    path = str(tmp_path_factory.mktemp("awkward"))
    EdgeCaseTables(seed=2).write(path)
    return path


def run_exact_query(folder, statement):
    return run_sql(folder, sql.with_dependencies(statement)).to_pandas()


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_unique_questions_estimates_monthly_and_cumulative_counts(spark, folder):
    rows = run_exact_query(
        folder,
        """SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month, question_id
        FROM snapshot_rows WHERE question_id IS NOT NULL""",
    )
    expected = [
        (
            month,
            len(ids),
            close_to(ids.nunique()),
            close_to(rows.question_id[rows.month <= month].nunique()),
        )
        for month, ids in rows.groupby("month").question_id
    ]
    assert (
        collect_sorted_tuples(archive.approx_unique_questions(spark, folder))
        == expected
    )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(2_000_000).select(
        (F.col("id") % 500_000 + 2**40).alias("question_id")
    )
    monthly_df = sketches.monthly_question_sketches(
        df.withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))
    )
    assert len(monthly_df.first().sketch) < 17_000
    assert sketches.unique_question_estimates(
        monthly_df
    ).first().est_cumulative == close_to(500_000)


def test_approx_active_askers_over_rolling_four_week_window(spark, folder):
    question_tags = run_exact_query(
        folder,
        """-- uses: question_tags
        SELECT tag, date_trunc('week', created)::DATE AS week, owner_id FROM question_tags""",
    )
    askers = (
        question_tags.dropna().groupby(["tag", "week"]).owner_id.agg(list).to_dict()
    )

    def count_active_askers(tag, week):
        return len(
            {
                owner
                for lag in range(4)
                for owner in askers.get((tag, week - timedelta(weeks=lag)), [])
            }
        )

    expected = [
        (*key, len(askers[key]), close_to(count_active_askers(*key)))
        for key in sorted(askers)
    ]
    assert collect_sorted_tuples(tags.approx_active_askers(spark, folder)) == expected


def test_approx_response_percentiles_are_observed_values_within_rank_error(
    spark, folder
):
    statement = "-- uses: question_waits\nSELECT strftime(created, '%Y-%m') AS period, wait FROM question_waits"
    waits = run_exact_query(folder, statement)
    waits_by_period = dict(list(waits.dropna().groupby("period").wait)) | {
        "all": waits.wait.dropna()
    }
    rows = collect_sorted_tuples(answers.approx_response_percentiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (period, pct) for period in sorted(waits_by_period) for pct in (50, 90, 99)
    ]
    for period, pct, n_waits, estimate in rows:
        values = waits_by_period[period]
        assert n_waits == len(values) and (values == estimate).any()
        assert (values < estimate).mean() * 100 <= pct + 0.5 and (
            values <= estimate
        ).mean() * 100 >= pct - 0.5
