"""Test that physical plans have the structure the operators rely on at scale."""

import re

import pytest

from askmill.plans import get_queries
from askmill.session import setting
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query_name):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            result_df = get_queries()[query_name](spark, data_dir("sf0.001"))
            capsys.readouterr()
            result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    return [
        re.findall(r"(\w+)#", inputs)
        for inputs in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def test_site_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(site,main)" in plan_of("filter_site")


def test_payloads_are_classified_before_shuffle(plan_of):
    shuffles = get_shuffled_columns(plan_of("ingest_summary"))
    assert shuffles and not any("payload" in columns for columns in shuffles)


def test_snapshot_files_are_read_once_and_contents_are_not_shuffled(plan_of):
    plan = plan_of("snapshot_file_counts")
    assert plan.count(") MapInArrow") == 1 and "EvalPython" not in plan
    assert not any(
        {"file_text", "cells"} & set(columns) for columns in get_shuffled_columns(plan)
    )


@pytest.mark.parametrize(
    "name", ["append_unseen_questions", "upsert_fresher_questions"]
)
def test_refreshed_dataset_is_read_back_without_shuffle(plan_of, name):
    assert not re.search("Exchange|Join", plan_of(name))


def test_archive_body_column_is_scanned_once(plan_of):
    assert len(re.findall(r"ReadSchema: .*body", plan_of("dedupe_archive"))) == 1


def test_top_k_reports_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("preview_newest")
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_questions_per_tag"))


def test_steps_with_same_block_partitioning_share_one_shuffle(plan_of, tiny_blocks):
    block_shuffle_pattern = (
        r"Input .*n_questions.*\nArguments: hashpartitioning\(owner_id#\w+, _block"
    )
    assert len(re.findall(block_shuffle_pattern, plan_of("posting_sessions"))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "paginate_newest_first",
        "api_quota_usage",
        "coverage_gaps",
        "acceptance_by_answer_order",
        "snapshot_diff",
    ],
)
def test_ordered_queries_prune_text_and_use_single_partition_only_for_block_aggregates(
    plan_of, tiny_blocks, name
):
    plan = plan_of(name)
    assert not re.search(
        r"Cartesian|NestedLoop|Python|ReadSchema: .*(body|payload)", plan
    )
    for exchange_id in re.findall(
        r"\((\d+)\) Exchange\n.*\nArguments: SinglePartition", plan
    ):
        assert re.search(
            rf"\({int(exchange_id) - 1}\) \w+Aggregate\n.*\nKeys \[1\]: \[_block", plan
        )
