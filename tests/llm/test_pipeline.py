"""Test which rows each corpus pipeline stage filters out, and that the token store reflects the filtering."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from askmill.sources.storage import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents,
    create_edge_case_documents,
    random_words,
)
from tests.support import create_arrow_table, collect_sorted_tuples

RNG = random.Random(0)
LEAKED_TEXT = " ".join(random_words(RNG, 12))
CLEAN_ROWS = [
    (n, " ".join(random_words(RNG, 300)), "en", "hot" if n < 60 else f"source {n % 2}")
    for n in range(100)
]
LONG_TEXT = " ".join(random_words(RNG, 5000))
BAD_ROWS_BY_STAGE = {
    "language_id": [(200, "12345 ???", "en", "hot"), (201, "日本語の文", None, "hot")],
    "simhash_near_dedup": [
        (300, CLEAN_ROWS[70][1].upper(), "en", "hot"),
        (301, f"{LONG_TEXT} more", "en", "hot"),
    ],
    "decontamination": [
        (400, f"{' '.join(random_words(RNG, 50))} {LEAKED_TEXT.title()}!", "en", "hot")
    ],
}
ROWS = [
    *CLEAN_ROWS,
    (100, LONG_TEXT, "en", "hot"),
    *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows),
]


@pytest.fixture
def folder(spark, tmp_path):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, ROWS), tmp_path / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", [(1, LEAKED_TEXT)]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def run_and_check_stages(spark, docs, folder):
    """Return the document IDs after each stage, asserting that all but the last output only unmodified input rows."""
    ids_by_stage = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        if stage_name != "token_output":
            assert docs.dtypes == input_docs.dtypes and set(
                collect_sorted_tuples(docs)
            ) <= set(collect_sorted_tuples(input_docs))
        ids_by_stage[stage_name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    return ids_by_stage


def test_each_filter_stage_removes_only_its_bad_rows(spark, folder):
    ids_by_stage = run_and_check_stages(spark, create_documents(spark, ROWS), folder)
    remaining_ids = {row[0] for row in ROWS}
    for stage_name, bad_rows in BAD_ROWS_BY_STAGE.items():
        remaining_ids -= {row[0] for row in bad_rows}
        assert ids_by_stage[stage_name] == sorted(remaining_ids)
    mixed_ids = ids_by_stage["source_mixing"]
    assert set(range(60, 100)) < set(mixed_ids) < remaining_ids and len(
        set(mixed_ids)
    ) == len(mixed_ids)
    assert ids_by_stage["token_output"] == mixed_ids
    assert mixed_ids == [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, folder), "doc_id"
        )
    ]


@pytest.mark.parametrize("n_sources", [1, 3])
def test_already_balanced_sources_retain_all_documents(spark, folder, n_sources):
    docs = create_documents(
        spark,
        [(n, text, lang, f"source {n % n_sources}") for n, text, lang, _ in CLEAN_ROWS],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.balance_sources(spark, docs, folder), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")


def test_handles_edge_case_rows(spark, folder):
    ids_by_stage = run_and_check_stages(
        spark, create_edge_case_documents(spark), folder
    )
    assert ids_by_stage["language_id"] == [None, -7, 1, 5, 6, 6, 2**40]
    assert (
        ids_by_stage["simhash_near_dedup"]
        == ids_by_stage["decontamination"]
        == [None, -7, 1, 6, 2**40]
    )
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"] != []


def test_handles_empty_input(spark, folder):
    assert not any(
        run_and_check_stages(spark, create_documents(spark, []), folder).values()
    )
