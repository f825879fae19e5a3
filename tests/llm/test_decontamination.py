"""Test automaton-based contamination detection against a brute-force sliding-window reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from askmill.llm import queries
from askmill.llm.decontamination import drop_contaminated, find_contamination
from askmill.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents,
    sort_rows,
    create_numbered_documents,
    create_edge_case_documents,
    run_corpus_sql,
)
from tests.support import assert_same_table, data_dir, create_df, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(rows, items, window_words):
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for item_id, item_words in (
            (item_id, split_words(item_text))
            for item_id, item_text in items
            if split_words(item_text)
        ):
            window_size = min(window_words, len(item_words))
            ngrams = {
                tuple(item_words[start : start + window_size])
                for start in range(len(item_words) - window_size + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + window_size]) in ngrams:
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, item_ids - {None})),
                bool(matched_positions),
            )
        )
    return sort_rows(results)


def test_benchmark_overlap_matches_reference_sql(spark):
    expected = run_corpus_sql(BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_overlap(spark, data_dir("sf0.01")).toArrow(), expected
    )


def test_span_offsets_refer_to_original_text(spark):
    benchmark = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "What is two plus two?", "Föur")],
    )
    text = "🙂 Quiz: WHAT  is\n'two' plus two -- no idea. Föurteen? FÖUR? Föur!"
    (row,) = find_contamination(
        create_numbered_documents(spark, [text]),
        benchmark,
        text_columns=["question", "answer"],
    ).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "WHAT  is\n'two' plus two",
        "Föur",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_finds_overlapping_windows_with_single_or_multiple_automata(spark):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "ab", "é"]) + rng.choice([" ", "_", ", "])
            for _ in range(n_words)
        )

    items = [(n, generate_text(rng.randint(2, 9))) for n in range(12)]
    rows = [(n, generate_text(n % 40)) for n in range(120)]
    input_dfs = create_documents(spark, rows), create_df(spark, ITEM_SCHEMA, items)
    unchunked_df = find_contamination(*input_dfs, window_words=4)
    assert collect_sorted_tuples(
        unchunked_df, *RESULT_COLUMNS
    ) == reference_contamination(rows, items, 4)
    chunked_df = find_contamination(
        *input_dfs, window_words=4, max_automaton_text_bytes=80
    )
    assert collect_sorted_tuples(
        chunked_df, *RESULT_COLUMNS, F.to_json("spans")
    ) == collect_sorted_tuples(unchunked_df, *RESULT_COLUMNS, F.to_json("spans"))


def test_chunked_benchmark_does_not_materialize_full_corpus(spark):
    input_dir = data_dir("sf0.01")
    docs, benchmark = (
        queries.read_corpus_table(spark, input_dir, name)
        for name in ("documents", "benchmark")
    )
    max_chunk_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] // 3
    chunked_df = find_contamination(
        docs, benchmark, max_automaton_text_bytes=max_chunk_bytes
    )
    assert collect_sorted_tuples(chunked_df, *RESULT_COLUMNS) == collect_sorted_tuples(
        find_contamination(docs, benchmark), *RESULT_COLUMNS
    )
    materialized_df = spark.read.parquet(
        *set(chunked_df.inputFiles()) - set(docs.inputFiles())
    )
    assert (
        0
        < materialized_df.count()
        <= chunked_df.filter("contaminated").count()
        < docs.count()
    )


@pytest.mark.parametrize("options", [{}, {"max_automaton_text_bytes": 15}])
def test_handles_edge_case_rows_and_benchmark_items(spark, as_if_huge, options):
    items = [
        (10, "lazy dog"),
        (10, "lazy dog"),
        (9, "The LAZY dog."),
        (None, "line 7 of"),
        (1, None),
        (2, "?!"),
    ]
    docs = create_edge_case_documents(spark)
    benchmark = create_df(spark, ITEM_SCHEMA, items)
    assert collect_sorted_tuples(
        find_contamination(docs, benchmark, **options), *RESULT_COLUMNS
    ) == reference_contamination(EDGE_CASE_ROWS, items, 10)
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark, **options)
    ) == collect_sorted_tuples(docs.filter("doc_id IN (-7, 2, 3, 4, 6)"))


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        create_numbered_documents(spark, ["two words"]),
        create_df(spark, ITEM_SCHEMA, []),
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [(0, 2, 0, [], False)]
    assert (
        collect_sorted_tuples(
            find_contamination(
                create_documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
