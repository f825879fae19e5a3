"""Tests comparing column expressions with plain Python. The malformed cells and lists are synthetic."""

import csv
import io
from datetime import UTC, datetime, timedelta

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from askmill.functions import cells, columns, names, tags, text, times
from askmill.functions.owners import with_owner
from tests.support import parse_utc_datetime, create_df


def evaluate(spark, data_type, inputs, expression):
    df = create_df(spark, f"n int, x {data_type}", list(enumerate(inputs)))
    return df.orderBy("n").select(expression.alias("y")).toArrow()["y"].to_pylist()


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, data_type, cases, expression))) == cases


def test_tag_parsing_requires_bracketed_list_of_quoted_strings(spark):
    valid_cases = {
        "['c++', 'C#', 'c++']": ["c++", "C#", "c++"],
        '["a",".b"]': ["a", ".b"],
        "[]": [],
    }
    valid_cases["""['a', "b'"]"""] = ["a", "b'"]
    invalid_inputs = [
        None,
        "",
        "[",
        "['a', 'b",
        "['a'",
        "[a]",
        "[1]",
        "[null]",
        "['a',]",
        "['a' 'b']",
        "['a'] x",
        "['a\"]",
    ]
    assert_expression_results(
        spark, tags.parse_tags("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_expression_results(
        spark,
        tags.distinct_tags("x"),
        {"['a', 'A', 'a']": ["a", "A"], "[": [], None: []},
    )


def test_parses_long_tag_list_without_truncation(spark):
    assert evaluate(
        spark, "string", [repr(["tag"] * 50_000)], F.size(tags.parse_tags("x"))
    ) == [50_000]


def test_parse_integer_accepts_only_digits_with_optional_minus_and_trailing_point_zero(
    spark,
):
    valid_cases = {
        "42": 42,
        "42.0": 42,
        "-007": -7,
        "-0.0": 0,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        "NA",
        "3k",
        "2.5",
        "42.00",
        "42.",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "٤٢",
        str(2**63),
    ]
    assert_expression_results(
        spark, cells.parse_integer("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_missing_value_markers_require_exact_match(spark):
    assert len(set(cells.MISSING_MARKERS)) == 19
    non_missing_cases = dict.fromkeys(["na", " NA", "none", "0"], False)
    assert_expression_results(
        spark,
        cells.is_missing("x"),
        dict.fromkeys([None, *cells.MISSING_MARKERS], True) | non_missing_cases,
    )


RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a,"\r\n\\ é🙂', max_size=5), min_size=2, max_size=4),
    min_size=30,
    max_size=60,
)


@given(RECORDS_STRATEGY, st.sampled_from(["\n", "\r\n"]))
@example([['"\n,' * 40_000, "x" * 100_000]], "\n")
def test_parses_csv_writer_output_into_original_records(
    spark, records, line_terminator
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([[], *records, []])
    parsed = F.transform(
        cells.split_records("x"), lambda record: cells.split_cells(record)
    )
    assert evaluate(spark, "string", [buffer.getvalue()], parsed) == [records]


@given(RECORDS_STRATEGY)
def test_formatted_records_round_trip_through_csv_reader(spark, records):
    lines = evaluate(spark, "array<string>", records, cells.format_record("x"))
    assert list(csv.reader(io.StringIO("".join(lines), newline=""))) == records


@given(st.lists(st.integers(-(10**9), 4 * 10**9), min_size=50))
def test_calendar_fields_are_utc(spark, timestamps):
    extractors = [
        times.utc_day,
        times.utc_week,
        times.utc_month,
        times.utc_weekday,
        times.utc_hour,
        times.in_working_hours,
    ]
    actual = evaluate(
        spark, "bigint", timestamps, F.struct(*[extract("x") for extract in extractors])
    )
    for epoch_seconds, fields in zip(timestamps, actual):
        dt = datetime.fromtimestamp(epoch_seconds, UTC)
        day = dt.date()
        is_working_hour = dt.weekday() < 5 and 9 <= dt.hour < 18
        monday = day - timedelta(dt.weekday())
        assert list(fields.values()) == [
            day,
            monday,
            day.replace(day=1),
            dt.isoweekday(),
            dt.hour,
            is_working_hour,
        ]


def test_floor_division_is_exact(spark):
    assert_expression_results(
        spark,
        columns.floor_div("x", 7),
        {value: value // 7 for value in (-8, -7, -1, 0, 6, 7, 2**63 - 1)},
        "bigint",
    )


def test_snapshot_names_encode_row_count_and_utc_minute(spark):
    cases = {parse_utc_datetime("2026-03-08 02:30:59"): "raw_5_20260308_0230.csv"}
    assert_expression_results(
        spark, names.snapshot_name("raw", F.lit(5), "x"), cases, "timestamp"
    )
    assert_expression_results(
        spark,
        names.claimed_rows("x"),
        {"pc_raw_12_20260101_0900.csv": 12, "raw_12_20260101_0900 (2).csv": None},
    )
    assert_expression_results(
        spark,
        names.name_stamp("x"),
        {"raw_x20260101_0900.csv": "20260101_0900", "raw_backup.csv": None},
    )


def test_run_ids_round_trip_through_safe_file_names(spark):
    run_ids = ["run-1", "_a.b", "../x", "a~b c+d%41", "é🙂"]
    file_name = names.name_with_run("x", F.lit("raw_1.csv"))
    assert evaluate(spark, "string", run_ids, names.run_in_name(file_name)) == run_ids
    assert not any(
        name[0] in "._" or "/" in name
        for name in evaluate(spark, "string", run_ids, file_name)
    )


def test_tokenizes_text_into_alphanumeric_words(spark):
    cases = {
        "Why_not C++17? Привет": ["why", "not", "c", "17", "привет"],
        "cafés 🙂": ["cafe", "s"],
        None: [],
    }
    assert_expression_results(spark, text.words("x"), cases)


def test_parses_owners_from_json_and_python_literals(spark):
    cases = {
        '{"user_id": 7, "display_name": "a\\/b \\ud83d\\ude42", "is_staff": false}': (
            7,
            None,
            "a/b 🙂",
        ),
        "{'user_id': 8, 'reputation': -1, 'display_name': 'True\\xa9\\U0001f642', 'rate': None}": (
            8,
            -1,
            "True©🙂",
        ),
        "{'user_id': 9, 'display_name': \"d'Arc\", 'reputation': 1.5}": (
            9,
            None,
            "d'Arc",
        ),
        "{'user_id': True, 'display_name': 3}": (None, None, None),
        "{'user_id': '7', 'reputation': 99999999999999999999}": (None, None, None),
        "{'user_id': 7, 'display_name': 'cut": (None, None, None),
        '{"user_id": 5, "reputation": 2, "display_name": "\\u00e9"}': (5, 2, "é"),
        '{"user_id": "5", "reputation": 2.0, "display_name": 3}': (None, None, None),
        '{"user_id": 5} and more': (None, None, None),
        "dict(user_id=7)": (None, None, None),
        "[7]": (None, None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    owners = (
        with_owner(create_df(spark, "n int, x string", list(enumerate(cases))), "x")
        .orderBy("n")
        .collect()
    )
    assert [tuple(row.owner) for row in owners] == list(cases.values())
