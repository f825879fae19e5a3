"""Test field discovery on ingested API items. All responses, including malformed ones, are synthetic."""

from askmill.analytics.collection import discover_record_fields
from askmill.sources.storage import materialize
from tests.responses import make_response, make_responses
from tests.support import count_shuffled_rows, create_df, collect_sorted_tuples


def test_irregular_items_are_counted_once_per_field(spark, tiny_blocks):
    duplicate_path_item = {"a.b": 1, "a": {"b": 2}}
    pages = make_responses(
        "a",
        [duplicate_path_item, duplicate_path_item, {}, None, 7],
        [{"a": None}],
        (200, None),
        (502, '{"items": [{"x": 1}]}'),
    )
    pages += [
        make_response("b", 1, [{"a": {"b": 1.5}}, duplicate_path_item]),
        make_response(None, 1, [duplicate_path_item, {"": [{"c": 1}]}]),
    ]
    assert collect_sorted_tuples(
        discover_record_fields(create_df(spark, "api_responses", pages * 2))
    ) == [
        ("", "array", 1, 0.1, 0),
        ("a", "null", 1, 0.1, 1),
        ("a", "object", 5, 0.5, 2),
        ("a.b", "float", 1, 0.1, 1),
        ("a.b", "integer", 4, 0.4, 2),
    ]
    assert (
        collect_sorted_tuples(
            discover_record_fields(
                create_df(spark, "api_responses", make_responses("a", (200, None)))
            )
        )
        == []
    )


def test_fields_are_not_shuffled_per_item_shape_and_run(spark):
    n_runs, n_shapes, n_fields = 20, 20, 30
    items = [
        {"tags": ["t"] * size, **{f"f{n}": n for n in range(1, n_fields)}}
        for size in range(n_shapes)
    ]
    pages_df = materialize(
        create_df(
            spark,
            "api_responses",
            [make_response(f"r{n}", 1, items) for n in range(n_runs)],
        )
    )
    assert (
        count_shuffled_rows(spark, lambda: discover_record_fields(pages_df).collect())
        < n_runs * n_shapes * n_fields / 4
    )
