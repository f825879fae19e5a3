"""Test that each named query matches its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from askmill.operators.skew import MIN_BLOCK_ROWS_SETTING
from askmill.plans import get_queries, sql
from askmill.sources.csv_records import MAX_WHOLE_FILE_BYTES_SETTING
from tests.awkward_tables import EdgeCaseTables
from tests.support import assert_same_table, data_dir, run_sql

QUERIES_WITH_SQL = [name for name in get_queries() if sql.has_statement(name)]


def assert_matches_sql(result, name, folder):
    expected = run_sql(folder, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_table(result, expected)


@pytest.mark.parametrize(
    "name", ["collect_snapshots", "merge_snapshots", "load_dataset"]
)
def test_query_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(
        get_queries()[name](spark, data_dir("sf0.01")).toArrow(),
        name,
        data_dir("sf0.01"),
    )


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    EdgeCaseTables(seed=1).write(folder)
    return folder


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    """Run the selected queries through the large-input code paths and return their futures by name.

    The queries run concurrently because small Spark jobs spend most of their time waiting.
    """
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, 2)
    session.conf.set(MAX_WHOLE_FILE_BYTES_SETTING, 3000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    cases = [
        item for item in request.session.items if "awkward_results" in item.fixturenames
    ]
    query_names = [case.callspec.params["name"] for case in cases]

    def run_query(name):
        return get_queries()[name](session, awkward_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_with_hot_keys_split(
    awkward_results, awkward_dir, name
):
    assert_matches_sql(awkward_results[name].result(), name, awkward_dir)
