import pytest

from askmill.llm.frames import MAX_BROADCAST_SETTING
from askmill.operators.skew import MIN_BLOCK_ROWS_SETTING
from askmill.session import setting


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcasts and lower the hot-key threshold so that small tables use the large-table query plans."""
    with (
        setting(spark, MAX_BROADCAST_SETTING, -1),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, MIN_BLOCK_ROWS_SETTING, 20),
    ):
        yield
