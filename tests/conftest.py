import pytest
from hypothesis import HealthCheck, settings

from askmill.operators.skew import MIN_BLOCK_ROWS_SETTING
from askmill.session import build_session, setting
from askmill.sources.storage import CHECKPOINT_SETTING

pytest.register_assert_rewrite("tests.support")

# Every Hypothesis example triggers Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def tiny_blocks(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with setting(spark, MIN_BLOCK_ROWS_SETTING, 2):
        yield
