import os

import pytest
from pyspark.sql import SparkSession

from tests import messy_tables as made_up
from tests.helpers import CLUSTER_LIKE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that allows two attempts per task to mimic cluster retries."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "10g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory):
    return made_up.write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def extreme_tables(tmp_path_factory):
    return made_up.write_extreme_tables(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_like(spark):
    """Configure Spark so that even tiny inputs exercise the large-scale code paths."""
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["whole_groups", "split_groups"])
def either_scale(request, spark):
    with configured(
        spark, CLUSTER_LIKE_CONF if request.param == "split_groups" else {}
    ):
        yield
