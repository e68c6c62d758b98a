import os

import pytest
from pyspark.sql import SparkSession

from cartloom.operators.pairs import LARGE_GROUP_SETTING
from cartloom.session import SETTINGS
from cartloom.storage.warehouse import Warehouse
from tests.odd_shop import edge_case_tables
from tests.support import session_settings, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        **SETTINGS,
        # A half-hour offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(session_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={session_dir}",
        # Prevent Python workers from importing the package from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


@pytest.fixture(scope="session")
def sample_shop():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", max_layers=2)


@pytest.fixture
def small_blocks(spark):
    """Lower the large-group threshold so that small groups exercise the large-group code paths."""
    with session_settings(spark, {LARGE_GROUP_SETTING: "12"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast joins so small data spans several tasks, as large data would."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
