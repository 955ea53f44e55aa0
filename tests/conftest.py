import os
import uuid
from itertools import takewhile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import messy_migration
from tieout import build_session
from tieout.storage.tables import create_small_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, where plan logging and checksum files only add overhead.
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a function that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plans_of(spark):
    """Return a function that runs an action and captures the final physical plan of every query it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(100)
        return [latest.apply(index) for index in range(latest.size())]

    def capture_plans(action):
        last_id = max(
            (execution.executionId() for execution in list_executions()), default=-1
        )
        action()
        plans = [
            execution.physicalPlanDescription()
            for execution in list_executions()
            if execution.executionId() > last_id
        ]
        return "\n".join(plan.split("== Initial Plan ==")[0] for plan in plans)

    return capture_plans


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and captures the metrics of every stage it triggers."""
    context = spark.sparkContext._jsc.sc()

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return context.statusStore().stageList(None, False, False, no_quantiles, None)

    def capture_stages(action):
        last_id = list_stages().head().stageId() if list_stages().nonEmpty() else -1
        action()
        latest_first = list_stages()
        stages = (latest_first.apply(index) for index in range(latest_first.size()))
        return list(takewhile(lambda stage: stage.stageId() > last_id, stages))

    return capture_stages


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    messy_migration.write_tables(Path(small_data), data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def embedded_database(spark):
    """Return JDBC options for an empty in-memory Derby database in Spark's JVM. No server is required."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {"url": f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"}


@pytest.fixture(scope="session")
def empty_data(messy_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for file in Path(messy_data).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), data_dir / file.name)
    return str(data_dir)
