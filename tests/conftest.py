import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoplake.session import build_session
from hoplake.sources.inputs import INPUT_TABLES
from hoplake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.rows import write_parquet

# Hadoop spawns a process for nearly every local file it accesses. These settings cut that overhead.
LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            **LOCAL_SPARK_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def set_option(spark):
    """Yield a function that sets Spark SQL options for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(set_option):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in generate_edge_case_tables(seed=7).items():
        write_parquet(table.path(data_dir), rows, table.schema)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(table.path(awkward_dir)).empty_table(), table.path(data_dir)
        )
    return data_dir
