"""Shared fixtures: a single Spark session, the sample datasets, and an empty warehouse per test."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from feedloom.session import build_session
from feedloom.sources.table import Table
from feedloom.warehouse import Warehouse
from tests.support import Stopped, get_executed_plan


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many tiny plans once each, so use low parallelism, small memory pages and only the C1 JIT.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.buffer.pageSize": "1m",
            # By default, Hadoop spawns several subprocesses for every local streaming checkpoint file.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def stop_once_at(monkeypatch):
    """Make a table's next write fail once its data files are written, just before or after the commit."""
    original_publish = Table._publish
    pending_failures = {}

    def failing_publish(table, *args):
        published = pending_failures.pop(table.spec, None)
        if published is not False:
            original_publish(table, *args)
        if published is not None:
            raise Stopped(table.spec.name)

    monkeypatch.setattr(Table, "_publish", failing_publish)
    return lambda spec, published=False: pending_failures.update({spec: published})


@pytest.fixture
def writes(monkeypatch):
    """Capture the executed plan and input files of every DataFrame written as Parquet during the test."""
    captured_writes = []

    def spy_on(write):
        def write_spy(writer, *args, **kwargs):
            captured_writes.append(
                (get_executed_plan(writer._df), writer._df.inputFiles())
            )
            write(writer, *args, **kwargs)

        return write_spy

    for method_name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method_name, spy_on(getattr(DataFrameWriter, method_name))
        )
    return captured_writes
