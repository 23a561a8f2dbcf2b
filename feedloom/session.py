"""Spark session configuration, shared scratch paths and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Required for correct results: dates and hours are in UTC, and duplicate JSON keys resolve to the last value.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams detect late events using the previous micro-batch's watermark, as Spark does with this default.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
    # A single author or story can dominate a table. Split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These only affect performance, so they are not applied to a caller-provided session.
TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let adaptive query execution size the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the sort order of bucketed files, so a merge doesn't have to re-sort the stored rows for its join.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Window state may outgrow the heap. Keep it on disk, and upload only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads and streams run the same plans repeatedly, so cache their generated code, including across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse jobs. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("feedloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**TUNING_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    ).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so one job's straggler tasks don't leave the cluster idle.

    Returns the results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
