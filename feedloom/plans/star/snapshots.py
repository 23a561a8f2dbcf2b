"""Hourly snapshots of each post's metrics, used to measure growth over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import hour_start
from feedloom.operators.keyed import last_per_key
from feedloom.operators.merge import merge
from feedloom.tables import FACT_SNAPSHOT
from feedloom.warehouse import Warehouse

_READING_ORDER = ["observed_at", "reading_key"]


def _with_snapshot_hour(readings: DataFrame) -> DataFrame:
    return readings.filter("observed_at IS NOT NULL").withColumn(
        "snapshot_at", hour_start(F.col("observed_at"))
    )


def hourly(readings: DataFrame) -> DataFrame:
    """Return the latest reading per post and hour, with `snapshot_at` set to the start of the hour."""
    return last_per_key(
        _with_snapshot_hour(readings), FACT_SNAPSHOT.key, _READING_ORDER
    )


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """Deduplicate stored and `incoming` snapshots to the latest reading per post and hour. Incoming rows win ties."""
    return last_per_key(rows, FACT_SNAPSHOT.key, [*_READING_ORDER, "incoming"])


def upsert_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Upsert readings into the snapshot table. A late reading goes to its own hour and never overwrites a newer one."""
    merge(
        warehouse.table(FACT_SNAPSHOT), _with_snapshot_hour(readings), latest_snapshots
    )


def posts_to_readings(posts: DataFrame) -> DataFrame:
    """Convert loaded post versions to readings, using each envelope's timestamp as the observation time."""
    return posts.withColumnsRenamed(
        {"processed_at": "observed_at", "payload_key": "reading_key"}
    )
