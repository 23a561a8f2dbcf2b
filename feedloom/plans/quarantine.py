"""Quarantine rejected rows with a reason, so that a bad record never fails a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import union_all
from feedloom.operators.merge import insert_absent
from feedloom.sources.table import TableSpec
from feedloom.tables import QUARANTINE
from feedloom.warehouse import Warehouse


def build_quarantine_records(
    df: DataFrame, target: TableSpec, reason: str, time_column: str = "processed_at"
) -> DataFrame:
    """Build quarantine records for rows rejected by `target`. Each full row is serialized as JSON and keyed by its hash."""
    record = F.to_json(
        F.struct(*sorted(df.columns)),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return df.select(
        F.lit(target.name).alias("target_table"),
        "batch_id",
        F.lit(reason).alias("reason"),
        record.alias("record"),
        F.col(time_column).alias("received_at"),
    ).withColumn("record_key", F.sha2("record", 256))


def store(warehouse: Warehouse, source_name: str, *refused: DataFrame) -> int:
    """Insert new records from `build_quarantine_records` into the source's quarantine table and return their count."""
    return insert_absent(
        warehouse.table(QUARANTINE[source_name]), union_all(refused).distinct()
    )
