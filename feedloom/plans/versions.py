"""Row version ordering, shared by the silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.keyed import SortOrder


def legacy_rows_to_versions(df: DataFrame) -> DataFrame:
    """Convert legacy rows to versions. If `payload_key` is missing, add it as null, meaning no source envelope."""
    return (
        df
        if "payload_key" in df.columns
        else df.withColumn("payload_key", F.lit(None).cast("bigint"))
    )


def version_order() -> SortOrder:
    """Return the oldest-first sort order: legacy rows, whose timestamps use another clock, then envelopes by arrival."""
    return [F.col("payload_key").isNotNull(), "processed_at", "payload_key"]
