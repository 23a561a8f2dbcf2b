"""Streaming ingestion into the warehouse layers, using the same merge logic as the batch loads."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom.plans.ingest import batches, bronze, loads, silver
from feedloom.plans.star import snapshots
from feedloom.settings import ARTICLES
from feedloom.streaming.runner import Stream, foreach_batch_writer
from feedloom.streaming.windows import DEFAULT_DELAY, SlidingWindowSpec, WindowWriter
from feedloom.tables import ENVELOPES, FACT_SNAPSHOT
from feedloom.warehouse import Warehouse


def to_bronze(
    warehouse: Warehouse, source_name: str, envelopes: Stream
) -> DataStreamWriter:
    """Append a source's envelopes to its bronze table, dropping duplicates no matter how late they arrive."""
    return foreach_batch_writer(
        envelopes,
        warehouse,
        ENVELOPES[source_name].name,
        lambda batch_df, _: bronze.append(warehouse, source_name, batch_df),
    )


def to_silver(
    warehouse: Warehouse, target: silver.SilverTableSpec, envelopes: Stream
) -> DataStreamWriter:
    """Upsert cleaned envelopes into a silver table. A late-arriving older version never overwrites a newer one."""
    return foreach_batch_writer(
        envelopes,
        warehouse,
        target.spec.name,
        lambda batch_df, _: silver.merge_envelopes(warehouse, target, batch_df),
    )


def to_snapshots(
    warehouse: Warehouse, readings: DataFrame, delay: timedelta = DEFAULT_DELAY
) -> WindowWriter:
    """Maintain the latest reading per post and hour.

    Each hourly window is written once event time is `delay` past its end; later readings are merged into it.
    """
    spec = SlidingWindowSpec(
        "snapshots",
        FACT_SNAPSHOT,
        hours=1,
        keys=("source_name", "source_item_id"),
        measures={"reading": F.max},
        as_rows=lambda windows_df: windows_df.selectExpr(
            "*", "start AS snapshot_at", "reading.*"
        ),
        combine=lambda df, _: snapshots.latest_snapshots(df),
    )
    reading = "struct(observed_at, reading_key, score, comments_count) AS reading"
    return WindowWriter(
        warehouse,
        spec,
        readings.selectExpr("observed_at AS event_time", *spec.keys, reading),
        delay,
    )


def to_star(
    warehouse: Warehouse, source_name: str, envelopes: Stream
) -> DataStreamWriter:
    """Run a source's end-to-end load on every micro-batch, deferring each source batch until it is complete.

    A source batch is accepted at the first envelope that completes it and stays accepted regardless of later
    envelopes, so the result is independent of micro-batch boundaries.
    """
    load = loads.LOADS[source_name]
    if source_name == ARTICLES:
        load = replace(load, verdicts=batches.article_verdicts_so_far)
    return foreach_batch_writer(
        envelopes,
        warehouse,
        f"{source_name}_load",
        lambda batch_df, _: loads.run_load(warehouse, load, batch_df),
    )
