"""Stateful hourly event-time window aggregation that does not drop late data.

Open windows are held in Spark's state store. Once the watermark passes a window, Spark emits and evicts it, so it
is written to the table once and the state is bounded by the open windows. Spark would drop any events that arrive
after that, so the raw events are also unioned with the aggregation output and late ones are merged into the table.

Lateness follows Spark's watermark semantics: a micro-batch closes windows based on the maximum event time of earlier
micro-batches minus the delay, and drops events for windows that earlier micro-batches closed. Both watermarks are
committed to the table with each micro-batch, so every event takes exactly one of the two paths, even after a restart.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom.functions.times import hour_start
from feedloom.operators.frames import materialize
from feedloom.operators.merge import merge_once, redone_on_conflict
from feedloom.sources.table import Table, TableSpec
from feedloom.warehouse import Warehouse

# Watermark delay: how far an event can lag behind the latest event time while its window is still guaranteed open.
DEFAULT_DELAY = timedelta(hours=1)


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Windows of length `hours` that slide on the hour, and the target table that the stream `name` writes them to.

    Events have an `event_time` plus the `keys` and `measures` columns. Each measure's aggregate function must support
    re-aggregating its own results. `as_rows` maps `start`, keys and measures to table rows. `combine` receives the
    existing and incoming rows, as in `merge`, and the cutoff up to which incoming windows contain only late events
    rather than complete aggregates.
    """

    name: str
    spec: TableSpec
    hours: int
    keys: tuple[str, ...]
    measures: Mapping[str, Callable[[str], Column]]
    as_rows: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame, Column], DataFrame]

    def aggregated(self, df: DataFrame, window: Column | str) -> DataFrame:
        """Aggregate the measures by window and key."""
        return df.groupBy(window, *self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.measures.items())
        )


class _Position(NamedTuple):
    """A table's last committed micro-batch ID, the watermark that batch used, and the watermark for the next batch."""

    batch: int = -1
    closed_micros: int = 0
    watermark_micros: int = 0

    @classmethod
    def of(cls, table: Table, stream: str) -> "_Position":
        return cls(
            *(
                table.progress.get(f"{stream}.{name}", default)
                for name, default in cls._field_defaults.items()
            )
        )

    def as_progress(self, stream: str) -> dict[str, int]:
        return {f"{stream}.{name}": value for name, value in self._asdict().items()}

    @property
    def closed_until(self) -> Column:
        return F.timestamp_micros(F.lit(self.closed_micros))


class WindowWriter(DataStreamWriter):
    """Writes the closed windows of an event stream. Call `store_open_windows` to flush those that are still open."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: SlidingWindowSpec,
        events_df: DataFrame,
        delay: timedelta = DEFAULT_DELAY,
    ):
        self._warehouse, self._windows = warehouse, spec
        self._length = F.lit(timedelta(hours=spec.hours))
        self._delay_seconds = int(delay.total_seconds())
        columns = [*spec.keys, *spec.measures]
        events_df = events_df.filter("event_time IS NOT NULL")
        self._measures_type = events_df.select(*spec.measures).schema.toNullable()
        if spec.hours > 1:
            # Repartition before each event fans out to many windows, since a single file holds millions of events.
            events_df = events_df.select("event_time", *columns).repartition(
                F.to_date("event_time"), *spec.keys
            )
        watermarked_df = events_df.withWatermark(
            "event_time", f"{self._delay_seconds} seconds"
        )
        closed_df = spec.aggregated(
            watermarked_df, F.window("event_time", f"{spec.hours} hours", "1 hour")
        )
        combined_df = closed_df.select("window.start", *columns).unionByName(
            events_df.select("event_time", *columns), allowMissingColumns=True
        )
        super().__init__(combined_df)
        self.outputMode("append").option(
            "checkpointLocation", warehouse.checkpoint(spec.name)
        )
        self.foreachBatch(self._store_increment)

    def _closed_and_late(self, batch_df: DataFrame, position: _Position) -> DataFrame:
        """Return the newly closed windows, plus late events exploded into their previously closed windows."""
        hour = hour_start(F.col("event_time"))
        slide = F.lit(timedelta(hours=1))
        first = hour + slide - self._length
        last = F.least(hour, position.closed_until - self._length)
        window_starts = F.when(hour.isNull(), F.array("start")).when(
            first <= last, F.sequence(first, last, slide)
        )
        return batch_df.withColumn("start", F.explode(window_starts)).drop("event_time")

    def _store_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        spec = self._windows
        table = self._warehouse.table(self._windows.spec)
        observation = Observation()
        position = _Position.of(table, spec.name)
        batch_df = batch_df.observe(
            observation, F.max(F.unix_micros("event_time")).alias("latest")
        )
        updates_df = self._closed_and_late(batch_df, position)
        # Evaluating the micro-batch updates the state store, so evaluate each one exactly once, even if it is a replay.
        updates_df = materialize(
            spec.aggregated(updates_df, "start") if spec.hours > 1 else updates_df
        )
        if batch_id <= position.batch:
            return
        watermark = max(
            position.watermark_micros,
            (observation.get["latest"] or 0) - self._delay_seconds * 10**6,
        )
        redone_on_conflict(merge_once)(
            table,
            spec.as_rows(updates_df),
            lambda df: spec.combine(df, position.closed_until),
            _Position(batch_id, position.watermark_micros, watermark).as_progress(
                spec.name
            ),
        )

    def open_windows(self) -> DataFrame:
        """Read the open windows from the state store as table rows. Requires at least one completed micro-batch."""
        spec, warehouse = self._windows, self._warehouse
        state_df = warehouse.spark.read.format("statestore").load(
            warehouse.checkpoint(spec.name)
        )
        windows_df = state_df.select("key.*", F.col("value").cast(self._measures_type))
        # After the query stops, the table may be one micro-batch ahead of the state store.
        is_open = (
            F.col("window.end")
            > _Position.of(warehouse.table(spec.spec), spec.name).closed_until
        )
        return spec.as_rows(
            windows_df.filter(is_open).select("window.start", *spec.keys, "value.*")
        )

    def store_open_windows(self) -> None:
        """Flush the open windows' partial aggregates to the table. They stay open and are overwritten on close."""

        @redone_on_conflict
        def flush(table: Table) -> None:
            position = _Position.of(table, self._windows.name)
            if position.batch >= 0:
                open_windows_df = materialize(self.open_windows())
                merge_once(
                    table,
                    open_windows_df,
                    lambda df: self._windows.combine(df, position.closed_until),
                )

        flush(self._warehouse.table(self._windows.spec))
