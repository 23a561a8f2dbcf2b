"""Key-based inserts, upserts, merges and deletes for stored tables.

Each operator reads only the partitions affected by the incoming rows, reads them once, and commits atomically,
so a job can be safely rerun after failing at any point. For bucketed tables, existing rows aren't shuffled
either: each file is merged with the incoming rows for its bucket and rewritten by the task that read it.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize_and_measure, union_all
from feedloom.operators.keyed import SortOrder, last_per_key
from feedloom.sources.partitioning import (
    UNPARTITIONED,
    HourRangePartitioning,
    PartitionAssignment,
)
from feedloom.sources.table import ConcurrentWriteError, Table

_MAX_RETRIES = 8
# A bucketed merge needs one join per partition. Backfills that touch more partitions use a single shuffle join.
_MAX_JOINS = 64
# Number of appends after which a partition that is queried on every load is compacted.
_MAX_APPENDS = 4
# Column used to partition the staged incoming rows on disk.
_INCOMING_PARTITION_COLUMN = "incoming_unit"

CombineFn = Callable[[DataFrame], DataFrame]


def redone_on_conflict(operator: Callable) -> Callable:
    """Decorate an operator to retry against the latest table version after a concurrent write conflict."""

    @wraps(operator)
    def wrapper(table: Table, *args, **kwargs):
        for _ in range(_MAX_RETRIES):
            try:
                return operator(table, *args, **kwargs)
            except ConcurrentWriteError:
                table.refresh()
        return operator(table, *args, **kwargs)

    return wrapper


def staged(table: Table, rows: DataFrame) -> tuple[DataFrame, PartitionAssignment]:
    """Materialize the incoming rows and return them with their target partitions; skip both steps for an empty table.

    Materializing gives Spark their size, so it can broadcast their keys whenever they are small enough.
    """
    partitioning = table.spec.partitioning
    if not table.partitions:
        return rows, PartitionAssignment(partitioning.unit(), [], [])
    rows, metrics = materialize_and_measure(
        rows, units=F.collect_set(partitioning.unit())
    )
    return rows, partitioning.place(metrics["units"], table.partitions)


def _stage_by_partition(
    table: Table, rows: DataFrame
) -> tuple[DataFrame, PartitionAssignment, Column]:
    """Stage the rows like `staged`, and also return a partition label column that supports partition pruning.

    Without pruning, each partition's join would scan all incoming rows. Only hour-range labels aren't known this early.
    """
    partitioning = table.spec.partitioning
    if (
        not table.spec.buckets
        or len(table.partitions) < 2
        or isinstance(partitioning, HourRangePartitioning)
    ):
        rows, assignment = staged(table, rows)
        return rows, assignment, assignment.label
    labelled_rows = rows.withColumn(_INCOMING_PARTITION_COLUMN, partitioning.unit())
    rows, metrics = materialize_and_measure(
        labelled_rows,
        _INCOMING_PARTITION_COLUMN,
        units=F.collect_set(_INCOMING_PARTITION_COLUMN),
    )
    return (
        rows,
        partitioning.place(metrics["units"], table.partitions),
        F.col(_INCOMING_PARTITION_COLUMN),
    )


@redone_on_conflict
def insert_absent(table: Table, rows: DataFrame) -> int:
    """Append the rows whose key is not in the table and return their count. Incoming keys must be unique."""
    rows, assignment = staged(table, table.conform(rows))
    return table.append(
        rows.join(table.read(assignment.stored), list(table.spec.key), "left_anti")
    )


def append_and_compact(
    table: Table, rows: DataFrame, progress: Mapping[str, int] | None = None
) -> int:
    """Append rows and return their count, compacting as needed to limit the number of files a lookup opens."""
    row_count = table.append(rows, progress)
    table.compact(_MAX_APPENDS)
    return row_count


@redone_on_conflict
def _join_and_rewrite(
    table: Table, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]
) -> None:
    """Full outer join the existing and incoming rows, apply `resolve` and write the result. Keys must be unique.

    `resolve` receives the existing columns, `is_stored`, and the incoming non-key columns as the struct `new`.
    """
    key_columns = list(table.spec.key)
    new_values = F.struct(
        *(name for name in rows.columns if name not in key_columns)
    ).alias("new")
    rows, assignment, partition_label = _stage_by_partition(table, rows)

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        incoming = incoming.select(*key_columns, new_values)
        return resolve(
            existing.withColumn("is_stored", F.lit(True)).join(
                incoming.hint("merge"), key_columns, "full"
            )
        )

    def merge_bucketed_partition(partition: str) -> DataFrame:
        existing = table.conform(table.scan([partition], by_bucket=True))
        return table.conform(
            merge_rows(existing, rows.filter(partition_label == partition))
        ).withColumn("part", F.lit(partition))

    if table.spec.buckets and 0 < len(assignment.stored) <= _MAX_JOINS:
        merged_partitions = [*map(merge_bucketed_partition, assignment.stored)]
        if assignment.new:
            merged_partitions.append(
                table.arrange(
                    merge_rows(
                        table.read([]),
                        rows.filter(~partition_label.isin(assignment.stored)),
                    )
                )
            )
        table.swap(assignment.stored, union_all(merged_partitions))
    else:
        table.swap(
            assignment.stored,
            table.arrange(
                merge_rows(table.read(assignment.stored), rows), assignment.label
            ),
        )


def _apply_incoming_values(joined: DataFrame, condition: Column) -> DataFrame:
    """Overwrite the joined rows with the incoming values where an incoming row exists and `condition` holds."""
    incoming_columns = joined.schema["new"].dataType.names
    select_exprs = (
        (
            f"IF(takes_new, new.{name}, {name}) AS {name}"
            if name in incoming_columns
            else name
        )
        for name in joined.columns
    )
    return joined.withColumn(
        "takes_new", F.col("new").isNotNull() & condition
    ).selectExpr(*select_exprs)


def upsert(table: Table, rows: DataFrame) -> None:
    """Insert the rows, replacing existing rows with the same key. Incoming keys must be unique."""
    _join_and_rewrite(
        table,
        table.conform(rows),
        lambda joined: _apply_incoming_values(joined, F.lit(True)),
    )


def update_columns(table: Table, updates: DataFrame, only_if: Column) -> None:
    """Update a subset of the columns of existing rows, ignoring updates for keys that are not in the table.

    `updates` has one row per key, with the key and the columns to set. `only_if` can reference the existing
    columns by name and the incoming ones as `new.<column>`.
    """
    _join_and_rewrite(
        table,
        updates,
        lambda joined: _apply_incoming_values(joined.filter("is_stored"), only_if),
    )


def upsert_latest(table: Table, versions: DataFrame, order_by: SortOrder) -> None:
    """Keep the latest version of each key by `order_by`, regardless of arrival order. Incoming rows win ties."""
    key_columns = table.spec.key
    recency = F.struct(*order_by)
    if table.spec.latest_by:
        redone_on_conflict(Table.append)(
            table, last_per_key(versions, key_columns, order_by)
        )
    elif table.spec.buckets:
        latest = last_per_key(
            table.conform(versions), key_columns, order_by
        ).withColumn("recency", recency)
        should_update = F.col("is_stored").isNull() | (F.col("new.recency") >= recency)
        _join_and_rewrite(
            table, latest, lambda joined: _apply_incoming_values(joined, should_update)
        )
    else:
        merge(
            table,
            versions,
            lambda rows: last_per_key(rows, key_columns, [*order_by, "incoming"]),
        )


@redone_on_conflict
def delete_matching(table: Table, rows: DataFrame) -> None:
    """Delete the existing rows whose key appears in `rows`."""
    rows, assignment = staged(table, rows)
    if assignment.stored:
        remaining_rows = table.read(assignment.stored).join(
            rows, list(table.spec.key), "left_anti"
        )
        table.swap(assignment.stored, table.arrange(remaining_rows, assignment.label))


def merge_once(
    table: Table,
    rows: DataFrame,
    combine: CombineFn,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Run `merge` against the current table version without retrying, and record `progress` in the same commit."""
    partitioning = table.spec.partitioning
    partition_units = table.partitions
    if partitioning is not UNPARTITIONED:
        partition_units = rows.agg(F.collect_set(partitioning.unit())).first()[0]
        if not partition_units:
            table.drop([], progress)
            return
    assignment = partitioning.place(partition_units, table.partitions)
    inputs = {False: table.read(assignment.stored), True: rows}
    all_rows = union_all(
        table.conform(df).withColumn("incoming", F.lit(is_incoming))
        for is_incoming, df in inputs.items()
    )
    table.swap(
        assignment.stored, table.arrange(combine(all_rows), assignment.label), progress
    )


@redone_on_conflict
def merge(table: Table, rows: DataFrame, combine: CombineFn) -> None:
    """Apply `combine` to the union of existing and incoming rows, flagged by an `incoming` column, and write the result.

    `combine` must return one row per key. The incoming rows are read twice, the first time only to find their partitions.
    """
    merge_once(table, rows, combine)


@redone_on_conflict
def add_to_totals(
    table: Table,
    deltas: DataFrame,
    totals: Sequence[str],
    stream: str,
    batch_number: int,
) -> None:
    """Add signed deltas to running totals, exactly once per micro-batch even if the stream replays it.

    The first column in `totals` counts the records aggregated into a row; the row is deleted when it reaches zero.
    """
    group_columns = [name for name in table.spec.schema.names if name not in totals]

    def sum_totals(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*group_columns)
            .agg(*(F.sum(name).alias(name) for name in totals))
            .filter(f"{totals[0]} != 0")
        )

    if table.progress.get(stream, -1) < batch_number:
        merge_once(table, deltas, sum_totals, {stream: batch_number})


@redone_on_conflict
def replace_where(table: Table, condition: Column, rows: DataFrame) -> None:
    """Replace the existing rows that match `condition` with `rows`, even if it is empty. Rewrites the whole table."""
    remaining_rows = table.read().filter(~condition.eqNullSafe(True))
    table.replace(table.partitions, remaining_rows.unionByName(table.conform(rows)))
