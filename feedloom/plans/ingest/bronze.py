"""Bronze layer: stores each landed response once, unmodified, so that downstream layers can be rebuilt.

Envelopes are stored in arrival order, partitioned by day and by the revision that added them. An index maps each
batch to its partitions, and Spark prunes all other partitions when joining against it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize_and_measure
from feedloom.operators.keyed import first_per_key
from feedloom.operators.lookups import stored_rows
from feedloom.operators.merge import append_and_compact
from feedloom.plans import quarantine
from feedloom.session import run_concurrently
from feedloom.sources.table import Table
from feedloom.tables import BATCH_INDEX, ENVELOPES
from feedloom.warehouse import Warehouse

# Progress marker for a bronze table that has received batches not recorded in the run audit.
_UNAUDITED = "unaudited"
# Up to this many days, writing one file per day per task is cheaper than reshuffling all payloads by day.
_MAX_LOOKUP_DAYS = 7


class AppendResult(NamedTuple):
    """The number of rows that an append actually added to bronze and to quarantine."""

    inserted: int
    set_aside: int


class FetchResult(NamedTuple):
    """The fetched batches and their stored envelopes."""

    batches: DataFrame
    envelopes: DataFrame
    is_empty: bool


def _has_required_fields() -> Column:
    return F.col("endpoint").isNotNull() & F.col("payload").isNotNull()


def _update_index(table: Table, index: Table, days: list[str] | None = None) -> None:
    """Add unindexed revisions to the index. Passing their `days` avoids listing the other partitions."""
    indexed_version = index.progress.get(table.spec.name, 0)
    if table.partitions and indexed_version < table.version:
        by_partition = (
            table.scan(days)
            .filter(F.col("revision") > indexed_version)
            .groupBy(
                "batch_id",
                F.col("revision").alias("revision_added"),
                F.col("part").try_cast("date").alias("day"),
            )
        )
        append_and_compact(
            index,
            by_partition.agg(F.count("*").alias("envelope_count")),
            {table.spec.name: table.version},
        )


def open_tables(warehouse: Warehouse, source_name: str) -> tuple[Table, Table]:
    """Return a source's envelope table and index, updating the index if an interrupted job left it stale."""
    index = warehouse.table(BATCH_INDEX[source_name])
    table = warehouse.table(ENVELOPES[source_name])
    _update_index(table, index)
    return table, index


def locate(index: Table, batches: DataFrame) -> DataFrame:
    """Return the `batches` found in bronze, with their `bronze_count` and partitions (`places`: `revision`, `part`)."""
    partition = F.expr(
        "struct(revision_added AS revision, coalesce(string(day), 'other') AS part)"
    )
    by_batch = stored_rows(index, batches).groupBy("batch_id")
    return by_batch.agg(
        F.sum("envelope_count").alias("bronze_count"),
        F.collect_list(partition).alias("places"),
    )


def fetch_batches(table: Table, batch_locations: DataFrame) -> FetchResult:
    """Materialize rows from `locate`, which may have extra columns, and read only those batches' partitions."""
    # Materializing gives Spark accurate size statistics, so it broadcasts a small batch set and avoids shuffling payloads.
    batches, metrics = materialize_and_measure(
        batch_locations,
        days=F.flatten(F.collect_set("places.part")),
        oldest=F.min(F.array_min("places.revision")),
    )
    # Spark propagates this filter to the bronze scan. Being selective, it also triggers dynamic partition pruning.
    partitions = batches.select("batch_id", F.inline("places")).filter(
        F.col("revision") >= (metrics["oldest"] or 0)
    )
    envelopes = table.scan({*metrics["days"]}).join(
        partitions, partitions.columns, "left_semi"
    )
    return FetchResult(
        batches,
        envelopes.select(*table.spec.schema.names),
        is_empty=not metrics["days"],
    )


def _read_stored_batches(table: Table, index: Table, batches: DataFrame) -> DataFrame:
    return (
        fetch_batches(table, locate(index, batches)).envelopes
        if table.partitions
        else table.read()
    )


def read_batches(
    warehouse: Warehouse, source_name: str, batches: DataFrame
) -> DataFrame:
    """Read the stored envelopes for `batches.batch_id`, scanning only the days and revisions that contain them."""
    return _read_stored_batches(*open_tables(warehouse, source_name), batches)


def insert_new_envelopes(
    warehouse: Warehouse,
    source_name: str,
    envelopes: DataFrame,
    seen: DataFrame | None,
    days: int | None = None,
    **progress_markers: int,
) -> int:
    """Insert well-formed envelopes that are not yet in bronze, and return the number inserted.

    Envelopes are deduplicated by batch, endpoint and item. Among new envelopes with the same key,
    the earliest to land is kept; stored rows are never updated.

    `seen` holds the `batch_id` of batches previously accepted by the run audit. If it is None, all batches are
    treated as new, and neither bronze nor its index is read. `days` is the number of days the envelopes span, if
    known; it is a performance hint and never affects the result.
    """
    table, index = open_tables(warehouse, source_name)
    seen = envelopes if _UNAUDITED in table.progress else seen
    candidates = envelopes.filter(_has_required_fields()).withColumn(
        "item_key", F.coalesce("source_item_id", F.lit(""))
    )
    candidates = table.conform(candidates).withColumn("is_new", F.lit(True))
    has_few_days = days and days <= _MAX_LOOKUP_DAYS
    if seen is not None:
        # Existing keys sort first, so deduplication drops their incoming copies. A join would shuffle payloads by batch.
        existing_keys = _read_stored_batches(table, index, seen).select(
            *table.spec.key, F.lit(False).alias("is_new")
        )
        candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
    if has_few_days:
        # An item appears once per batch. Co-locating its versions in one file lets later layers shuffle only the latest.
        candidates = candidates.repartition("endpoint", "item_key")
    new_envelopes = first_per_key(
        candidates, table.spec.key, ["is_new", "payload_key"]
    ).filter("is_new")
    previous_writes = table.writes
    inserted_count = table.swap(
        [],
        table.labelled(new_envelopes) if has_few_days else table.arrange(new_envelopes),
        progress_markers,
    )
    _update_index(
        table,
        index,
        [
            day
            for day, writes in table.writes.items()
            if writes != previous_writes.get(day)
        ],
    )
    return inserted_count


def quarantine_malformed(
    warehouse: Warehouse, source_name: str, envelopes: DataFrame
) -> int:
    """Quarantine envelopes with a null endpoint or payload, and return the number newly quarantined."""
    malformed = envelopes.filter(~_has_required_fields())
    records = quarantine.build_quarantine_records(
        malformed, ENVELOPES[source_name], "envelope_not_null", "ingested_at"
    )
    return quarantine.store(warehouse, source_name, records)


def append(
    warehouse: Warehouse, source_name: str, envelopes: DataFrame
) -> AppendResult:
    """Insert new envelopes and quarantine malformed ones, bypassing batch completeness checks and the run audit."""

    def insert_unaudited() -> int:
        return insert_new_envelopes(
            warehouse, source_name, envelopes, envelopes, **{_UNAUDITED: 1}
        )

    return AppendResult(
        *run_concurrently(
            warehouse.spark,
            insert_unaudited,
            lambda: quarantine_malformed(warehouse, source_name, envelopes),
        )
    )
