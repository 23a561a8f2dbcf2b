"""Load landed story and article batches through bronze and silver into the star schema.

A load has two phases. `land_batches` validates batches and writes bronze. `process_open_batches` reads only
from the warehouse and runs the remaining steps for every accepted batch with bronze envelopes newer than
its last run. Every step is idempotent, so an interrupted load can be recovered by rerunning it.
A batch may land in any number of parts, in any order. Landed input is never modified.

Neither phase scans the full history of the audit table or the index. A load looks up its own batches in them, and
finds open batches from the writes made since batches were last closed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize, materialize_and_measure, union_all
from feedloom.operators.lookups import stored_rows
from feedloom.operators.merge import append_and_compact, delete_matching, upsert_latest
from feedloom.plans import quarantine
from feedloom.plans.ingest import batches, bronze, silver
from feedloom.plans.star import facts, snapshots
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, STORIES
from feedloom.sources.table import Table
from feedloom.tables import REJECTED_ENVELOPES, LOAD_RUNS
from feedloom.warehouse import Warehouse

COUNT_COLUMNS = ("bronze_count", "silver_count", "gold_count")


@dataclass(frozen=True)
class LoadSpec:
    """Per-source load configuration. Facts are built from the first table in `silver_tables`."""

    source_name: str
    verdicts: Callable[[DataFrame], DataFrame]
    silver_tables: tuple[silver.SilverTableSpec, ...]
    fact_candidates: Callable[[DataFrame], DataFrame]
    fails_without_silver: bool
    has_tags: bool


STORY_LOAD = LoadSpec(
    STORIES,
    batches.story_verdicts,
    (silver.ITEMS, silver.PROFILES),
    facts.story_candidates,
    fails_without_silver=False,
    has_tags=False,
)
ARTICLE_LOAD = LoadSpec(
    ARTICLES,
    batches.article_verdicts,
    (silver.ARTICLE_DETAILS,),
    facts.article_candidates,
    fails_without_silver=True,
    has_tags=True,
)
LOADS = {load.source_name: load for load in (STORY_LOAD, ARTICLE_LOAD)}


def _evaluate_batches(
    audit_table: Table, load: LoadSpec, envelopes: DataFrame, *evaluated_dfs: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return each batch's validation result, current `status` and `accepted` flag, along with summary counts.

    `evaluated_dfs` hold results for other batches from an earlier call and are included unchanged.
    """
    validation_df = (
        materialize(load.verdicts(envelopes))
        if audit_table.partitions
        else load.verdicts(envelopes)
    )
    status_df = stored_rows(audit_table, validation_df).selectExpr(
        "batch_id", "status", "failure AS earlier_failure"
    )
    validation_df = validation_df.join(status_df, "batch_id", "left")
    is_accepted = F.col("passed") | F.coalesce(
        F.col("status") != "rejected", F.lit(False)
    )
    return materialize_and_measure(
        union_all([validation_df.withColumn("accepted", is_accepted), *evaluated_dfs]),
        seen=F.count_if(F.col("status") != "rejected"),
        unfinished=F.count_if(F.col("status").isin("rejected", "running")),
        rejected=F.count_if(~F.col("accepted")),
        spoiled=F.count_if(F.col("accepted") & (F.col("malformed_count") > 0)),
        days=F.expr(
            "datediff(max(IF(accepted, last_landed_at, NULL)), min(IF(accepted, first_landed_at, NULL))) + 1"
        ),
    )


def land_batches(
    warehouse: Warehouse, load: LoadSpec, envelopes: DataFrame
) -> bronze.AppendResult:
    """Record landed batches as 'rejected' or 'running', and append new envelopes from accepted batches to bronze.

    A rejected batch's envelopes are stored separately and revalidated together with any that land later. An
    accepted batch stays accepted: its late-arriving envelopes are appended, or quarantined if they are malformed.
    """
    source_name = load.source_name
    audit_table = warehouse.table(LOAD_RUNS[source_name])
    rejected_table = warehouse.table(REJECTED_ENVELOPES[source_name])
    evaluated_df, counts = _evaluate_batches(audit_table, load, envelopes)
    is_unfinished = F.col("status").isin("rejected", "running").eqNullSafe(True)
    previously_rejected_df = rejected_table.read().join(
        evaluated_df.filter(is_unfinished), "batch_id", "left_semi"
    )
    if needs_revalidation := counts["unfinished"] and rejected_table.partitions:
        envelopes = rejected_table.conform(envelopes).unionByName(
            previously_rejected_df
        )
        retry_df = envelopes.join(
            evaluated_df.filter(is_unfinished), "batch_id", "left_semi"
        )
        evaluated_df, counts = _evaluate_batches(
            audit_table, load, retry_df, evaluated_df.filter(~is_unfinished)
        )
    accepted_batches_df = evaluated_df.filter("accepted")
    accepted_envelopes_df = envelopes.join(accepted_batches_df, "batch_id", "left_semi")
    previously_accepted_df = (
        evaluated_df.filter("status != 'rejected'") if counts["seen"] else None
    )
    append_and_compact(
        audit_table,
        evaluated_df.filter(
            "status IS NULL OR (status = 'rejected' AND failure IS DISTINCT FROM earlier_failure)"
        ).selectExpr(
            "batch_id",
            "IF(accepted, 'running', 'rejected') AS status",
            "failure",
            *(f"0 AS {column}" for column in COUNT_COLUMNS),
            "current_timestamp() AS started_at",
            "IF(accepted, NULL, current_timestamp()) AS finished_at",
        ),
    )

    def upsert_rejected_envelopes() -> None:
        if counts["rejected"]:
            upsert_latest(
                rejected_table,
                envelopes.join(
                    evaluated_df.filter("NOT accepted"), "batch_id", "left_semi"
                ),
                ["ingested_at"],
            )

    inserted_count, quarantined_count, _ = run_concurrently(
        warehouse.spark,
        lambda: bronze.insert_new_envelopes(
            warehouse,
            source_name,
            accepted_envelopes_df,
            previously_accepted_df,
            counts["days"],
        ),
        lambda: (
            bronze.quarantine_malformed(warehouse, source_name, accepted_envelopes_df)
            if counts["spoiled"]
            else 0
        ),
        upsert_rejected_envelopes,
    )
    if needs_revalidation:
        delete_matching(
            rejected_table,
            previously_rejected_df.join(accepted_batches_df, "batch_id", "left_semi"),
        )
    return bronze.AppendResult(inserted_count, quarantined_count)


class _OpenBatches:
    """A source's open batches, read from bronze and parsed once for all downstream tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        load: LoadSpec,
        audit_table: Table,
        fetch_result: bronze.FetchResult,
        progress: dict[str, int],
    ):
        self.warehouse = warehouse
        self.load = load
        self.audit = audit_table
        self.progress = progress
        self.runs = fetch_result.batches
        parse_tasks = [
            partial(materialize, table.versions(fetch_result.envelopes))
            for table in load.silver_tables
        ]
        self.versions = dict(
            zip(load.silver_tables, run_concurrently(warehouse.spark, *parse_tasks))
        )
        self.candidates = load.fact_candidates(self.versions[load.silver_tables[0]])
        self.posts = facts.filter_to_calendar(self.candidates)

    @classmethod
    def find(cls, warehouse: Warehouse, load: LoadSpec) -> "_OpenBatches | None":
        """Find running batches that have reached bronze and finished batches that have since received new envelopes."""
        audit_table = warehouse.table(LOAD_RUNS[load.source_name])
        bronze_table, index_table = bronze.open_tables(warehouse, load.source_name)
        checkpoints = {
            table: audit_table.progress.get(table.spec.name, 0)
            for table in (bronze_table, index_table, audit_table)
        }
        updated_df = index_table.scan().filter(
            f"revision > {checkpoints[index_table]} AND revision_added > {checkpoints[bronze_table]}"
        )
        started_df = audit_table.scan().filter(
            f"revision > {checkpoints[audit_table]} AND status = 'running'"
        )
        batch_ids_df = updated_df.select("batch_id").union(
            started_df.select("batch_id")
        )
        locations_df, runs_df = run_concurrently(
            warehouse.spark,
            partial(bronze.locate, index_table, batch_ids_df),
            partial(stored_rows, audit_table, batch_ids_df),
        )
        accepted_df = (
            runs_df.filter("status != 'rejected'")
            .drop(*COUNT_COLUMNS)
            .join(locations_df, "batch_id")
        )
        is_open = f"status = 'running' OR array_max(places.revision) > {checkpoints[bronze_table]}"
        fetch_result = bronze.fetch_batches(bronze_table, accepted_df.filter(is_open))
        # Checkpoint the audit table at its next version, which is the write that closes these batches.
        progress = {
            table.spec.name: table.version for table in (bronze_table, index_table)
        } | {audit_table.spec.name: audit_table.version + 1}
        return (
            None
            if fetch_result.is_empty
            else cls(warehouse, load, audit_table, fetch_result, progress)
        )

    def store_silver(self) -> None:
        """Upsert into the silver tables and quarantine rows that violate silver or fact constraints."""
        quarantine_dfs = [
            facts.refused(self.candidates),
            *(table.refused(df) for table, df in self.versions.items()),
        ]
        run_concurrently(
            self.warehouse.spark,
            *(
                partial(table.upsert, self.warehouse, df)
                for table, df in self.versions.items()
            ),
            partial(
                quarantine.store, self.warehouse, self.load.source_name, *quarantine_dfs
            ),
        )

    def close(self) -> None:
        """Write each batch's final status and per-layer row counts to the audit table."""
        layer_dfs = {
            "silver_count": union_all(
                df.select("batch_id") for df in self.versions.values()
            ),
            "gold_count": self.posts,
        }
        counts_df = (
            union_all(
                df.select("batch_id", F.lit(name).alias("layer"))
                for name, df in layer_dfs.items()
            )
            .groupBy("batch_id")
            .agg(
                *(F.count_if(F.col("layer") == name).alias(name) for name in layer_dfs)
            )
        )
        is_failed = F.lit(self.load.fails_without_silver) & (F.col("silver_count") == 0)
        status_columns = {
            "status": F.when(is_failed, "failed").otherwise("success"),
            "failure": F.when(is_failed, "no_silver_rows"),
            "finished_at": F.current_timestamp(),
        }
        closed_runs_df = (
            self.runs.join(counts_df, "batch_id", "left")
            .fillna(0, list(layer_dfs))
            .withColumns(status_columns)
        )
        append_and_compact(self.audit, closed_runs_df, self.progress)


def process_open_batches(warehouse: Warehouse, *loads: LoadSpec) -> None:
    """Load each source's open batches from bronze into silver and gold, then finalize their audit rows.

    If a load was interrupted before its bronze write, its batches stay 'running' until `land_batches` is rerun.
    """
    spark = warehouse.spark
    sources = [
        *filter(
            None,
            run_concurrently(
                spark, *(partial(_OpenBatches.find, warehouse, load) for load in loads)
            ),
        )
    ]
    if not sources:
        return
    posts_df = union_all(source.posts for source in sources)
    run_concurrently(
        spark,
        partial(facts.load_facts, warehouse, posts_df),
        partial(
            snapshots.upsert_readings, warehouse, snapshots.posts_to_readings(posts_df)
        ),
        *(
            partial(facts.load_tags, warehouse, source.posts)
            for source in sources
            if source.load.has_tags
        ),
        *(source.store_silver for source in sources),
    )
    run_concurrently(spark, *(source.close for source in sources))


def run_load(
    warehouse: Warehouse, load: LoadSpec, envelopes: DataFrame
) -> bronze.AppendResult:
    """Load any number of landed batches at once, and finish those that an earlier run left open."""
    append_result = land_batches(warehouse, load, envelopes)
    process_open_batches(warehouse, load)
    return append_result


def reprocess(warehouse: Warehouse, load: LoadSpec, batch_ids: DataFrame) -> int:
    """Reprocess the accepted batches in `batch_ids.batch_id` from bronze and return the batch count.

    Reprocessed versions overwrite rows from the same envelopes, but never rows from later envelopes.
    Nothing is deleted: a fact is kept even if its envelope would no longer produce one.
    """
    audit_table = warehouse.table(LOAD_RUNS[load.source_name])
    accepted_runs_df = stored_rows(audit_table, batch_ids).filter(
        "status != 'rejected'"
    )
    reopened_count = audit_table.append(
        accepted_runs_df.withColumns(
            {"status": F.lit("running"), "finished_at": F.lit(None)}
        )
    )
    process_open_batches(warehouse, load)
    return reopened_count


def last_batch_status(
    warehouse: Warehouse, source_name: str, envelopes: DataFrame
) -> str:
    """Return the status of the last batch to land: 'success' if fully loaded, 'missing' if no run exists, else 'failed'."""
    latest_batch_df = materialize(
        envelopes.orderBy(F.desc("ingested_at"), F.desc("batch_id"))
        .select("batch_id")
        .limit(1)
    )
    run = stored_rows(warehouse.table(LOAD_RUNS[source_name]), latest_batch_df).first()
    return (
        "missing" if run is None else "success" if run.status == "success" else "failed"
    )
