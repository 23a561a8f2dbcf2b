"""The daily warehouse pipeline: load both sources, run the quality gate, then build and export the report."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.functions.numbers import engagement
from feedloom.functions.times import local_date, to_utc
from feedloom.operators.frames import create_literal_df, materialize
from feedloom.plans.ingest import loads
from feedloom.plans.quality import checks, gate
from feedloom.plans.reports.daily import read_report_table
from feedloom.plans.reports.export import export_report
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, REPORT_TIMEZONE, SOURCE_NAMES, STORIES
from feedloom.warehouse import Warehouse

# Maps each source to its report table and points column.
_REPORTS_BY_SOURCE = {
    STORIES: (tables.REPORT_STORIES, "score"),
    ARTICLES: (tables.REPORT_ARTICLES, "reactions"),
}


def _load_sources(
    warehouse: Warehouse, landed: Mapping[str, DataFrame]
) -> dict[str, str]:
    """Load each source's landed envelopes and return the status of every source's latest batch."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        *(
            partial(loads.land_batches, warehouse, loads.LOADS[name], landed[name])
            for name in landed
        ),
    )
    loads.process_open_batches(warehouse, *(loads.LOADS[name] for name in landed))
    statuses = run_concurrently(
        spark,
        *(
            partial(loads.last_batch_status, warehouse, name, landed[name])
            for name in landed
        ),
    )
    return dict.fromkeys(SOURCE_NAMES, "missing") | dict(zip(landed, statuses))


def run_cycle(
    warehouse: Warehouse,
    landed: Mapping[str, DataFrame],
    as_of: datetime,
    zone: str = REPORT_TIMEZONE,
    thresholds: checks.Limits = checks.DEFAULT_THRESHOLDS,
) -> gate.Verdict:
    """Load each source's landed envelopes, check both sources, and store the gate result and report for `as_of`.

    The report is ready for export even if checks fail. Other dates are left unchanged, and rerunning a cycle is
    idempotent.
    """
    return gate.run_stored_gate(
        warehouse,
        _load_sources(warehouse, landed),
        as_of,
        zone,
        thresholds,
        check_all=True,
    )


def run_cycle_and_export(
    warehouse: Warehouse,
    landed: Mapping[str, DataFrame],
    export_dir: str,
    as_of: datetime,
    zone: str = REPORT_TIMEZONE,
    thresholds: checks.Limits = checks.DEFAULT_THRESHOLDS,
) -> tuple[gate.Verdict, str]:
    """Run the daily cycle, checking only the sources that loaded, and export its report.

    Returns the gate result, which indicates whether an alert is needed, and the export path. Nothing is sent, and
    a failed gate blocks neither the report nor the export.
    """
    gate_result = gate.run_stored_gate(
        warehouse, _load_sources(warehouse, landed), as_of, zone, thresholds
    )
    return gate_result, export_report(warehouse, export_dir, as_of, zone)


def split_by_cycle(
    envelopes: DataFrame, run_times: Sequence[datetime]
) -> list[DataFrame]:
    """Split envelopes by cycle, assigning each batch to the first run after it fully landed, or else to the last."""
    cycles_missed = F.size(
        F.filter(
            F.lit([to_utc(run_time) for run_time in run_times]),
            lambda ts: ts < F.col("landed_at"),
        )
    )
    batch_cycles = materialize(
        envelopes.groupBy("batch_id")
        .agg(F.max("ingested_at").alias("landed_at"))
        .withColumn("cycle", F.least(cycles_missed, F.lit(len(run_times) - 1)))
    )
    return [
        envelopes.join(batch_cycles.filter(f"cycle = {cycle}"), "batch_id", "left_semi")
        for cycle in range(len(run_times))
    ]


def summarize_cycle(
    warehouse: Warehouse, source_name: str, landed: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a one-row summary of a source's stored batches, silver rows, facts, checks and report after a cycle."""
    report_date, (report_spec, points_column) = (
        local_date(as_of, REPORT_TIMEZONE),
        _REPORTS_BY_SOURCE[source_name],
    )
    matches_source = F.col("source_name") == source_name
    load_runs = warehouse.read(tables.LOAD_RUNS[source_name]).join(
        landed.select("batch_id").distinct(), "batch_id"
    )
    check_results = warehouse.read(tables.QUALITY_RESULTS).filter(
        matches_source & (F.col("check_date") == to_utc(as_of).date())
    )
    fact_engagement = engagement(F.col("score"), F.col("comments_count")) + F.col(
        "reactions_count"
    )
    is_rejected = F.col("status") == "rejected"
    one = F.lit(1)
    metric_inputs: list[tuple[DataFrame, dict[str, Column]]] = [
        (
            load_runs,
            {"accepted_batches": ~is_rejected, "rejected_batches": is_rejected},
        ),
        (
            warehouse.read(loads.LOADS[source_name].silver_tables[0].spec),
            {"silver_rows": one},
        ),
        (
            warehouse.read(tables.FACT_POST).filter(matches_source),
            {"fact_rows": one, "fact_engagement": fact_engagement},
        ),
        (check_results, {"failed_checks": ~F.col("passed")}),
        (
            read_report_table(warehouse, report_spec, report_date),
            {"report_rows": one, "report_points": F.col(points_column)},
        ),
    ]
    metrics_df = create_literal_df(warehouse.spark)
    for df, metrics in metric_inputs:
        projected_df = df.select(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )
        metrics_df = metrics_df.unionByName(projected_df, allowMissingColumns=True)
    return metrics_df.agg(
        F.lit(report_date).alias("report_date"),
        F.lit(source_name).alias("source_name"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics_df.columns),
    ).withColumn("failed_checks", F.col("failed_checks").cast("int"))
