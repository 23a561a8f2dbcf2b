"""Daily quality gate: verify that both loads succeeded and that the loaded sources pass their checks."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import to_utc
from feedloom.operators.frames import create_literal_df
from feedloom.operators.merge import replace_where, upsert
from feedloom.plans.posts import posts_by_source
from feedloom.plans.quality import checks, runs
from feedloom.plans.quality.profiles import ProfiledSilver
from feedloom.plans.reports.daily import build_report, build_stored_report
from feedloom.session import run_concurrently
from feedloom.settings import (
    ARTICLES,
    LOAD_JOBS,
    REPORT_TIMEZONE,
    SOURCE_NAMES,
    STORIES,
)
from feedloom.sources.dataset import Dataset
from feedloom.tables import DAILY_STATUS, QUALITY_RESULTS
from feedloom.warehouse import Warehouse

STATUS_COLUMNS = {STORIES: "story_status", ARTICLES: "article_status"}


@dataclass(frozen=True)
class GateInput:
    """The silver tables to check, the scheduler tables that record their loads, and the quality thresholds."""

    story_content: DataFrame
    article_content: DataFrame
    scheduler_runs: DataFrame
    scheduler_jobs: DataFrame
    limits: checks.Limits = checks.DEFAULT_THRESHOLDS

    @classmethod
    def of(cls, dataset: Dataset) -> "GateInput":
        """Create the gate input from a dataset's tables, using the default thresholds."""
        return cls(
            dataset.story_content,
            dataset.article_content,
            dataset.scheduler_runs,
            dataset.scheduler_jobs,
        )

    @property
    def posts(self) -> checks.PostsBySource:
        return posts_by_source(self.story_content, self.article_content)


class Verdict(NamedTuple):
    """A day's `quality_status` ('success' or 'failed'), alert `severity` (None if no alert is due) and `message`."""

    quality_status: str
    severity: str | None
    message: str

    @property
    def alert_due(self) -> bool:
        return self.severity is not None


def get_daily_load_statuses(
    scheduler_runs: DataFrame,
    scheduler_jobs: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return one row per day with the `story_status` and `article_status` of the two load jobs."""
    job_ids = list(LOAD_JOBS.values())
    is_load_job = F.col("dag_id").isin(job_ids)
    expected_jobs = create_literal_df(
        scheduler_jobs.sparkSession, F.explode(F.lit(job_ids)).alias("dag_id")
    )
    runs_and_jobs = scheduler_runs.filter(is_load_job), scheduler_jobs.filter(
        is_load_job
    )
    job_statuses = runs.daily_status(*runs_and_jobs, first_day, last_day, expected_jobs)
    return job_statuses.groupBy("status_date").agg(
        *(
            F.max(
                F.when(F.col("dag_id") == LOAD_JOBS[source_name], F.col("status"))
            ).alias(column)
            for source_name, column in STATUS_COLUMNS.items()
        )
    )


def get_scheduler_statuses(
    scheduler_runs: DataFrame, scheduler_jobs: DataFrame, day: date
) -> dict[str, str]:
    """Return each source's load status for `day`, read only once because the scheduler writes concurrently."""
    status_row = get_daily_load_statuses(
        scheduler_runs, scheduler_jobs, day, day
    ).first()
    return {
        source_name: status_row[column]
        for source_name, column in STATUS_COLUMNS.items()
    }


def _load_succeeded(source_name: str) -> Column:
    return F.col(STATUS_COLUMNS[source_name]) == "success"


def verdicts(statuses: DataFrame, check_results: DataFrame) -> DataFrame:
    """Return each day's failed checks, quality status, severity and message, ignoring checks of unloaded sources."""
    failures = (
        check_results.filter("NOT passed")
        .groupBy(F.col("check_date").alias("status_date"))
        .agg(
            F.collect_list(F.concat_ws(" ", "source_name", "check_name")).alias(
                "failures"
            )
        )
    )
    failed_checks = F.concat_ws(
        ", ",
        *(
            F.when(
                _load_succeeded(source)
                & F.array_contains("failures", f"{source} {check}"),
                f"{source} {check}",
            )
            for source in SOURCE_NAMES
            for check in checks.CHECK_NAMES
        ),
    )
    failure_message = F.concat_ws(
        " ",
        *(
            F.when(
                ~_load_succeeded(source),
                F.format_string(f"The load of {source} has status %s.", column),
            )
            for source, column in STATUS_COLUMNS.items()
        ),
        F.when(
            F.col("failed_checks") != "",
            F.format_string("These checks failed: %s.", "failed_checks"),
        ),
    )
    is_healthy = (
        _load_succeeded(STORIES)
        & _load_succeeded(ARTICLES)
        & (F.col("failed_checks") == "")
    )
    nothing_loaded = ~_load_succeeded(STORIES) & ~_load_succeeded(ARTICLES)
    result_columns = {
        "quality_status": F.when(is_healthy, "success").otherwise("failed"),
        "severity": F.when(nothing_loaded, "CRITICAL").when(~is_healthy, "WARNING"),
        "message": F.when(
            is_healthy, "Success: both sources loaded and passed every check."
        ).otherwise(failure_message),
    }
    daily = statuses.join(failures, "status_date", "left").withColumn(
        "failed_checks", failed_checks
    )
    return daily.drop("failures").withColumns(result_columns)


def _upsert_gate_results(
    warehouse: Warehouse, statuses: DataFrame, check_results: DataFrame, as_of: datetime
) -> None:
    upsert(
        warehouse.table(DAILY_STATUS),
        verdicts(statuses, check_results).withColumn(
            "checked_at", F.lit(to_utc(as_of))
        ),
    )


def _store_daily_results(
    warehouse: Warehouse,
    statuses: Mapping[str, str],
    check_results: DataFrame,
    as_of: datetime,
) -> None:
    """Overwrite the day's check results and upsert the gate result derived from them and the load statuses."""
    today = to_utc(as_of).date()
    table = warehouse.table(QUALITY_RESULTS)
    is_today = F.col("check_date") == today
    replace_where(table, is_today, check_results)
    columns = (
        F.lit(statuses[source_name]).alias(column)
        for source_name, column in STATUS_COLUMNS.items()
    )
    status_df = create_literal_df(
        warehouse.spark, F.lit(today).alias("status_date"), *columns
    )
    _upsert_gate_results(warehouse, status_df, table.read().filter(is_today), as_of)


def _filter_loaded_sources(
    metrics: DataFrame, statuses: Mapping[str, str]
) -> DataFrame:
    return metrics.filter(
        F.col("source_name").isin(
            [name for name in statuses if statuses[name] == "success"]
        )
    )


def run_gate(
    warehouse: Warehouse,
    inputs: GateInput,
    as_of: datetime,
    timezone: str = REPORT_TIMEZONE,
) -> None:
    """Store the check results and gate result for `as_of`'s date, and build the report even if the gate fails."""

    def run_checks() -> None:
        statuses = get_scheduler_statuses(
            inputs.scheduler_runs, inputs.scheduler_jobs, to_utc(as_of).date()
        )
        metrics = _filter_loaded_sources(checks.measure(inputs.posts, as_of), statuses)
        _store_daily_results(
            warehouse,
            statuses,
            checks.build_check_results(metrics, inputs.limits),
            as_of,
        )

    run_concurrently(
        warehouse.spark,
        run_checks,
        lambda: build_report(
            warehouse, inputs.story_content, inputs.article_content, as_of, timezone
        ),
    )


def run_stored_gate(
    warehouse: Warehouse,
    statuses: Mapping[str, str],
    as_of: datetime,
    timezone: str = REPORT_TIMEZONE,
    thresholds: checks.Limits = checks.DEFAULT_THRESHOLDS,
    check_all: bool = False,
) -> Verdict:
    """Run the gate on the warehouse's silver tables with the given load statuses, and return the gate result.

    Unlike `run_gate`, this reads only partitions written since the last gate run or containing the report's posts.
    With `check_all`, sources that didn't load are checked too, but their checks don't affect the gate result.
    """
    silver = ProfiledSilver(warehouse)
    metrics = (
        silver.measure(as_of)
        if check_all
        else _filter_loaded_sources(silver.measure(as_of), statuses)
    )
    _store_daily_results(
        warehouse, statuses, checks.build_check_results(metrics, thresholds), as_of
    )
    build_stored_report(warehouse, silver, as_of, timezone)
    status_df = warehouse.read(DAILY_STATUS).filter(
        F.col("status_date") == to_utc(as_of).date()
    )
    return Verdict(*status_df.select(*Verdict._fields).first())


def read_gate_result(warehouse: Warehouse, day: date) -> DataFrame:
    """Read a day's gate result as one row per source and check; checks that didn't run have null results."""
    stack_args = ", ".join(
        f"'{source}', {column}" for source, column in STATUS_COLUMNS.items()
    )
    check_results = warehouse.read(QUALITY_RESULTS).filter(F.col("check_date") == day)
    return (
        warehouse.read(DAILY_STATUS)
        .filter(F.col("status_date") == day)
        .selectExpr(
            "*",
            f"stack({len(STATUS_COLUMNS)}, {stack_args}) AS (source_name, load_status)",
        )
        .withColumn("check_name", F.explode(F.lit(list(checks.CHECK_NAMES))))
        .join(check_results, ["source_name", "check_name"], "left")
        .select(
            "status_date",
            "source_name",
            "check_name",
            "load_status",
            "passed",
            "observed_value",
            "quality_status",
            "severity",
            "message",
        )
    )


def _compute_historical_results(
    inputs: GateInput, first_day: date, as_of: datetime
) -> DataFrame:
    return checks.build_check_results(
        checks.compute_daily_metrics(inputs.posts, first_day, as_of), inputs.limits
    )


def backfill_results(
    warehouse: Warehouse, inputs: GateInput, first_day: date, as_of: datetime
) -> None:
    """Backfill all check results for each day from `first_day` on, evaluated at `as_of`'s time of day."""
    upsert(
        warehouse.table(QUALITY_RESULTS),
        _compute_historical_results(inputs, first_day, as_of),
    )


def replay_gate(
    warehouse: Warehouse, inputs: GateInput, first_day: date, as_of: datetime
) -> None:
    """Upsert the result that the gate would have produced on each day from `first_day` on."""
    statuses = get_daily_load_statuses(
        inputs.scheduler_runs, inputs.scheduler_jobs, first_day, to_utc(as_of).date()
    )
    _upsert_gate_results(
        warehouse,
        statuses,
        _compute_historical_results(inputs, first_day, as_of),
        as_of,
    )
