"""The status of scheduled jobs, read from the scheduler's run log."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import explode_date_range, is_in_date_range

# Non-terminal scheduler run states.
UNFINISHED_STATES = ["running", "queued", "scheduled"]


def _latest_run() -> Column:
    return F.max(F.struct("run_after", "logical_date", "run_key", "state")).alias(
        "latest"
    )


def _job_status() -> Column:
    state = F.lower("latest.state")
    return (
        F.when(~F.col("is_registered"), "not_configured")
        .when(state.isNull(), "missing")
        .when(state == "success", "success")
        .when(state.isin(UNFINISHED_STATES), "running")
        .otherwise("failed")
        .alias("status")
    )


def _get_known_jobs(jobs: DataFrame, additional_jobs: DataFrame) -> DataFrame:
    all_jobs = jobs.selectExpr("dag_id", "true AS is_registered").union(
        additional_jobs.selectExpr("dag_id", "false")
    )
    return all_jobs.groupBy("dag_id").agg(
        F.bool_or("is_registered").alias("is_registered")
    )


def get_latest_job_status(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the latest run and derived status of every job that is registered or has run."""
    latest_runs = runs.groupBy("dag_id").agg(_latest_run())
    return (
        latest_runs.join(
            jobs.selectExpr("dag_id", "true AS is_registered"), "dag_id", "full"
        )
        .fillna({"is_registered": False})
        .select("dag_id", _job_status(), "latest.run_key", "latest.run_after")
    )


def daily_status(
    runs: DataFrame,
    jobs: DataFrame,
    first_day: date,
    last_day: date,
    expected_jobs: DataFrame | None = None,
) -> DataFrame:
    """Return each job's status per day, from its latest run whose `run_after` or `logical_date` falls on that day.

    Covers the registered jobs plus those in `expected_jobs.dag_id`, which defaults to all jobs that have ever run.
    """
    run_days = F.array_distinct(
        F.array(F.to_date("run_after"), F.to_date("logical_date"))
    )
    latest_runs = (
        runs.filter(
            is_in_date_range(F.col("run_after"), first_day, last_day)
            | is_in_date_range(F.col("logical_date"), first_day, last_day)
        )
        .withColumn("status_date", F.explode(run_days))
        .groupBy("dag_id", "status_date")
        .agg(F.count("*").alias("run_count"), _latest_run())
    )
    return (
        _get_known_jobs(jobs, runs if expected_jobs is None else expected_jobs)
        .withColumn("status_date", explode_date_range(first_day, last_day))
        .join(latest_runs, ["dag_id", "status_date"], "left")
        .fillna({"run_count": 0})
        .select("dag_id", "status_date", "run_count", "latest.run_key", _job_status())
    )
