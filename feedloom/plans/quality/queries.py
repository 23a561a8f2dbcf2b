"""Data quality checks over a dataset directory. Jobs that write rows use a new scratch warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedloom import tables
from feedloom.functions.times import to_utc
from feedloom.plans.posts import posts_by_source
from feedloom.plans.quality import checks, domains, gate, health, integrity, runs
from feedloom.plans.star import facts, snapshots
from feedloom.plans.transfer import adopt_readings
from feedloom.settings import DEFAULT_AS_OF, HISTORY_START
from feedloom.sources.dataset import Dataset
from feedloom.warehouse import Warehouse


def _posts(data: Dataset) -> checks.PostsBySource:
    return posts_by_source(data.story_content, data.article_content)


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check that each source's latest post is at most two hours old."""
    return checks.check_freshness(_posts(Dataset(spark, data_dir)), as_of)


def row_count_check(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check that each source's post count today is at least half its recent daily average."""
    return checks.check_row_counts(_posts(Dataset(spark, data_dir)), as_of)


def required_null_check(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check that every post of each source has a non-null title, URL and score."""
    return checks.check_required_nulls(_posts(Dataset(spark, data_dir)), as_of)


def table_health(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Profile the size, latest arrival, recent daily volume and nulls of each growing input table."""
    return health.profile_input_tables(Dataset(spark, data_dir), to_utc(as_of).date())


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each scheduled job's latest run."""
    data = Dataset(spark, data_dir)
    return runs.get_latest_job_status(data.scheduler_runs, data.scheduler_jobs)


def daily_run_status(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the status of each scheduled job's latest run per day."""
    data = Dataset(spark, data_dir)
    return runs.daily_status(
        data.scheduler_runs, data.scheduler_jobs, first_day, to_utc(as_of).date()
    )


def quality_gate_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily quality gate and return its stored results per source and check."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gate.run_gate(warehouse, gate.GateInput.of(data), as_of)
    return gate.read_gate_result(warehouse, to_utc(as_of).date())


def quality_results_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill all checks of both sources for every past day and return the audit table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gate.backfill_results(warehouse, gate.GateInput.of(data), first_day, as_of)
    return warehouse.read(tables.QUALITY_RESULTS).drop(
        "expectation", "details", "checked_at"
    )


def alert_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay the quality gate and return its status and alert level for every past day."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gate.replay_gate(warehouse, gate.GateInput.of(data), first_day, as_of)
    return warehouse.read(tables.DAILY_STATUS).drop("message", "checked_at")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that violate each not-null, unique, allowed-value and foreign key constraint."""
    return integrity.count_input_violations(Dataset(spark, data_dir))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from all posts and readings and count duplicate and orphaned keys; none are expected."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.backfill(warehouse, data.story_content, data.article_content)
    adopt_readings(warehouse, data)
    return integrity.count_star_schema_violations(warehouse)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours between each story's consecutive metric readings."""
    return integrity.snapshot_gaps(
        snapshots.hourly(Dataset(spark, data_dir).metric_readings)
    )


def url_domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored URL with the domain extracted by each of the warehouse's four rules."""
    data = Dataset(spark, data_dir)
    return domains.compare_domain_rules(data.story_content, data.article_content)
