"""Ingestion jobs over a dataset directory. Jobs that write tables use a new scratch warehouse."""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.functions.times import local_date, to_utc
from feedloom.operators.frames import materialize, union_all
from feedloom.plans import cycle, transfer
from feedloom.plans.ingest import (
    batches,
    bronze,
    diagnostics,
    history,
    lineage,
    loads,
    normalize,
    silver,
)
from feedloom.plans.reports.export import read_export
from feedloom.plans.star import facts
from feedloom.session import run_concurrently, new_scratch_path
from feedloom.settings import ARTICLES, DEFAULT_AS_OF, REPORT_TIMEZONE, STORIES
from feedloom.sources.dataset import LANDING_TABLES, Dataset
from feedloom.warehouse import Warehouse


def validate_story_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed story batch has both feeds and at least one item."""
    return batches.story_verdicts(Dataset(spark, data_dir).story_payloads).drop(
        "malformed_count", *batches.LANDING_TIME_COLUMNS
    )


def validate_article_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed article batch is well formed and has all its list pages and enough article details."""
    return batches.article_verdicts(Dataset(spark, data_dir).article_payloads).drop(
        "response_count", *batches.LANDING_TIME_COLUMNS
    )


def bronze_insert_ignore(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Append all landed envelopes repeatedly and return bronze; only the first delivery inserts rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    append_tasks = [
        partial(bronze.append, warehouse, name, dataset.read(table))
        for name, table in LANDING_TABLES.items()
    ]
    for _ in range(deliveries):
        run_concurrently(spark, *append_tasks)
    return warehouse.read_sources(tables.ENVELOPES).drop("revision")


def _deduplicate_and_clean(
    envelopes: DataFrame, clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return clean(envelopes.distinct()).drop("batch_id", "processed_at")


def normalize_story_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed story, comment and job as a typed row with its validation errors."""
    return _deduplicate_and_clean(
        Dataset(spark, data_dir).story_payloads, normalize.story_items
    )


def normalize_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed user profile as a typed row with its validation errors."""
    return _deduplicate_and_clean(
        Dataset(spark, data_dir).story_payloads, normalize.user_profiles
    )


def normalize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed article detail as a typed row with its validation errors."""
    return _deduplicate_and_clean(
        Dataset(spark, data_dir).article_payloads, normalize.articles
    )


def rejected_payload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed records that produce no valid silver row, by day and rejection reason."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.summarize_rejections(
        dataset.story_payloads, dataset.article_payloads
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in landed payloads and when each was first seen."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.summarize_schema_drift(
        dataset.story_payloads, dataset.article_payloads
    )


def _merge_into_copy(
    dataset: Dataset, stored_table: str, target: silver.SilverTableSpec
) -> DataFrame:
    landing_table = LANDING_TABLES[target.source_name]
    warehouse = Warehouse.scratch(dataset.spark)
    _, versions_df = run_concurrently(
        dataset.spark,
        lambda: target.adopt(warehouse, dataset.read(stored_table)),
        lambda: materialize(target.versions(dataset.read(landing_table))),
    )
    silver.merge_versions(warehouse, target, versions_df)
    return warehouse.read(target.spec).drop("payload_key", "revision")


def silver_story_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed versions into a copy of the stored stories, comments and jobs."""
    return _merge_into_copy(Dataset(spark, data_dir), "story_content", silver.ITEMS)


def silver_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed versions into a copy of the stored profiles."""
    return _merge_into_copy(Dataset(spark, data_dir), "user_profiles", silver.PROFILES)


def silver_article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed versions into a copy of the stored articles."""
    return _merge_into_copy(
        Dataset(spark, data_dir), "article_content", silver.ARTICLE_DETAILS
    )


def story_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored items with scores and comment counts updated from newer readings."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver.ITEMS.adopt(warehouse, dataset.story_content)
    silver.refresh_story_metrics(warehouse, dataset.metric_readings)
    return warehouse.read(tables.STORY_CONTENT).select(
        "source_item_id",
        "content_type",
        "title",
        "score",
        "comments_count",
        "batch_id",
        "processed_at",
    )


def story_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and URL changes between landed versions of each story."""
    return history.detect_story_edits(Dataset(spark, data_dir).story_payloads)


def profile_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user profile with its validity interval."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history.rebuild_profile_versions(
        warehouse, dataset.user_profiles, dataset.story_payloads
    )
    return warehouse.read(tables.PROFILE_VERSIONS)


def _load_and_read_facts(dataset: Dataset, source_name: str) -> DataFrame:
    warehouse = Warehouse.scratch(dataset.spark)
    loads.run_load(
        warehouse, loads.LOADS[source_name], dataset.read(LANDING_TABLES[source_name])
    )
    return facts.read_posts(warehouse)


def story_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all complete story batches through bronze, silver and gold, and return the facts."""
    return _load_and_read_facts(Dataset(spark, data_dir), STORIES).select(
        "source_item_id",
        "author",
        "domain",
        "date_key",
        "hour_key",
        "score",
        "comments_count",
        "snapshot_count",
    )


def article_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all complete article batches through bronze, silver and gold, and return the facts with their tags."""
    return _load_and_read_facts(Dataset(spark, data_dir), ARTICLES).drop(
        "source_name", "score"
    )


def load_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop both loads after the bronze write, resume them from warehouse state alone, and return the run audit."""
    dataset = Dataset(spark, data_dir)
    initial_warehouse = Warehouse.scratch(spark)
    landing_tasks = [
        partial(
            loads.land_batches,
            initial_warehouse,
            load,
            dataset.read(LANDING_TABLES[name]),
        )
        for name, load in loads.LOADS.items()
    ]
    run_concurrently(spark, *landing_tasks)
    reopened_warehouse = Warehouse(spark, initial_warehouse.root)
    loads.process_open_batches(reopened_warehouse, *loads.LOADS.values())
    return reopened_warehouse.read_sources(tables.LOAD_RUNS).select(
        "source_name", "batch_id", "status", *loads.COUNT_COLUMNS
    )


def concurrent_source_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads concurrently on one warehouse, coordinated only through its tables, and return the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        *(
            partial(
                loads.run_load,
                warehouse,
                loads.LOADS[name],
                dataset.read(LANDING_TABLES[name]),
            )
            for name in LANDING_TABLES
        ),
    )
    return facts.read_posts(warehouse, "author_key", "domain_key").select(
        *facts.POST_KEY,
        "author",
        "author_key",
        "domain",
        "domain_key",
        "date_key",
        "hour_key",
        "score",
        "comments_count",
        "reactions_count",
        "snapshot_count",
    )


def item_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the layers each landed item reaches and the source envelopes of its silver row and fact."""
    dataset = Dataset(spark, data_dir)
    lineage_tasks = (
        partial(
            lineage.trace_items, loads.LOADS[name], dataset.read(LANDING_TABLES[name])
        )
        for name in LANDING_TABLES
    )
    return union_all(run_concurrently(spark, *lineage_tasks))


def _iter_daily_increments(
    dataset: Dataset, as_of: datetime, days: int
) -> Iterator[tuple[datetime, dict[str, DataFrame]]]:
    """Yield each daily run time after `as_of` with each source's envelopes landed since the previous day."""
    run_times = [as_of + timedelta(days=day + 1) for day in range(days)]
    for run_time, *increments in zip(
        run_times,
        *(
            cycle.split_by_cycle(dataset.read(table), run_times)
            for table in LANDING_TABLES.values()
        ),
    ):
        yield run_time, dict(zip(LANDING_TABLES, increments))


def warehouse_daily_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 3
) -> DataFrame:
    """Seed a warehouse from the stored tables, run each daily cycle after `as_of`, and summarize it per source."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summaries = []
    transfer.adopt_content(warehouse, dataset)
    for run_time, envelopes_by_source in _iter_daily_increments(dataset, as_of, days):
        cycle.run_cycle(warehouse, envelopes_by_source, run_time)
        summaries += [
            cycle.summarize_cycle(warehouse, name, envelopes, run_time)
            for name, envelopes in envelopes_by_source.items()
        ]
    return union_all(summaries)


def daily_run_to_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 3,
    folder: str | None = None,
) -> DataFrame:
    """Run and export each daily cycle after `as_of`, then read back all sheets and join each day's stored status."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    export_paths = {}
    folder = folder or new_scratch_path(spark, "reports")
    transfer.adopt_content(warehouse, dataset)
    for run_time, envelopes_by_source in _iter_daily_increments(dataset, as_of, days):
        _, export_paths[run_time] = cycle.run_cycle_and_export(
            warehouse, envelopes_by_source, folder, run_time
        )
    sheets_df = union_all(
        read_export(spark, path).withColumns(
            {
                "report_date": F.lit(local_date(run_time, REPORT_TIMEZONE)),
                "status_date": F.lit(to_utc(run_time).date()),
            }
        )
        for run_time, path in export_paths.items()
    )
    return sheets_df.join(warehouse.read(tables.DAILY_STATUS), "status_date").select(
        "report_date",
        "sheet",
        "position",
        "label",
        "value",
        "story_status",
        "article_status",
        "failed_checks",
        "quality_status",
        "severity",
    )
