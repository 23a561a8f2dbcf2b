"""Daily report queries over a dataset directory. Jobs that write rows use a new scratch warehouse."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.times import to_utc
from feedloom.operators.frames import materialize
from feedloom.plans.quality import gate
from feedloom.plans.reports import daily, export, published, sheets
from feedloom.plans.star import facts
from feedloom.session import run_concurrently, new_scratch_path
from feedloom.settings import DEFAULT_AS_OF, HISTORY_START, REPORT_TIMEZONE
from feedloom.sources.dataset import Dataset
from feedloom.tables import REPORT_SUMMARY
from feedloom.warehouse import Warehouse

# A report covers the day before its date.
FIRST_REPORT_DATE = HISTORY_START + timedelta(days=1)


def report_top_stories(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all stories from the last 24 hours, ranked by score."""
    return sheets.top_stories(Dataset(spark, data_dir).story_content, as_of)


def report_trending_domains(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 20 domains most linked to by stories from the last 24 hours."""
    return sheets.trending_domains(Dataset(spark, data_dir).story_content, as_of)


def report_top_articles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 20 articles from the last 24 hours by reaction count."""
    return sheets.top_articles(Dataset(spark, data_dir).article_content, as_of)


def daily_report_build(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    zone: str = REPORT_TIMEZONE,
) -> DataFrame:
    """Write the four daily report tables and return the report's summary and row counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report_date = daily.build_report(
        warehouse, data.story_content, data.article_content, as_of, zone
    )
    return daily.read_overview(warehouse, report_date)


def daily_report_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Run the quality gate to build the daily report, export it, and return the exported rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gate.run_gate(warehouse, gate.GateInput.of(data), as_of)
    return export.read_export(
        spark,
        export.export_report(
            warehouse, folder or new_scratch_path(spark, "report"), as_of
        ),
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DATE,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill a date range, rerun only its last date, and return the stored summaries."""
    data = Dataset(spark, data_dir)
    last_day = to_utc(as_of).date()
    warehouse = Warehouse.scratch(spark)
    daily.backfill_summaries(warehouse, data.story_content, first_day, last_day)
    daily.backfill_summaries(warehouse, data.story_content, last_day, last_day)
    return warehouse.read(REPORT_SUMMARY)


def gold_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    schema: str = "gold",
) -> DataFrame:
    """Publish a schema with the previous day's report, build the `as_of` report twice, and query table stats via SQL."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    content = data.story_content, data.article_content
    _, first_date = run_concurrently(
        spark,
        lambda: facts.backfill(warehouse, *content),
        lambda: daily.build_report(warehouse, *content, as_of - timedelta(days=1)),
    )
    warehouse.publish(schema)
    for _ in range(2):
        last_date = daily.build_report(warehouse, *content, as_of)
    # Materialize now, because the catalog names may later point to another warehouse.
    return materialize(
        published.compute_table_stats(spark, schema, [first_date, last_date])
    )
