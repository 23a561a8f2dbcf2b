"""Write and read the daily report tables, partitioned by report date."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import local_date, to_utc
from feedloom.plans.quality.profiles import ProfiledSilver
from feedloom.plans.reports import sheets
from feedloom.session import run_concurrently
from feedloom.settings import REPORT_TIMEZONE
from feedloom.sources.table import TableSpec
from feedloom.tables import (
    REPORT_ARTICLES,
    REPORT_DOMAINS,
    REPORT_STORIES,
    REPORT_SUMMARY,
)
from feedloom.warehouse import Warehouse


def build_report(
    warehouse: Warehouse,
    story_table: DataFrame,
    article_table: DataFrame,
    as_of: datetime,
    zone: str = REPORT_TIMEZONE,
) -> date:
    """Overwrite only the report partitions for the date of `as_of` in `zone`, and return that date.

    The summary row acts as a completion marker. It is deleted first and written last, so a date whose
    tables come from different runs never appears ready.
    """
    report_date = local_date(as_of, zone)
    partition = [report_date.isoformat()]

    def write_sheet(
        spec: TableSpec, build_sheet: Callable[..., DataFrame], source_table: DataFrame
    ) -> None:
        warehouse.table(spec).replace(partition, build_sheet(source_table, as_of, zone))

    warehouse.table(REPORT_SUMMARY).drop(partition)
    run_concurrently(
        warehouse.spark,
        partial(write_sheet, REPORT_STORIES, sheets.top_stories, story_table),
        partial(write_sheet, REPORT_DOMAINS, sheets.trending_domains, story_table),
        partial(write_sheet, REPORT_ARTICLES, sheets.top_articles, article_table),
    )
    write_sheet(REPORT_SUMMARY, sheets.summary, story_table)
    return report_date


def build_stored_report(
    warehouse: Warehouse,
    silver: ProfiledSilver,
    as_of: datetime,
    zone: str = REPORT_TIMEZONE,
) -> date:
    """Run `build_report` on the warehouse's silver tables, pruned to partitions with posts from the last 24 hours."""
    return build_report(
        warehouse,
        *silver.content_posted(to_utc(as_of) - sheets.REPORT_WINDOW),
        as_of,
        zone
    )


def backfill_summaries(
    warehouse: Warehouse, story_table: DataFrame, first_date: date, last_date: date
) -> None:
    """Overwrite the summaries for a date range in one pass over the stories, leaving other dates' files untouched."""
    dates = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    summaries = sheets.compute_historical_summaries(story_table, first_date, last_date)
    warehouse.table(REPORT_SUMMARY).replace(map(date.isoformat, dates), summaries)


def read_report_table(
    warehouse: Warehouse, spec: TableSpec, report_date: date
) -> DataFrame:
    """Read one date partition of a report table."""
    return warehouse.table(spec).read([report_date.isoformat()])


def read_overview(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Read a date's summary with the row counts of the other three report tables."""
    specs_by_count_column = {
        "top_story_count": REPORT_STORIES,
        "top_domain_count": REPORT_DOMAINS,
        "top_article_count": REPORT_ARTICLES,
    }
    counts = {
        name: read_report_table(warehouse, spec, report_date).agg(F.count("*")).scalar()
        for name, spec in specs_by_count_column.items()
    }
    return read_report_table(warehouse, REPORT_SUMMARY, report_date).withColumns(counts)
