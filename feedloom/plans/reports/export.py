"""Export the stored daily report as four CSV sheets and a short text digest. Files are only written, not delivered."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.numbers import TWO_DECIMAL_TYPE
from feedloom.functions.times import local_date, to_utc
from feedloom.operators.frames import union_all
from feedloom.plans.reports.daily import read_report_table, read_overview
from feedloom.session import run_concurrently
from feedloom.settings import REPORT_TIMEZONE
from feedloom.sources.exports import read_csv, write_csv, write_lines
from feedloom.tables import (
    DAILY_STATUS,
    REPORT_ARTICLES,
    REPORT_DOMAINS,
    REPORT_STORIES,
    REPORT_SUMMARY,
)
from feedloom.warehouse import Warehouse

# Sheet name -> (table spec, label column, value column).
RANKED_SHEETS = {
    "top_stories": (REPORT_STORIES, "title", "score"),
    "trending_domains": (REPORT_DOMAINS, "domain", "share_count"),
    "top_articles": (REPORT_ARTICLES, "title", "reactions"),
}
METRICS = [
    "story_count",
    "avg_score",
    "avg_comments",
    "unique_authors",
    "unique_domains",
]
DIGEST_STORY_COUNT = 10


class ReportNotReady(RuntimeError):
    """Raised when the quality gate has not yet written both its daily status and the report."""


def check_ready(warehouse: Warehouse, status_date: date, report_date: date) -> None:
    """Raise if the gate status is missing or the report is incomplete. A failed gate does not block the export."""
    if (
        warehouse.read(DAILY_STATUS)
        .filter(F.col("status_date") == status_date)
        .isEmpty()
    ):
        raise ReportNotReady(
            f"{DAILY_STATUS.name} has no row for {status_date}; run the quality gate first."
        )
    overview = (
        read_overview(warehouse, report_date)
        .select("story_count", "top_story_count")
        .first()
    )
    if overview is None:
        raise ReportNotReady(
            f"{REPORT_SUMMARY.name} has no row for {report_date}; its report is missing or unfinished."
        )
    if overview.story_count != overview.top_story_count:
        raise ReportNotReady(
            f"The summary of {report_date} was backfilled without its sheets; build the report first."
        )


def _with_metric_position(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "position", F.array_position(F.lit(METRICS), F.col("metric"))
    )


def unpivot_summary(summary: DataFrame) -> DataFrame:
    """Unpivot a summary row to `metric`, `value` and `position`. Values are strings, so counts keep integer formatting."""
    string_metrics = summary.select(*(F.col(name).cast("string") for name in METRICS))
    return _with_metric_position(string_metrics.unpivot([], METRICS, "metric", "value"))


def digest(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Build the ordered lines of a plain-text digest with the date's top ten stories and summary metrics."""
    summary = read_report_table(warehouse, REPORT_SUMMARY, report_date)
    heading = F.when(
        F.col("story_count") > 0, "best stories of the last 24 hours"
    ).otherwise("no stories")
    story_line = F.format_string(
        "%d. %s (by %s; score %d; %d comments) %s",
        "rank",
        F.coalesce(F.regexp_replace("title", r"\s+", " "), F.lit("Untitled")),
        F.coalesce("author", F.lit("unknown")),
        "score",
        "comments_count",
        "url",
    )
    metric_line = F.concat_ws(": ", "metric", F.coalesce("value", F.lit("none")))
    sections = [
        summary.select(
            F.lit(0), F.concat(F.lit(f"Daily report for {report_date}: "), heading)
        ),
        read_report_table(warehouse, REPORT_STORIES, report_date)
        .filter(F.col("rank") <= DIGEST_STORY_COUNT)
        .select("rank", story_line),
        unpivot_summary(summary).select("position", metric_line),
    ]
    lines = union_all(
        df.toDF("position", "line").withColumn("section", F.lit(index))
        for index, df in enumerate(sections)
    )
    # The digest has at most sixteen lines, so use a single partition to write one file.
    return (
        lines.repartition(1).sortWithinPartitions("section", "position").select("line")
    )


def export_report(
    warehouse: Warehouse, output_dir: str, as_of: datetime, zone: str = REPORT_TIMEZONE
) -> str:
    """Export the stored report for `as_of` to `<output_dir>/<report date>` and return that path."""
    report_date = local_date(as_of, zone)
    check_ready(warehouse, to_utc(as_of).date(), report_date)
    export_path = f"{output_dir}/{report_date}"
    sorted_sheets = {
        name: read_report_table(warehouse, spec, report_date).orderBy("rank")
        for name, (spec, _, _) in RANKED_SHEETS.items()
    }
    metrics = unpivot_summary(read_report_table(warehouse, REPORT_SUMMARY, report_date))
    sorted_sheets["summary"] = metrics.orderBy("position").drop("position")
    run_concurrently(
        warehouse.spark,
        *(
            partial(write_csv, df, export_path, name)
            for name, df in sorted_sheets.items()
        ),
        partial(write_lines, digest(warehouse, report_date), export_path, "digest"),
    )
    return export_path


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the exported CSV sheets into one DataFrame of `sheet`, `position`, `label` and `value`."""
    sheets = {
        name: read_csv(spark, export_path, name, spec.schema).select(
            "rank", label_col, value_col
        )
        for name, (spec, label_col, value_col) in RANKED_SHEETS.items()
    }
    summary = _with_metric_position(
        read_csv(
            spark, export_path, "summary", f"metric string, value {TWO_DECIMAL_TYPE}"
        )
    )
    sheets["summary"] = summary.select("position", "metric", "value")
    return union_all(
        df.toDF("position", "label", "value").selectExpr(
            f"'{name}' AS sheet",
            "position",
            "coalesce(label, '') AS label",
            f"CAST(value AS {TWO_DECIMAL_TYPE}) AS value",
        )
        for name, df in sheets.items()
    )
