"""Table statistics for a published schema, queried in plain Spark SQL to verify what catalog users see."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.columns import check_identifier

# Dimension table -> (key column, referencing table).
_DIMENSION_REFERENCES = {
    "dim_source": ("source_key", "fact_story"),
    "dim_date": ("date_key", "fact_story"),
    "dim_time": ("hour_key", "fact_story"),
    "dim_author": ("author_key", "fact_story"),
    "dim_domain": ("domain_key", "fact_story"),
    "dim_tag": ("tag_key", "bridge_story_tag"),
}
# Report table -> main metric column.
_REPORT_METRIC_COLUMNS = {
    "daily_report_top_stories": "score",
    "daily_report_trending_domains": "share_count",
    "daily_report_top_articles": "reactions",
    "daily_report_summary_metrics": "story_count",
}


def compute_table_stats(
    spark: SparkSession, schema: str, report_dates: Sequence[date]
) -> DataFrame:
    """Compute the `row_count` and main metric `total` per `table_name`, and per `report_date` for report tables.

    Dimension counts include only rows referenced by the fact or bridge table. A report date without rows counts 0.
    """
    schema_name = check_identifier(schema)
    statements = [
        f"""SELECT 'fact_story' AS table_name, date(NULL) AS report_date, count(*) AS row_count,
                   coalesce(sum(bigint(score) + reactions_count), 0) AS total
            FROM {schema_name}.fact_story""",
        f"SELECT 'bridge_story_tag', NULL, count(*), NULL FROM {schema_name}.bridge_story_tag",
        *(
            f"""SELECT '{name}', NULL, count(*), NULL FROM {schema_name}.{name}
                WHERE {key} IN (SELECT DISTINCT {key} FROM {schema_name}.{referencing_table})"""
            for name, (key, referencing_table) in _DIMENSION_REFERENCES.items()
        ),
        *(
            f"""SELECT '{name}', DATE '{day}', count(*), coalesce(sum({metric_col}), 0) FROM {schema_name}.{name}
                WHERE report_date = DATE '{day}'"""
            for name, metric_col in _REPORT_METRIC_COLUMNS.items()
            for day in map(date.isoformat, report_dates)
        ),
    ]
    return spark.sql(" UNION ALL ".join(statements))
