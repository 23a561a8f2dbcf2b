"""Row counts, freshness and null counts of the input tables, including those the quality gate doesn't cover."""

from datetime import date

from pyspark.sql import DataFrame

from feedloom.operators.frames import union_all
from feedloom.operators.profiling import compute_profile
from feedloom.sources.dataset import Dataset

# Table name -> (arrival timestamp column, columns expected to be non-null).
MONITORED_TABLES = {
    "story_payloads": ("ingested_at", ["endpoint", "payload"]),
    "article_payloads": ("ingested_at", ["endpoint", "payload"]),
    "story_content": ("processed_at", ["author_username", "posted_at"]),
    "article_content": ("processed_at", ["author_username", "published_at"]),
    "user_profiles": ("processed_at", ["karma", "account_created_at"]),
    "metric_readings": ("observed_at", ["score", "comments_count"]),
    "scheduler_runs": ("run_after", ["state", "run_after"]),
}


def profile_input_tables(dataset: Dataset, today: date) -> DataFrame:
    """Return one profile row per input table, with null counts as JSON. Input rows are not deduplicated."""
    return union_all(
        compute_profile(
            dataset.read(name), time_column, required_columns, today
        ).selectExpr(
            f"'{name}' AS table_name",
            "* EXCEPT (null_counts)",
            "to_json(null_counts) AS null_counts",
        )
        for name, (time_column, required_columns) in MONITORED_TABLES.items()
    )
