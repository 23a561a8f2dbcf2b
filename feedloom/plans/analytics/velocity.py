"""Story score growth rates, measured on hourly snapshots. Stored snapshots can also be passed as `readings`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import two_decimal_ratio
from feedloom.functions.times import hour_start, hours_between, is_within_hours_after
from feedloom.operators.frames import materialize
from feedloom.settings import STORIES


def _get_early_snapshots(
    stories: DataFrame, readings: DataFrame, hours: int
) -> DataFrame:
    """Return each story's latest score per hour for its first `hours`, dropping later readings before aggregating."""
    story_columns = ["source_item_id", "title", "author", "posted_at"]
    scores = readings.filter(F.col("source_name") == STORIES).select(
        "source_item_id",
        hour_start(F.col("observed_at")).alias("snapshot_at"),
        "observed_at",
        "reading_key",
        "score",
    )
    return (
        stories.select(*story_columns)
        .join(scores, "source_item_id")
        .filter(is_within_hours_after(F.col("snapshot_at"), F.col("posted_at"), hours))
        .groupBy("source_item_id", "snapshot_at")
        .agg(
            *(F.first(name).alias(name) for name in story_columns[1:]),
            F.max_by("score", F.struct("observed_at", "reading_key")).alias("score"),
        )
    )


def find_fastest_growing_stories(
    stories: DataFrame, readings: DataFrame, hours: int = 2, count: int = 10
) -> DataFrame:
    """Return the stories whose score grew fastest between the first and last snapshots of their first `hours`."""
    first_at = F.min("snapshot_at")
    latest_at = F.max("snapshot_at")
    first_score = F.min_by("score", "snapshot_at")
    latest_score = F.max_by("score", "snapshot_at")
    growth = latest_score.cast("bigint") - first_score
    return (
        _get_early_snapshots(stories, readings, hours)
        .groupBy("source_item_id", "title", "author")
        .agg(
            F.count("*").alias("snapshot_count"),
            first_score.alias("first_score"),
            latest_score.alias("latest_score"),
            growth.alias("score_growth"),
            two_decimal_ratio(growth, hours_between(first_at, latest_at)).alias(
                "score_growth_per_hour"
            ),
            first_at.alias("first_snapshot_at"),
            latest_at.alias("latest_snapshot_at"),
        )
        .filter("snapshot_count >= 2")
        .orderBy(
            F.desc("score_growth_per_hour"), F.desc("score_growth"), "source_item_id"
        )
        .limit(count)
    )


def compute_growth_curves(
    stories: DataFrame, readings: DataFrame, hours: int = 6
) -> DataFrame:
    """Return each story's hourly score for its first `hours`, with the share of same-age stories that scored lower."""
    # Each window partition has at most `hours` rows.
    story_window = Window.partitionBy("source_item_id").orderBy("snapshot_at")
    score_delta = F.col("score").cast("bigint") - F.lag("score").over(story_window)
    points = _get_early_snapshots(stories, readings, hours).select(
        "source_item_id",
        F.floor(hours_between(F.col("posted_at"), F.col("snapshot_at")))
        .cast("int")
        .alias("age_hour"),
        "snapshot_at",
        "score",
        (
            score_delta
            / hours_between(
                F.lag("snapshot_at").over(story_window), F.col("snapshot_at")
            )
        ).alias("growth_per_hour"),
    )
    points = materialize(points)
    # Window over the small score histogram; ranking the raw points would send all same-age stories to one task.
    age_window = Window.partitionBy("age_hour")
    count_below = F.sum("count").over(age_window.orderBy("score")) - F.col("count")
    percentile_ranks = (
        points.groupBy("age_hour", "score")
        .count()
        .select(
            "age_hour",
            "score",
            (count_below / F.sum("count").over(age_window)).alias("share_below"),
        )
    )
    return points.join(percentile_ranks, ["age_hour", "score"]).select(
        *points.columns, "share_below"
    )
