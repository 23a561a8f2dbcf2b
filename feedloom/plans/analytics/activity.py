"""Posting activity heatmaps and author retention."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import engagement, two_decimal_ratio
from feedloom.functions.times import WEEKDAY_NAMES, week_start
from feedloom.plans.posts import count_by_source, filter_recent


def _weekday_name() -> Column:
    return F.lit(WEEKDAY_NAMES)[F.col("day_of_week_number")].alias("day_of_week_name")


def _aggregate_by_weekday_hour(
    posts: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    return (
        filter_recent(posts, as_of, timedelta(days=days))
        .groupBy(
            (F.dayofweek("posted_at") - 1).alias("day_of_week_number"),
            F.hour("posted_at").alias("hour_utc"),
        )
        .agg(
            F.count("*").alias("post_count"),
            F.sum(engagement(F.col("score"), F.col("comments_count"))).alias(
                "total_engagement"
            ),
            *count_by_source("posts"),
        )
    )


def build_heatmap(posts: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Aggregate recent post counts and engagement by weekday (0 is Sunday) and UTC hour, omitting empty hours."""
    avg_engagement = two_decimal_ratio(F.col("total_engagement"), F.col("post_count"))
    return (
        _aggregate_by_weekday_hour(posts, as_of, days)
        .select(
            "day_of_week_number",
            _weekday_name(),
            "hour_utc",
            "post_count",
            "total_engagement",
            avg_engagement.alias("avg_engagement"),
            "story_posts",
            "article_posts",
        )
        .orderBy("day_of_week_number", "hour_utc")
    )


def build_dense_heatmap(posts: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Pivot the heatmap's post counts into a zero-filled grid for charting: seven rows, columns `h00` to `h23`."""
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_utc", "post_count"))
    )
    counts = (
        _aggregate_by_weekday_hour(posts, as_of, days)
        .groupBy("day_of_week_number")
        .agg(counts_by_hour.alias("by_hour"))
    )
    weekdays = posts.sparkSession.range(7).selectExpr(
        "CAST(id AS int) AS day_of_week_number"
    )
    hour_columns = [
        F.expr(f"coalesce(try_element_at(by_hour, {hour}), 0) AS h{hour:02d}")
        for hour in range(24)
    ]
    return (
        weekdays.join(counts, "day_of_week_number", "left")
        .select("day_of_week_number", _weekday_name(), *hour_columns)
        .orderBy("day_of_week_number")
    )


def cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly author retention per source, with cohorts defined by the week of each author's first post."""
    # Deduplicating to one row per author and week keeps the window partitions small, even for prolific authors.
    active_weeks = (
        posts.filter("author IS NOT NULL AND posted_at IS NOT NULL")
        .select("source_name", "author", week_start(F.col("posted_at")).alias("week"))
        .distinct()
        .withColumn(
            "cohort_week",
            F.min("week").over(Window.partitionBy("source_name", "author")),
        )
    )
    cohort_key = ["source_name", "cohort_week"]
    return (
        active_weeks.groupBy(
            *cohort_key,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.min_by("active_authors", "week_offset").over(
                Window.partitionBy(*cohort_key)
            ),
        )
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )
