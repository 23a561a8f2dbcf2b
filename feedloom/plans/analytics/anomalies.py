"""Anomaly detection for daily post counts more than two sample standard deviations above the mean."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import TWO_DECIMAL_TYPE, two_decimal_ratio
from feedloom.functions.times import day_start, is_in_date_range, to_utc
from feedloom.plans.posts import with_domain

Z_SCORE_THRESHOLD = 2


def detect_volume_anomalies(
    posts: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return the days with anomalous post volume, highest z-score first. Days without posts are ignored.

    The mean and standard deviation are rounded to two decimals first, so the check is reproducible from an output row.
    """
    daily_counts = (
        posts.filter(
            F.col("posted_at") >= day_start(to_utc(as_of).date() - timedelta(days=days))
        )
        .groupBy(F.to_date("posted_at").alias("post_date"))
        .agg(F.count("*").alias("story_count"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    global_window = Window.partitionBy()
    count = F.col("story_count")
    mean = F.col("mean_story_count_30d")
    stddev = F.col("stddev_story_count_30d")
    previous_count = F.lag(count).over(global_window.orderBy("post_date"))
    statistics = {
        "previous_day_story_count": previous_count,
        "day_over_day_change": count - F.coalesce(previous_count, F.lit(0)),
        "mean_story_count_30d": two_decimal_ratio(
            F.sum(count).over(global_window), F.count("*").over(global_window)
        ),
        "stddev_story_count_30d": F.stddev_samp(count)
        .over(global_window)
        .cast(TWO_DECIMAL_TYPE),
    }
    return (
        daily_counts.withColumns(statistics)
        .filter(count > mean + Z_SCORE_THRESHOLD * stddev)
        .withColumn("z_score", two_decimal_ratio(count - mean, stddev))
        .orderBy(F.desc_nulls_first("z_score"), F.desc("post_date"))
    )


def detect_domain_anomalies(
    stories: DataFrame, as_of: datetime, days: int = 30, min_stories: int = 3
) -> DataFrame:
    """Return each domain's anomalous days over the `as_of` date and the preceding `days` days.

    Days without stories count as 0. They don't affect the sum or the sum of squares, so no rows are generated for them.
    """
    last_day = to_utc(as_of).date()
    first_day = last_day - timedelta(days=days)
    num_days = days + 1
    daily_counts = (
        with_domain(
            stories.filter(is_in_date_range(F.col("posted_at"), first_day, last_day))
        )
        .groupBy("domain", F.to_date("posted_at").alias("post_date"))
        .agg(F.count("*").alias("story_count"))
    )
    domain_window = Window.partitionBy("domain")
    previous_day_window = domain_window.orderBy(F.unix_date("post_date")).rangeBetween(
        -1, -1
    )
    count = F.col("story_count").cast("decimal(18,0)")
    daily_stats = daily_counts.withColumns(
        {
            "total": F.sum(count).over(domain_window),
            "squares": F.sum(count * count).over(domain_window),
            "day_before": F.coalesce(
                F.sum("story_count").over(previous_day_window), F.lit(0)
            ),
        }
    )
    # The z-score check is rearranged into integer arithmetic, so a count exactly at the threshold is never flagged.
    scaled_deviation = num_days * count - F.col("total")
    scaled_variance = num_days * F.col("squares") - F.col("total") * F.col("total")
    is_anomaly = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation * (num_days - 1)
        > Z_SCORE_THRESHOLD**2 * num_days * scaled_variance
    )
    stddev = F.sqrt(scaled_variance.cast("double") / (num_days * (num_days - 1)))
    return daily_stats.filter((count >= min_stories) & is_anomaly).select(
        "domain",
        "post_date",
        "story_count",
        F.when(F.col("post_date") > first_day, F.col("day_before")).alias(
            "previous_day_count"
        ),
        (F.col("total").cast("double") / num_days).alias("mean_count"),
        stddev.alias("stddev_count"),
        (scaled_deviation.cast("double") / num_days / stddev).alias("z_score"),
    )
