"""Forecast each source's hourly post volume from its daily and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import day_start, hour_start, is_weekend, is_in_date_range
from feedloom.operators.frames import create_literal_df
from feedloom.settings import SOURCE_NAMES


def count_hourly_posts(posts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count `actual_posts` per source and hour over a date range, zero-filling hours without posts."""
    last_hour = day_start(last_day) + timedelta(hours=23)
    hours = F.sequence(
        F.lit(day_start(first_day)), F.lit(last_hour), F.expr("INTERVAL 1 HOUR")
    )
    sources = create_literal_df(
        posts.sparkSession, F.explode(F.lit(list(SOURCE_NAMES))).alias("source_name")
    )
    hour_spine = sources.select(
        "source_name", F.explode(hours).alias("hour_start"), F.lit(0).alias("posts")
    )
    posts_in_range = posts.filter(
        is_in_date_range(F.col("posted_at"), first_day, last_day)
    )
    return (
        hour_spine.union(
            posts_in_range.select(
                "source_name", hour_start(F.col("posted_at")), F.lit(1)
            )
        )
        .groupBy("source_name", "hour_start")
        .agg(F.sum("posts").alias("actual_posts"))
    )


def forecast_hourly_posts(
    posts: DataFrame, first_day: date, days: int = 7, history_days: int = 28
) -> DataFrame:
    """Return hourly `expected_posts` and `actual_posts` for `days` days, based on the preceding `history_days`.

    The forecast is the hour's historical share of daily posts times the median daily total for weekdays
    or weekends. The median makes it robust to spikes and outages in the history.
    """
    counts = count_hourly_posts(
        posts,
        first_day - timedelta(days=history_days),
        first_day + timedelta(days=days - 1),
    )
    is_history = F.col("hour_start") < day_start(first_day)
    history_count = F.when(is_history, F.col("actual_posts"))

    # These windows run on aggregated data: one row per source and hour.
    source_window = Window.partitionBy("source_name")
    day_window = Window.partitionBy("source_name", F.to_date("hour_start"))
    hour_window = Window.partitionBy("source_name", F.hour("hour_start"))
    day_type_window = Window.partitionBy("source_name", is_weekend(F.col("hour_start")))
    hour_share = F.try_divide(
        F.sum(history_count).over(hour_window), F.sum(history_count).over(source_window)
    )
    forecast = F.coalesce(
        hour_share * F.median("day_total").over(day_type_window), F.lit(0.0)
    )
    return (
        counts.repartition("source_name")
        .withColumn("day_total", F.sum(history_count).over(day_window))
        .select(*counts.columns, forecast.alias("expected_posts"))
        .filter(~is_history)
    )
