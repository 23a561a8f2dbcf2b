"""Weekly keyword analysis of post titles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import distinct_keywords, is_keyword, words
from feedloom.functions.times import week_start
from feedloom.operators.keyed import top_n_per_key
from feedloom.plans.posts import count_by_source, filter_recent


def mentions(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per `keyword` occurrence in its title."""
    return posts.withColumn("keyword", F.explode(words(F.col("title")))).filter(
        is_keyword(F.col("keyword"))
    )


def _with_week_start(posts: DataFrame) -> DataFrame:
    return posts.filter("posted_at IS NOT NULL").withColumn(
        "week_start", week_start(F.col("posted_at"))
    )


def compute_weekly_overlap(
    posts: DataFrame, as_of: datetime, days: int = 30, count: int = 100
) -> DataFrame:
    """Return the keywords used by both sources in the same week, sorted by week and mention count descending.

    Both sources are counted in a single aggregation, which avoids a join.
    """
    return (
        mentions(_with_week_start(filter_recent(posts, as_of, timedelta(days=days))))
        .groupBy("week_start", "keyword")
        .agg(*count_by_source("mentions"), F.count("*").alias("combined_mentions"))
        .filter("story_mentions > 0 AND article_mentions > 0")
        .orderBy(F.desc("week_start"), F.desc("combined_mentions"), "keyword")
        .limit(count)
    )


def find_trending_keywords(posts: DataFrame, count: int = 20) -> DataFrame:
    """Return each week's keywords with the largest week-over-week increase in post count."""
    weekly_counts = (
        _with_week_start(posts)
        .select(
            "week_start", F.explode(distinct_keywords(F.col("title"))).alias("keyword")
        )
        .groupBy("week_start", "keyword")
        .agg(F.count("*").alias("post_count"))
    )
    # There is one row per keyword and week, so frequent keywords don't skew the window.
    previous_week_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        weekly_counts.withColumn(
            "previous_post_count",
            F.coalesce(F.sum("post_count").over(previous_week_window), F.lit(0)),
        )
        .withColumn("gain", F.col("post_count") - F.col("previous_post_count"))
        .filter("gain > 0")
    )
    ranked = top_n_per_key(
        gains, ["week_start"], [F.desc("gain"), F.desc("post_count"), "keyword"], count
    )
    return ranked.select(
        "week_start", "keyword", "rank", "post_count", "previous_post_count", "gain"
    )
