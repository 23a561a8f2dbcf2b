"""Story, domain and author rankings. Every sort ends with the row key, so ties break deterministically."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import engagement, two_decimal_ratio
from feedloom.functions.text import truncate_text
from feedloom.functions.times import MICROS_PER_HOUR, micros_between, to_utc
from feedloom.operators.keyed import top_n_per_key
from feedloom.plans.posts import count_by_source, filter_recent, with_domain
from feedloom.settings import ARTICLES, REPORT_TIMEZONE, STORIES


def post_ranking_order() -> list[Column]:
    """Return the sort order shared by all post rankings."""
    return [
        F.desc_nulls_last("score"),
        F.desc_nulls_last("comments_count"),
        F.asc("source_item_id"),
    ]


def domain_ranking_order() -> list[Column]:
    """Return the sort order for ranking the output of `aggregate_domain_shares`."""
    return [F.desc("share_count"), F.desc_nulls_last("total_score"), F.asc("domain")]


def aggregate_domain_shares(stories: DataFrame) -> DataFrame:
    """Return the share count and total story score for each domain."""
    by_domain = with_domain(stories).groupBy("domain")
    return by_domain.agg(
        F.count("*").alias("share_count"), F.sum("score").alias("total_score")
    )


def top_stories(
    stories: DataFrame, as_of: datetime, hours: int = 24, count: int = 20
) -> DataFrame:
    """Return the highest-scoring stories of the last `hours` hours, with their age in hours."""
    age_hours = two_decimal_ratio(
        micros_between(F.col("posted_at"), F.lit(to_utc(as_of))), F.lit(MICROS_PER_HOUR)
    )
    return (
        filter_recent(stories, as_of, timedelta(hours=hours))
        .orderBy(*post_ranking_order())
        .limit(count)
        .select(
            "source_item_id",
            "title",
            "author",
            "score",
            "comments_count",
            age_hours.alias("hours_since_posted"),
        )
    )


def trending_domains(
    stories: DataFrame, as_of: datetime, days: int = 7, count: int = 20
) -> DataFrame:
    """Return the most frequently shared domains of the last `days` days."""
    return (
        aggregate_domain_shares(filter_recent(stories, as_of, timedelta(days=days)))
        .withColumn(
            "avg_score", two_decimal_ratio(F.col("total_score"), F.col("share_count"))
        )
        .orderBy(*domain_ranking_order())
        .limit(count)
    )


def author_leaderboard(posts: DataFrame, count: int = 20) -> DataFrame:
    """Return the top authors by all-time engagement. The same name in both sources counts as one author."""
    author_totals = (
        posts.filter("author IS NOT NULL")
        .groupBy("author")
        .agg(
            F.count("*").alias("total_posts"),
            F.sum("score").alias("total_score_or_reactions"),
            F.sum("comments_count").alias("total_comments"),
            engagement(F.sum("score"), F.sum("comments_count")).alias(
                "engagement_score"
            ),
            *count_by_source("posts"),
        )
    )
    platforms = F.concat_ws(
        ", ",
        F.when(F.col("article_posts") > 0, ARTICLES),
        F.when(F.col("story_posts") > 0, STORIES),
    )
    return (
        author_totals.withColumn("platforms", platforms)
        .orderBy(F.desc("engagement_score"), F.desc("total_posts"), "author")
        .limit(count)
    )


def daily_top_posts(
    posts: DataFrame,
    zone: str = REPORT_TIMEZONE,
    count: int = 10,
    label_width: int = 45,
) -> DataFrame:
    """Return the top posts per source and local date in `zone`, with titles truncated for chart labels."""
    dated_posts = posts.filter("posted_at IS NOT NULL").select(
        "source_name",
        F.to_date(F.from_utc_timestamp("posted_at", zone)).alias("local_date"),
        "source_item_id",
        "title",
        "score",
        "comments_count",
    )
    return top_n_per_key(
        dated_posts, ["source_name", "local_date"], post_ranking_order(), count
    ).select(
        "source_name",
        "local_date",
        "rank",
        "source_item_id",
        truncate_text(F.col("title"), label_width).alias("label"),
        "score",
        "comments_count",
    )
