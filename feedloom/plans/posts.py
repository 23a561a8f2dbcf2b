"""Normalize stories and articles to a common post schema for cross-source analyses and checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import to_utc
from feedloom.functions.urls import report_domain
from feedloom.settings import ARTICLES, STORIES

_COMMON_COLUMNS = [
    "source_item_id",
    "author_username AS author",
    "title",
    "url",
    "comments_count",
    "is_valid",
]


def story_posts(story_content: DataFrame) -> DataFrame:
    """Return stories as posts, including invalid ones. Comments and jobs are excluded."""
    stories = story_content.filter("content_type = 'story'")
    return stories.selectExpr(
        f"'{STORIES}' AS source_name", *_COMMON_COLUMNS, "posted_at", "score"
    )


def article_posts(article_content: DataFrame) -> DataFrame:
    """Return articles as posts, including invalid ones, with the reaction count as the score."""
    return article_content.selectExpr(
        f"'{ARTICLES}' AS source_name",
        *_COMMON_COLUMNS,
        "published_at AS posted_at",
        "reactions_count AS score",
    )


def posts_by_source(
    story_content: DataFrame, article_content: DataFrame
) -> dict[str, DataFrame]:
    """Map each source name to its posts, including invalid ones."""
    return {
        STORIES: story_posts(story_content),
        ARTICLES: article_posts(article_content),
    }


def all_posts(story_content: DataFrame, article_content: DataFrame) -> DataFrame:
    """Union the posts of both sources, including invalid ones."""
    return story_posts(story_content).unionByName(article_posts(article_content))


def valid_stories(story_content: DataFrame) -> DataFrame:
    """Return the stories that passed validation."""
    return story_posts(story_content).filter("is_valid")


def valid_posts(story_content: DataFrame, article_content: DataFrame) -> DataFrame:
    """Return the posts of both sources that passed validation."""
    return all_posts(story_content, article_content).filter("is_valid")


def filter_recent(
    df: DataFrame, as_of: datetime, lookback: timedelta, time_column: str = "posted_at"
) -> DataFrame:
    """Keep rows dated at most `lookback` before `as_of`. Later rows are kept too, to allow for source clock skew."""
    return df.filter(F.col(time_column) >= to_utc(as_of) - lookback)


def with_domain(posts: DataFrame) -> DataFrame:
    """Add the reporting `domain` of each post's URL, dropping posts that have none."""
    return posts.withColumn("domain", report_domain(F.col("url"))).filter(
        "domain != ''"
    )


def count_by_source(suffix: str) -> list[Column]:
    """Return the per-source row count aggregates `story_<suffix>` and `article_<suffix>`."""
    source_name = F.col("source_name")
    return [
        F.count_if(source_name == STORIES).alias(f"story_{suffix}"),
        F.count_if(source_name == ARTICLES).alias(f"article_{suffix}"),
    ]
