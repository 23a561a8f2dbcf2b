"""The four sheets of the daily report. Unlike the analytics queries, they include invalid rows.

The report tolerates schema differences: each column is resolved from the aliases that exports and
older versions of the silver tables use for it.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedloom.functions.numbers import two_decimal_ratio
from feedloom.functions.text import array_literal, empty_to_null
from feedloom.functions.times import explode_date_range, local_date, is_in_date_range
from feedloom.functions.urls import build_item_url, report_domain
from feedloom.operators.columns import ColumnSpec, resolve_columns
from feedloom.operators.frames import create_literal_df
from feedloom.operators.keyed import SortOrder
from feedloom.operators.ordering import with_row_number
from feedloom.plans.analytics.rankings import (
    post_ranking_order,
    aggregate_domain_shares,
    domain_ranking_order,
)
from feedloom.plans.posts import filter_recent
from feedloom.settings import REPORT_TIMEZONE
from feedloom.tables import REPORT_ARTICLES, REPORT_DOMAINS, REPORT_STORIES

REPORT_WINDOW = timedelta(hours=24)
TOP_N = 20

# Accepted source names for each column, in order of precedence.
STORY_COLUMNS = (
    ColumnSpec("source_item_id", ("source_item_id", "item_id", "id"), "string"),
    ColumnSpec("title", ("title",), "string"),
    ColumnSpec("author", ("author_username", "author", "by"), "string"),
    ColumnSpec("score", ("score",), "int", default=0),
    ColumnSpec(
        "comments_count",
        ("comments_count", "comment_count", "descendants"),
        "int",
        default=0,
    ),
    ColumnSpec("url", ("url",), "string"),
    ColumnSpec("posted_at", ("posted_at", "created_at", "time"), "timestamp"),
    ColumnSpec(
        "content_type",
        ("content_type", "type"),
        "string",
        optional=True,
        default="story",
    ),
)
ARTICLE_COLUMNS = (
    ColumnSpec(
        "article_id",
        ("source_item_id", "article_id", "id", "source_article_id"),
        "string",
    ),
    ColumnSpec("title", ("title",), "string"),
    ColumnSpec("tags", ("tags", "tag_list"), None, optional=True),
    ColumnSpec(
        "reactions",
        (
            "reactions_count",
            "reactions",
            "public_reactions_count",
            "positive_reactions_count",
        ),
        "int",
        optional=True,
        default=0,
    ),
    ColumnSpec(
        "comments", ("comments_count", "comments"), "int", optional=True, default=0
    ),
    ColumnSpec("url", ("url", "canonical_url"), "string", optional=True),
    ColumnSpec(
        "published_at",
        ("published_at", "published_timestamp", "created_at"),
        "timestamp",
    ),
)


def _select_stories(story_table: DataFrame) -> DataFrame:
    return resolve_columns(story_table, STORY_COLUMNS).filter("content_type = 'story'")


def _with_report_date(df: DataFrame, as_of: datetime, zone: str) -> DataFrame:
    return df.withColumn("report_date", F.lit(local_date(as_of, zone)))


def _rank_top_n(df: DataFrame, order: SortOrder) -> DataFrame:
    # Apply the limit first, so the unpartitioned window processes only the top N rows.
    top_df = df.orderBy(*order).limit(TOP_N)
    return top_df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def top_stories(
    story_table: DataFrame, as_of: datetime, zone: str = REPORT_TIMEZONE
) -> DataFrame:
    """Rank all stories from the last 24 hours. There is no limit, so the ranking is distributed across tasks."""
    url = F.coalesce(
        empty_to_null(F.col("url")), build_item_url(F.col("source_item_id"))
    )
    stories = _with_report_date(
        filter_recent(_select_stories(story_table), as_of, REPORT_WINDOW), as_of, zone
    ).withColumn("url", url)
    return with_row_number(
        stories, "rank", ["report_date"], post_ranking_order()
    ).select(*REPORT_STORIES.schema.names)


def trending_domains(
    story_table: DataFrame, as_of: datetime, zone: str = REPORT_TIMEZONE
) -> DataFrame:
    """Rank the most shared domains of the last 24 hours."""
    top_df = _rank_top_n(
        aggregate_domain_shares(
            filter_recent(_select_stories(story_table), as_of, REPORT_WINDOW)
        ),
        domain_ranking_order(),
    )
    return _with_report_date(top_df, as_of, zone).select(*REPORT_DOMAINS.schema.names)


def top_articles(
    article_table: DataFrame, as_of: datetime, zone: str = REPORT_TIMEZONE
) -> DataFrame:
    """Rank the top articles from the last 24 hours by reaction count, with tags serialized as a string."""
    articles = filter_recent(
        resolve_columns(article_table, ARTICLE_COLUMNS),
        as_of,
        REPORT_WINDOW,
        "published_at",
    )
    is_array = isinstance(articles.schema["tags"].dataType, ArrayType)
    tags = (
        array_literal(F.col("tags").cast("array<string>"))
        if is_array
        else F.col("tags").cast("string")
    )
    top_df = _rank_top_n(
        articles, [F.desc("reactions"), F.desc("comments"), "article_id"]
    ).withColumn("tags", tags)
    return _with_report_date(top_df, as_of, zone).select(*REPORT_ARTICLES.schema.names)


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("story_count"),
        two_decimal_ratio(F.sum("score"), F.count("*")).alias("avg_score"),
        two_decimal_ratio(F.sum("comments_count"), F.count("*")).alias("avg_comments"),
        F.count_distinct("author").alias("unique_authors"),
        F.count_distinct(empty_to_null(report_domain(F.col("url")))).alias(
            "unique_domains"
        ),
    ]


def summary(
    story_table: DataFrame, as_of: datetime, zone: str = REPORT_TIMEZONE
) -> DataFrame:
    """Return one row of summary metrics for the last 24 hours of stories, even if there are no stories."""
    return _with_report_date(
        filter_recent(_select_stories(story_table), as_of, REPORT_WINDOW).agg(
            *_summary_aggregates()
        ),
        as_of,
        zone,
    )


def compute_historical_summaries(
    story_table: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute each date's summary from the previous day's stories, matching the scheduled run at midnight UTC."""
    stories = _select_stories(story_table).filter(
        is_in_date_range(
            F.col("posted_at"), first_date - REPORT_WINDOW, last_date - REPORT_WINDOW
        )
    )
    daily_metrics = stories.groupBy(
        F.date_add("posted_at", 1).alias("report_date")
    ).agg(*_summary_aggregates())
    dates = create_literal_df(
        story_table.sparkSession,
        explode_date_range(first_date, last_date).alias("report_date"),
    )
    return dates.join(daily_metrics, "report_date", "left").fillna(
        0, ["story_count", "unique_authors", "unique_domains"]
    )
