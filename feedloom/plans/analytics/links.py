"""Cross-source analysis of articles that were shared as stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import hours_between
from feedloom.functions.urls import link_key
from feedloom.operators.keyed import join_aggregate


def _with_link_key(posts: DataFrame) -> DataFrame:
    return posts.withColumn("link_key", link_key(F.col("url"))).filter("link_key != ''")


def summarize_shared_articles(stories: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the story count, total score and hours to the first story for each article that stories link to.

    Stories are aggregated by link before the join, so popular links don't cause join fan-out.
    """
    nulls_last_sort_key = F.struct(
        F.col("posted_at").isNull(), "posted_at", "source_item_id"
    )
    link_stats = (
        _with_link_key(stories)
        .groupBy("link_key")
        .agg(
            F.count("*").alias("story_count"),
            F.sum("score").alias("total_score"),
            F.min(nulls_last_sort_key).alias("first_story"),
        )
    )
    return join_aggregate(_with_link_key(articles), link_stats, ["link_key"]).select(
        F.col("source_item_id").alias("article_id"),
        "link_key",
        "story_count",
        "total_score",
        F.col("first_story.source_item_id").alias("first_story_id"),
        hours_between(F.col("posted_at"), F.col("first_story.posted_at")).alias(
            "hours_to_first_story"
        ),
    )
