"""Query entry points that build the collectors' worklists from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.crawl import listings, worklists
from feedloom.sources.dataset import Dataset


def feed_item_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each story batch should fetch, with their fetch order and whether they landed."""
    return worklists.build_feed_worklist(Dataset(spark, data_dir).story_payloads)


def comment_crawl_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments each story batch should fetch, at any depth, and whether they landed."""
    return worklists.build_comment_worklist(Dataset(spark, data_dir).story_payloads)


def article_detail_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article details each batch should fetch, and whether they landed in that batch or in any batch."""
    return worklists.build_article_worklist(Dataset(spark, data_dir).article_payloads)


def profile_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors whose profiles have not been fetched yet."""
    dataset = Dataset(spark, data_dir)
    return worklists.find_missing_profiles(
        dataset.story_payloads, dataset.user_profiles
    )


def feed_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's time listed, best rank and last rank in the top and best feeds."""
    return listings.summarize_rank_history(Dataset(spark, data_dir).story_payloads)
