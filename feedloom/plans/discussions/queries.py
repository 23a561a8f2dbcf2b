"""Query entry points for comment threads and the reply graph over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.discussions import replies, threads
from feedloom.sources.dataset import Dataset


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored comment's root story or job and its depth in the thread."""
    return threads.resolve_thread_roots(Dataset(spark, data_dir).story_content)


def thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and participant count of each story's stored thread, compared with its reported size."""
    return threads.compute_thread_stats(Dataset(spark, data_dir).story_content)


def author_reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's sent and received reply counts and their PageRank in the reply graph."""
    return replies.rank_authors(Dataset(spark, data_dir).story_content)


def author_reply_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component in the mutual-reply graph."""
    return replies.find_mutual_reply_components(Dataset(spark, data_dir).story_content)
