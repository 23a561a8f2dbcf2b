"""Queries that fit each model and apply it to a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import day_start
from feedloom.plans.models import tagging, topics, virality, volume
from feedloom.plans.posts import valid_posts, valid_stories
from feedloom.sources.dataset import Dataset


def viral_story_prediction(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the probability that each story from `first_day` on reaches a score of 100, from its first two hours."""
    dataset = Dataset(spark, data_dir)
    examples = virality.build_labeled_examples(
        valid_stories(dataset.story_content), dataset.metric_readings
    )
    return virality.train_and_predict(examples, day_start(first_day))


def article_tag_suggestion(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 8)
) -> DataFrame:
    """Suggest three tags for each valid article from `first_day` on, training on earlier articles."""
    articles = Dataset(spark, data_dir).article_content.filter("is_valid")
    is_training = F.col("published_at") < day_start(first_day)
    return tagging.fit(articles.filter(is_training)).suggest(
        articles.filter(~is_training)
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 8)
) -> DataFrame:
    """Return forecast and actual hourly post counts per source for the week starting on `first_day`."""
    dataset = Dataset(spark, data_dir)
    return volume.forecast_hourly_posts(
        valid_posts(dataset.story_content, dataset.article_content), first_day
    )


def cross_source_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on titles and return the topics shared by stories and articles in each week."""
    dataset = Dataset(spark, data_dir)
    posts = valid_posts(dataset.story_content, dataset.article_content)
    return topics.find_shared_topics(posts, topics.fit(posts))
