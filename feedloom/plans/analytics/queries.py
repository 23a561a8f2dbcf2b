"""Entry points that run the analyses against a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.analytics import (
    activity,
    anomalies,
    export,
    keywords,
    links,
    rankings,
    sketches,
    tags,
    velocity,
)
from feedloom.plans.posts import article_posts, story_posts, valid_posts, valid_stories
from feedloom.session import new_scratch_path
from feedloom.settings import DEFAULT_AS_OF
from feedloom.sources.dataset import Dataset


def _read_valid_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_stories(Dataset(spark, data_dir).story_content)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return valid_posts(dataset.story_content, dataset.article_content)


def _read_metric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).metric_readings


def top_stories_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 20 highest-scoring stories of the last 24 hours."""
    return rankings.top_stories(_read_valid_stories(spark, data_dir), as_of)


def trending_domains_7d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 20 domains most often linked by stories in the last 7 days."""
    return rankings.trending_domains(_read_valid_stories(spark, data_dir), as_of)


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by engagement across both sources."""
    return rankings.author_leaderboard(_posts(spark, data_dir))


def local_day_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts per source and day in the reporting time zone."""
    return rankings.daily_top_posts(_posts(spark, data_dir))


def score_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 stories with the fastest score growth within two hours of posting."""
    return velocity.find_fastest_growing_stories(
        _read_valid_stories(spark, data_dir), _read_metric_readings(spark, data_dir)
    )


def story_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's hourly score for its first six hours, ranked against stories of the same age."""
    return velocity.compute_growth_curves(
        _read_valid_stories(spark, data_dir), _read_metric_readings(spark, data_dir)
    )


def tag_popularity_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 10 tags by reactions over the last 30 days, broken down by week."""
    return tags.compute_weekly_popularity(
        Dataset(spark, data_dir).article_content, as_of
    )


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur on articles, with the lift of each pair."""
    return tags.compute_pair_affinity(Dataset(spark, data_dir).article_content)


def activity_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return post counts and engagement by weekday and hour for the last 30 days."""
    return activity.build_heatmap(_posts(spark, data_dir), as_of)


def activity_grid_dense(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the heatmap's post counts as a dense grid of 7 weekdays by 24 hours."""
    return activity.build_dense_heatmap(_posts(spark, data_dir), as_of)


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each weekly cohort of new authors in subsequent weeks."""
    return activity.cohort_retention(_posts(spark, data_dir))


def keyword_overlap_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the title keywords that appear in both stories and articles, by week."""
    return keywords.compute_weekly_overlap(_posts(spark, data_dir), as_of)


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's 20 title keywords with the largest week-over-week increase."""
    return keywords.find_trending_keywords(_posts(spark, data_dir))


def volume_anomaly_days(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the days with anomalously high post volume in the last 30 days."""
    return anomalies.detect_volume_anomalies(_posts(spark, data_dir), as_of)


def domain_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the days on which a domain's story count was far above its own baseline."""
    return anomalies.detect_domain_anomalies(
        _read_valid_stories(spark, data_dir), as_of
    )


def cross_source_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that stories link to, with the stories' total score and the time to the first story."""
    articles = article_posts(Dataset(spark, data_dir).article_content).filter(
        "is_valid"
    )
    return links.summarize_shared_articles(
        _read_valid_stories(spark, data_dir), articles
    )


def approx_rolling_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct author and domain counts for each day, including invalid stories."""
    return sketches.estimate_rolling_distinct_counts(
        story_posts(Dataset(spark, data_dir).story_content)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of engagement by source and hour of posting."""
    return sketches.estimate_engagement_quantiles(_posts(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords that make up at least 0.2% of a source's title keywords, with estimated counts."""
    return sketches.find_frequent_keywords(_posts(spark, data_dir))


def analytics_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Export all eight standard analyses as CSV and return the header and row count of each."""
    dataset = Dataset(spark, data_dir)
    analysis_input = export.AnalysisInput(
        dataset.story_content,
        dataset.article_content,
        _read_metric_readings(spark, data_dir),
        as_of,
    )
    return export.export_analyses(
        analysis_input, folder or new_scratch_path(spark, "analyses")
    )
