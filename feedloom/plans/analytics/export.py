"""Registry and CSV export of the eight standard analyses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import union_all
from feedloom.plans.analytics import (
    activity,
    anomalies,
    keywords,
    rankings,
    tags,
    velocity,
)
from feedloom.plans.posts import valid_posts, valid_stories
from feedloom.session import run_concurrently
from feedloom.sources.exports import read_csv, write_csv


@dataclass(frozen=True)
class AnalysisInput:
    """Input tables for the analyses, from a warehouse or a dataset, and the as-of timestamp of the report."""

    story_content: DataFrame
    article_content: DataFrame
    readings: DataFrame
    as_of: datetime

    @property
    def stories(self) -> DataFrame:
        return valid_stories(self.story_content)

    @property
    def posts(self) -> DataFrame:
        return valid_posts(self.story_content, self.article_content)


ANALYSES: dict[str, Callable[[AnalysisInput], DataFrame]] = {
    "top_stories_24h": lambda given: rankings.top_stories(given.stories, given.as_of),
    "trending_domains_7d": lambda given: rankings.trending_domains(
        given.stories, given.as_of
    ),
    "score_velocity": lambda given: velocity.find_fastest_growing_stories(
        given.stories, given.readings
    ),
    "tag_popularity_weekly": lambda given: tags.compute_weekly_popularity(
        given.article_content, given.as_of
    ),
    "author_leaderboard": lambda given: rankings.author_leaderboard(given.posts),
    "activity_heatmap": lambda given: activity.build_heatmap(given.posts, given.as_of),
    "keyword_overlap_weekly": lambda given: keywords.compute_weekly_overlap(
        given.posts, given.as_of
    ),
    "volume_anomaly_days": lambda given: anomalies.detect_volume_anomalies(
        given.posts, given.as_of
    ),
}


def _export_analysis(given: AnalysisInput, folder: str, name: str) -> DataFrame:
    result = ANALYSES[name](given)
    write_csv(result, folder, name)
    exported_df = read_csv(result.sparkSession, folder, name)
    return exported_df.agg(
        F.lit(name).alias("query_name"),
        F.lit(exported_df.columns).alias("header"),
        F.count("*").alias("row_count"),
    )


def export_analyses(
    given: AnalysisInput, folder: str, names: Sequence[str] = ()
) -> DataFrame:
    """Export the named analyses (default: all) to `<folder>/<name>` and return each header and row count as read back."""
    unknown_names = [name for name in names if name not in ANALYSES]
    if unknown_names:
        raise ValueError(
            f"Unknown analyses: {', '.join(unknown_names)}. There are: {', '.join(ANALYSES)}."
        )
    jobs = [
        partial(_export_analysis, given, folder, name)
        for name in dict.fromkeys(names or ANALYSES)
    ]
    return union_all(run_concurrently(given.story_content.sparkSession, *jobs))
