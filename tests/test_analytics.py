"""Tests for anomaly thresholds, sketch error bounds and the CSV export."""

import bisect
import csv
from decimal import Decimal

import pytest

from feedloom import catalog
from feedloom.plans.analytics import anomalies, export, queries, sketches
from feedloom.plans.posts import story_posts
from tests import odd_rows
from tests.support import (
    AS_OF,
    before_as_of,
    assert_same_rows,
    make_df,
    rows,
    run_sql,
    story,
    write_dataset,
)


def make_daily_stories(daily_counts):
    """Build story posts with `daily_counts[i]` stories posted `i` days before `AS_OF`."""
    records = [
        story(f"{days}-{n}", posted_at=before_as_of(days=days))
        for days, count in enumerate(daily_counts)
        for n in range(count)
    ]
    return story_posts(make_df("story_content", records))


def test_single_day_is_not_an_anomaly():
    assert (
        rows(anomalies.detect_volume_anomalies(make_daily_stories([50]), AS_OF)) == []
    )


def test_spike_is_compared_with_previous_day_with_posts():
    anomalies_df = anomalies.detect_volume_anomalies(
        make_daily_stories([20, 0, 2, 1, 1, 1, 1, 1]), AS_OF
    )
    assert rows(anomalies_df) == [
        (AS_OF.date(), 20, 2, 18, Decimal("3.86"), Decimal("7.13"), Decimal("2.26"))
    ]


def test_domain_exactly_at_threshold_is_not_an_anomaly():
    # The mean is 3 and the standard deviation is 1, so the threshold is exactly 5.
    daily_counts = [5, 1] + [4, 2] * 11 + [3] * 7
    assert (
        rows(anomalies.detect_domain_anomalies(make_daily_stories(daily_counts), AS_OF))
        == []
    )
    anomalies_df = anomalies.detect_domain_anomalies(
        make_daily_stories([6, *daily_counts[1:]]), AS_OF
    )
    assert rows(anomalies_df, "story_count", "previous_day_count") == [(6, 1)]


@pytest.fixture(scope="module")
def many_posts(spark):
    """Return synthetic posts whose cardinality far exceeds the capacity of any sketch."""
    return spark.range(300_000).selectExpr(
        "'stories' AS source_name",
        "timestamp_seconds(id DIV 30000 * 86400) AS posted_at",
        "CAST(id DIV 2 AS string) AS author",
        "concat('https://', id DIV 100, '/') AS url",
        "concat('rare', id, IF(id < 1200, ' above', IF(id < 1790, ' below', ' common'))) AS title",
        "CAST(id AS int) AS score",
        "0 AS comments_count",
    )


def test_rolling_distinct_counts_are_within_five_percent(many_posts):
    estimates = rows(sketches.estimate_rolling_distinct_counts(many_posts))
    assert [count for _, count, _, _ in estimates] == [
        30_000 * min(day, 7) for day in range(1, 11)
    ]
    for _, count, authors, domains in estimates:
        assert (authors, domains) == pytest.approx((count / 2, count / 100), rel=0.05)


def test_rolling_distinct_counts_include_empty_names_but_not_nulls():
    records = [
        story(1, author_username="", url=None),
        story(2, author_username=None, url="", posted_at=before_as_of(days=7)),
    ]
    estimates_df = sketches.estimate_rolling_distinct_counts(
        story_posts(make_df("story_content", [*records, story(3, posted_at=None)]))
    )
    assert rows(estimates_df) == [
        (before_as_of(days=7).date(), 1, 0, 0),
        (AS_OF.date(), 1, 1, 0),
    ]


def test_frequent_keywords_stay_within_error_bounds_when_sketch_overflows(many_posts):
    keywords_df = sketches.find_frequent_keywords(many_posts)
    assert rows(keywords_df, "keyword", "total_mentions") == [
        ("above", 600_000),
        ("common", 600_000),
    ]
    assert dict(rows(keywords_df, "keyword", "estimated_mentions")) == pytest.approx(
        {"above": 1200, "common": 298_210}, abs=600
    )


def test_sketches_are_exact_on_small_edge_case_dataset(spark, tmp_path):
    data_dir = write_dataset(tmp_path, **odd_rows.tables())
    uniques_sql = f"""
        WITH stories AS (SELECT *, posted_at::DATE AS day FROM ({catalog.load_sql_statement("stories")}))
        SELECT post_date, count(*) AS story_count, count(DISTINCT author) AS unique_authors,
               count(DISTINCT domain) AS unique_domains
        FROM (SELECT DISTINCT day AS post_date FROM stories) JOIN stories ON day BETWEEN post_date - 6 AND post_date
        GROUP BY post_date"""
    keywords_sql = f"""
        SELECT source_name, keyword, count(*) AS estimated_mentions,
               sum(count(*)) OVER (PARTITION BY source_name)::BIGINT AS total_mentions
        FROM ({catalog.load_sql_statement("keyword_mentions")})
        GROUP BY source_name, keyword"""
    assert_same_rows(
        queries.approx_rolling_uniques(spark, data_dir), run_sql(data_dir, uniques_sql)
    )
    assert_same_rows(
        queries.approx_frequent_keywords(spark, data_dir),
        run_sql(data_dir, keywords_sql),
    )


def test_quantiles_are_observed_values_within_rank_error_bound(spark, large_sample_dir):
    exact_groups = run_sql(
        large_sample_dir,
        f"""SELECT source_name, hour(posted_at) AS hour, list_sort(list(score + 2 * comments_count)) AS sorted
            FROM ({catalog.load_sql_statement("posts")}) WHERE is_valid AND posted_at IS NOT NULL
            GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    estimates = rows(queries.approx_engagement_quantiles(spark, large_sample_dir))
    for (source_name, hour, count, *quantiles), group in zip(
        estimates, exact_groups, strict=True
    ):
        assert (source_name, hour, count) == (
            group["source_name"],
            group["hour"],
            len(group["sorted"]),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect.bisect_left(group["sorted"], value)
            upper_rank = bisect.bisect_right(group["sorted"], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count + 1
                and upper_rank >= (probability - 0.005) * count - 1
            )


def test_export_writes_every_analysis_and_preserves_row_order(
    spark, sample_dir, tmp_path
):
    export_summary = rows(
        queries.analytics_export(spark, sample_dir, folder=str(tmp_path))
    )
    expected = {
        name: run_sql(sample_dir, catalog.load_sql_statement(name))
        for name in sorted(export.ANALYSES)
    }
    assert export_summary == [
        (name, table.column_names, table.num_rows) for name, table in expected.items()
    ]
    (part_file,) = (tmp_path / "author_leaderboard").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [row["author"] for row in csv.DictReader(csv_file)] == expected[
            "author_leaderboard"
        ]["author"].to_pylist()
