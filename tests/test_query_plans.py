"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from feedloom import catalog
from tests.support import get_executed_plan

QUERIES = catalog.get_named_queries()

# Queries that neither write to a warehouse nor run Spark jobs iteratively.
SINGLE_PLAN_QUERIES = """
    validate_story_batches validate_article_batches normalize_story_items normalize_user_profiles normalize_articles
    rejected_payload_summary star_engagement_rollup top_stories_24h trending_domains_7d author_leaderboard
    local_day_top_posts score_velocity story_growth_curve tag_popularity_weekly activity_heatmap activity_grid_dense
    author_cohort_retention keyword_overlap_weekly rising_keywords volume_anomaly_days domain_volume_anomalies
    cross_source_links approx_rolling_uniques approx_engagement_quantiles approx_frequent_keywords
    article_detail_worklist profile_worklist feed_rank_history freshness_check row_count_check required_null_check
    latest_run_status daily_run_status constraint_violations snapshot_gaps url_domain_rules report_trending_domains
    report_top_articles hourly_volume_forecast
""".split()


@pytest.fixture
def plan_of(spark, sample_dir, set_conf):
    """Return a function that gets a query's physical plan with auto-broadcast disabled, to simulate large inputs."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_no_forced_broadcast_cross_join_or_python_udf(plan_of, name):
    assert (
        re.findall(
            r"Broadcast\w+|CartesianProduct|\w*Python\w*|\w+InPandas", plan_of(name)
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    """top_stories_24h trending_domains_7d tag_popularity_weekly activity_heatmap keyword_overlap_weekly
       volume_anomaly_days domain_volume_anomalies row_count_check report_trending_domains report_top_articles
       hourly_volume_forecast""".split(),
)
def test_time_filters_are_pushed_down_and_long_text_columns_are_pruned(plan_of, name):
    scans = [line for line in plan_of(name).splitlines() if "FileScan" in line]
    assert scans
    assert all(
        re.search(r"GreaterThanOrEqual\((posted|published)_at", scan) for scan in scans
    )
    assert not any(re.search("text:string|description:string", scan) for scan in scans)


@pytest.mark.parametrize(
    "name",
    ["top_stories_24h", "author_leaderboard", "score_velocity", "report_top_articles"],
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["local_day_top_posts", "rising_keywords"])
def test_top_n_per_group_is_limited_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "normalize_articles",
        "normalize_story_items",
        "profile_worklist",
        "feed_rank_history",
    ],
)
def test_payloads_are_parsed_once(spark, sample_dir, name):
    # Use the optimized logical plan: the physical plan omits expressions an aggregate computes from its grouping keys.
    assert (
        QUERIES[name](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("parseJson")
        == 1
    )


def test_rejected_payload_summary_scans_and_parses_once_per_route(plan_of):
    plan = plan_of("rejected_payload_summary")
    assert (plan.count("FileScan"), plan.count("parseJson")) == (3, 3)


def test_growth_curves_scan_each_table_once(plan_of, writes):
    plans = "\n".join(
        [plan_of("story_growth_curve"), *(write_plan for write_plan, _ in writes)]
    )
    assert (
        plans.count("story_content.parquet"),
        plans.count("metric_readings.parquet"),
    ) == (1, 1)
