"""Approximate metrics from fixed-size sketches, used where exact results would shuffle the full history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import engagement
from feedloom.functions.text import empty_to_null
from feedloom.functions.urls import report_domain
from feedloom.plans.analytics.keywords import mentions

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def _distinct_sketch(text: Column) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), _HLL_PRECISION)


def estimate_rolling_distinct_counts(stories: DataFrame, days: int = 7) -> DataFrame:
    """Return the story count and approximate distinct authors and domains over a rolling window of `days` days.

    Only days with stories get a row. Stories are scanned once to build daily sketches, and only the sketches are
    replicated for each window.
    """
    daily_sketches = (
        stories.filter("posted_at IS NOT NULL")
        .withColumn("domain", empty_to_null(report_domain(F.col("url"))))
        .groupBy(F.to_date("posted_at").alias("day"))
        .agg(
            F.count("*").alias("stories"),
            _distinct_sketch(F.col("author")).alias("authors"),
            _distinct_sketch(F.col("domain")).alias("domains"),
        )
    )
    return (
        daily_sketches.withColumn(
            "post_date", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("post_date")
        .agg(
            F.sum("stories").alias("story_count"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("unique_authors"),
            F.hll_sketch_estimate(F.hll_union_agg("domains")).alias("unique_domains"),
            F.max("day").alias("last_day"),
        )
        .filter("last_day = post_date")
        .drop("last_day")
    )


def estimate_engagement_quantiles(
    posts: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of engagement per source and posting hour."""
    engagement_score = engagement(F.col("score"), F.col("comments_count"))
    quantiles = F.percentile_approx(
        engagement_score, [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        posts.filter("posted_at IS NOT NULL")
        .groupBy("source_name", F.hour("posted_at").alias("hour_utc"))
        .agg(
            F.count("*").alias("post_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def find_frequent_keywords(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all keywords with at least `min_share` of their source's mentions, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of all mentions. The sketch is sized to
    keep the error well within a quarter of `min_share`, and the filter threshold is three quarters of `min_share`.
    """
    num_counters = math.ceil(20 / min_share)
    share_threshold = 0.75 * min_share
    max_candidates = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("keyword"), F.lit(max_candidates), F.lit(num_counters)
    )
    return (
        mentions(posts)
        .groupBy("source_name")
        .agg(top_k.alias("top"), F.count("*").alias("total_mentions"))
        .select(
            "source_name",
            F.inline("top").alias("keyword", "estimated_mentions"),
            "total_mentions",
        )
        .filter(
            F.col("estimated_mentions") >= share_threshold * F.col("total_mentions")
        )
    )
