"""Completeness checks for landed batches. Loading a partial extraction would look like a low-activity day."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize
from feedloom.operators.keyed import join_aggregate, top_n_per_key
from feedloom.plans.ingest import envelopes as routes

# The pages that the article collectors request on every run, and the minimum number of details they yield.
EXPECTED_TAG_PAGES = 8
MIN_LATEST_PAGES = 5
MIN_ARTICLE_DETAILS = 500

# The validation result columns that record when a batch landed.
LANDING_TIME_COLUMNS = ("first_landed_at", "last_landed_at")


def _deduplicate_and_flag(
    envelopes: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate envelopes and add one flag per condition. A complete re-read supersedes a partially written copy."""
    is_malformed = F.col("endpoint").isNull() | F.col("payload").isNull()
    return envelopes.groupBy("batch_id", "payload_key").agg(
        F.min("ingested_at").alias("landed_at"),
        F.bool_and(is_malformed).alias("malformed"),
        *(F.bool_or(condition).alias(flag) for flag, condition in conditions.items()),
    )


def _count_by_batch(flagged: DataFrame) -> DataFrame:
    counts = (F.count_if(flag).alias(f"{flag}_count") for flag in flagged.columns[3:])
    landing_times = (
        agg_fn("landed_at").alias(name)
        for agg_fn, name in zip((F.min, F.max), LANDING_TIME_COLUMNS)
    )
    return flagged.groupBy("batch_id").agg(
        F.count("*").alias("response_count"), *counts, *landing_times
    )


def _with_validation_result(counts: DataFrame, failure: Column) -> DataFrame:
    return counts.withColumns({"passed": failure.isNull(), "failure": failure})


def story_verdicts(envelopes: DataFrame) -> DataFrame:
    """Validate each story batch, returning its counts, `passed` and the first `failure`: 'feeds' or 'items'."""
    failure = F.when(F.col("feed_count") < len(routes.FEED_ENDPOINTS), "feeds").when(
        F.col("item_count") == 0, "items"
    )
    return _with_validation_result(
        _count_by_batch(
            _deduplicate_and_flag(
                envelopes, {"feed": routes.is_feed(), "item": routes.is_item()}
            )
        ),
        failure,
    )


def _article_endpoint_conditions() -> dict[str, Column]:
    endpoint = F.col("endpoint")
    return {
        "top": endpoint.startswith(routes.TOP_PAGE_PREFIX),
        "tag": endpoint.startswith(routes.TAG_PAGE_PREFIX),
        "latest_page": endpoint.startswith(routes.LATEST_PAGE_PREFIX),
        "detail": endpoint.startswith("articles/")
        & F.col("source_item_id").isNotNull(),
    }


def _article_failure_reason() -> Column:
    return (
        F.when(F.col("top_count") != 1, "top")
        .when(F.col("tag_count") != EXPECTED_TAG_PAGES, "tag")
        .when(F.col("latest_page_count") < MIN_LATEST_PAGES, "latest")
        .when(F.col("detail_count") < MIN_ARTICLE_DETAILS, "detail")
    )


def article_verdicts(envelopes: DataFrame) -> DataFrame:
    """Validate each article batch, returning its counts, `passed` and the first `failure`, named after its count."""
    failure = F.when(F.col("malformed_count") > 0, "malformed").otherwise(
        _article_failure_reason()
    )
    return _with_validation_result(
        _count_by_batch(
            _deduplicate_and_flag(envelopes, _article_endpoint_conditions())
        ),
        failure,
    )


def article_verdicts_so_far(envelopes: DataFrame) -> DataFrame:
    """Like `article_verdicts`, but pass a batch that was valid at any point while landing, regardless of later data.

    A malformed envelope or an excess list page permanently invalidates a batch, so the result depends only on
    the envelopes that arrived before the first such violation.
    """
    conditions = _article_endpoint_conditions()
    flagged = materialize(_deduplicate_and_flag(envelopes, conditions))
    max_allowed = (
        F.when(F.col("malformed"), 0)
        .when(F.col("top"), 1)
        .when(F.col("tag"), EXPECTED_TAG_PAGES)
    )
    with_limits = flagged.withColumn("allowed", max_allowed).filter(
        "allowed IS NOT NULL"
    )
    first_violations = (
        top_n_per_key(
            with_limits,
            ["batch_id", "allowed"],
            ["payload_key"],
            EXPECTED_TAG_PAGES + 1,
        )
        .filter("rank > allowed")
        .groupBy("batch_id")
        .agg(F.min("payload_key").alias("spoiled_at"))
    )
    masked_flags = join_aggregate(
        flagged, first_violations, ["batch_id"], "left"
    ).withColumns(
        {
            flag: F.col(flag) & F.expr("spoiled_at IS NULL OR payload_key < spoiled_at")
            for flag in conditions
        }
    )
    return _with_validation_result(
        _count_by_batch(masked_flags.drop("spoiled_at")), _article_failure_reason()
    )
