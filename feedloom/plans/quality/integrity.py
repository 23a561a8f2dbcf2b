"""Constraint checks for the input tables and the star schema, and snapshot gap detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.functions.times import hour_start, hours_between, is_in_date_range
from feedloom.operators.constraints import (
    check,
    count_foreign_key_violations,
    summarize_violations,
    unique,
)
from feedloom.plans.ingest import silver
from feedloom.plans.star.facts import POST_KEY
from feedloom.settings import ARTICLES, CALENDAR_END, CALENDAR_START, STORIES
from feedloom.sources.dataset import Dataset
from feedloom.warehouse import Warehouse


def _in_calendar_range(column: str) -> Column:
    return is_in_date_range(F.col(column), CALENDAR_START, CALENDAR_END)


def count_input_violations(data: Dataset) -> DataFrame:
    """Count the input rows that violate each of eight constraints. Duplicate deliveries of a row count once."""
    articles = data.article_payloads.selectExpr(
        "payload_key", "endpoint IS NOT NULL AND payload IS NOT NULL AS is_whole"
    )
    envelopes = data.story_payloads.selectExpr(
        "payload_key",
        "batch_id",
        "endpoint",
        "coalesce(source_item_id, '') AS item_key",
    )
    items = silver.ITEMS.versions(data.story_payloads).select(
        "payload_key", "content_type"
    )
    readings = data.metric_readings.select(
        "reading_key", *POST_KEY, "observed_at"
    ).distinct()
    stored_items = data.story_content.select(
        F.lit(STORIES).alias("source_name"), "source_item_id"
    ).union(data.article_content.select(F.lit(ARTICLES), "source_item_id"))
    parent_ids = data.story_content.selectExpr("source_item_id AS parent_item_id")
    return summarize_violations(
        {
            "envelope_not_null": check(articles.distinct(), F.col("is_whole")),
            "envelope_unique": unique(
                envelopes.distinct(), tables.ENVELOPES[STORIES].key
            ),
            "content_type_allowed": check(
                items.distinct(), F.expr(silver.ITEMS.constraint)
            ),
            "parent_exists": count_foreign_key_violations(
                data.story_content, ["parent_item_id"], parent_ids
            ),
            "story_date_in_calendar": check(
                data.story_content.filter("content_type = 'story'"),
                _in_calendar_range("posted_at"),
            ),
            "article_date_in_calendar": check(
                data.article_content, _in_calendar_range("published_at")
            ),
            "snapshot_unique": unique(
                readings, [*POST_KEY, hour_start(F.col("observed_at"))]
            ),
            "snapshot_item_exists": count_foreign_key_violations(
                readings, POST_KEY, stored_items
            ),
        }
    )


def count_star_schema_violations(warehouse: Warehouse) -> DataFrame:
    """Count duplicate primary keys, duplicate natural keys and orphaned foreign keys in the stored star schema."""
    facts, tag_links, snapshots = map(
        warehouse.read, (tables.FACT_POST, tables.BRIDGE_POST_TAG, tables.FACT_SNAPSHOT)
    )
    counts = {
        "fact_unique": unique(facts, tables.FACT_POST.key),
        "link_unique": unique(tag_links, tables.BRIDGE_POST_TAG.key),
        "link_post_exists": count_foreign_key_violations(tag_links, POST_KEY, facts),
        "link_tag_key_exists": count_foreign_key_violations(
            tag_links, tables.DIM_TAG.key, warehouse.read(tables.DIM_TAG)
        ),
        "snapshot_unique": unique(snapshots, tables.FACT_SNAPSHOT.key),
        "snapshot_post_exists": count_foreign_key_violations(
            snapshots, POST_KEY, facts
        ),
    }
    for dimension in (
        tables.DIM_SOURCE,
        tables.DIM_AUTHOR,
        tables.DIM_DOMAIN,
        tables.DIM_DATE,
        tables.DIM_HOUR,
    ):
        counts[f"fact_{dimension.key[0]}_exists"] = count_foreign_key_violations(
            facts, dimension.key, warehouse.read(dimension)
        )
    natural_keys = {
        tables.DIM_AUTHOR: ["source_name", "username"],
        tables.DIM_DOMAIN: ["domain"],
        tables.DIM_TAG: ["tag_name"],
    }
    for dimension, natural_key in natural_keys.items():
        counts[f"{dimension.key[0]}_unique"] = unique(
            warehouse.read(dimension), dimension.key
        )
        counts[f"{natural_key[-1]}_unique"] = unique(
            warehouse.read(dimension), natural_key
        )
    return summarize_violations(counts)


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the gaps between consecutive hourly snapshots of each story, with the score change across each gap."""
    # Snapshots have at most one row per story and hour, regardless of the number of readings.
    story_window = Window.partitionBy("source_item_id").orderBy("snapshot_at")
    previous_at = F.lag("snapshot_at").over(story_window)
    return (
        snapshots.filter(F.col("source_name") == STORIES)
        .select(
            "source_item_id",
            (previous_at + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            F.col("snapshot_at").alias("gap_end"),
            (hours_between(previous_at, F.col("snapshot_at")).cast("bigint") - 1).alias(
                "missing_hours"
            ),
            (F.col("score").cast("bigint") - F.lag("score").over(story_window)).alias(
                "score_change"
            ),
        )
        .filter("missing_hours > 0")
    )
