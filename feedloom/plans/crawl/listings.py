"""Extract the ids referenced by feeds, list pages and items. Elements that are not JSON integers are skipped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_values import as_id, elements, member
from feedloom.functions.times import hour_start
from feedloom.plans.ingest import envelopes as routes


def _explode_payload_ids(
    envelopes: DataFrame, id_column: str, extract_values: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per id that `extract_values` finds in each parsed payload, with its zero-based `position`."""
    ids = F.transform(extract_values(F.col("body")), as_id)
    exploded = routes.with_body(envelopes).select(
        "*", F.posexplode(ids).alias("position", id_column)
    )
    return exploded.filter(F.col(id_column).isNotNull()).drop("payload", "body")


def explode_feed_items(story_envelopes: DataFrame) -> DataFrame:
    """Explode each feed envelope into one row per `item_id`."""
    return _explode_payload_ids(
        story_envelopes.filter(routes.is_feed()), "item_id", elements
    )


def explode_child_items(story_envelopes: DataFrame) -> DataFrame:
    """Explode each item envelope into one row per `item_id` in `kids`, with the item's own id as `parent_id`."""
    items = story_envelopes.withColumn("parent_id", routes.requested_item_id()).filter(
        "parent_id IS NOT NULL"
    )
    return _explode_payload_ids(
        items, "item_id", lambda item: elements(member(item, "kids"))
    )


def explode_listed_articles(article_envelopes: DataFrame) -> DataFrame:
    """Explode each list page envelope into one row per `article_id`."""
    pages = article_envelopes.filter(routes.is_list_page())
    return _explode_payload_ids(
        pages,
        "article_id",
        lambda page: page.try_cast("array<struct<id: variant>>")["id"],
    )


def summarize_rank_history(story_envelopes: DataFrame) -> DataFrame:
    """Return listing and hour counts, first and last listing times, and best and last rank per feed and item."""
    ranks = (
        explode_feed_items(story_envelopes)
        .groupBy(
            F.col("endpoint").alias("feed"),
            "item_id",
            "batch_id",
            "payload_key",
            "ingested_at",
        )
        .agg((F.min("position") + 1).alias("rank"))
    )
    return ranks.groupBy("feed", "item_id").agg(
        F.count("*").alias("listing_count"),
        F.count_distinct(hour_start(F.col("ingested_at"))).alias("hours_listed"),
        F.min("ingested_at").alias("first_listed_at"),
        F.max("ingested_at").alias("last_listed_at"),
        F.min("rank").alias("best_rank"),
        F.max_by("rank", F.struct("ingested_at", "payload_key")).alias("last_rank"),
    )
