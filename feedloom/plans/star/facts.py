"""Load posts into the star schema and read them back with their dimension attributes.

Silver rows from both sources are first normalized to a common candidate schema. Candidates within the date
dimension's range are loaded as posts, and may include multiple versions of the same item.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.functions import times, urls
from feedloom.operators.dimensions import load_dimension
from feedloom.operators.keyed import first_per_key
from feedloom.operators.merge import insert_absent, upsert_latest
from feedloom.plans import quarantine
from feedloom.plans.star.seeds import seed_dimensions, source_key
from feedloom.plans.versions import legacy_rows_to_versions, version_order
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, CALENDAR_END, CALENDAR_START, STORIES
from feedloom.warehouse import Warehouse

POST_KEY = ["source_name", "source_item_id"]
_PASSTHROUGH_COLUMNS = [
    "source_item_id",
    "comments_count",
    "batch_id",
    "processed_at",
    "payload_key",
]

AddKeyFn = Callable[[DataFrame], DataFrame]


def story_candidates(story_content: DataFrame) -> DataFrame:
    """Select valid stories with a title, using the posting time as the author's `seen_at`."""
    return (
        legacy_rows_to_versions(story_content)
        .filter("is_valid AND content_type = 'story' AND title IS NOT NULL")
        .select(
            F.lit(STORIES).alias("source_name"),
            *_PASSTHROUGH_COLUMNS,
            F.coalesce("author_username", F.lit("unknown")).alias("username"),
            urls.authority_domain(F.col("url")).alias("domain"),
            "posted_at",
            F.col("posted_at").alias("seen_at"),
            "score",
            F.lit(0).alias("reactions_count"),
            F.lit(None).cast("int").alias("reading_time"),
            F.lit(None).cast("array<string>").alias("tags"),
        )
    )


def article_candidates(article_content: DataFrame) -> DataFrame:
    """Select valid articles with an author, using the processing time as the author's `seen_at`."""
    return (
        legacy_rows_to_versions(article_content)
        .filter("is_valid AND author_username IS NOT NULL")
        .select(
            F.lit(ARTICLES).alias("source_name"),
            *_PASSTHROUGH_COLUMNS,
            F.col("author_username").alias("username"),
            urls.dim_domain(F.col("url")).alias("domain"),
            F.col("published_at").alias("posted_at"),
            F.col("processed_at").alias("seen_at"),
            F.lit(0).alias("score"),
            "reactions_count",
            "reading_time",
            "tags",
        )
    )


def _in_calendar_range() -> Column:
    return times.is_in_date_range(F.col("posted_at"), CALENDAR_START, CALENDAR_END)


def filter_to_calendar(candidates: DataFrame) -> DataFrame:
    """Filter candidates to the date dimension's range and add `date_key` and `hour_key`."""
    keys = {
        "date_key": times.date_key(F.col("posted_at")),
        "hour_key": F.hour("posted_at"),
    }
    return candidates.filter(_in_calendar_range()).withColumns(keys)


def refused(candidates: DataFrame) -> DataFrame:
    """Build quarantine records for candidates outside the date dimension's range."""
    return quarantine.build_quarantine_records(
        candidates.filter(~_in_calendar_range()), tables.FACT_POST, "date_in_calendar"
    )


def load_authors(warehouse: Warehouse, posts: DataFrame) -> AddKeyFn:
    """Insert new authors with the values from their first load. Late-arriving older posts do not update them."""
    natural_key = ["source_name", "username"]
    author_records = posts.selectExpr(
        *natural_key, "processed_at AS valid_from", "seen_at AS first_seen_at"
    )
    authors = first_per_key(
        author_records, natural_key, ["valid_from", "first_seen_at"]
    ).withColumns(
        {"valid_to": F.lit(None).cast("timestamp"), "is_current": F.lit(True)}
    )
    return load_dimension(warehouse.table(tables.DIM_AUTHOR), authors, natural_key)


def load_domains(warehouse: Warehouse, posts: DataFrame) -> AddKeyFn:
    """Insert new domains into the domain dimension."""
    return load_dimension(
        warehouse.table(tables.DIM_DOMAIN),
        posts.select("domain").distinct(),
        ["domain"],
    )


def load_tags(warehouse: Warehouse, posts: DataFrame) -> None:
    """Insert new tags, without normalization, and new bridge rows. Bridge rows remain when an article removes a tag."""
    tag_links = (
        posts.filter("tags IS NOT NULL")
        .select(*POST_KEY, F.explode("tags").alias("tag_name"))
        .dropna()
    )
    add_tag_key = load_dimension(
        warehouse.table(tables.DIM_TAG),
        tag_links.select("tag_name").distinct(),
        ["tag_name"],
    )
    insert_absent(
        warehouse.table(tables.BRIDGE_POST_TAG),
        add_tag_key(tag_links).drop("tag_name").distinct(),
    )


def load_facts(warehouse: Warehouse, posts: DataFrame) -> None:
    """Load the referenced dimensions, then upsert one fact row per post from its latest version."""
    add_author_key, add_domain_key, _ = run_concurrently(
        warehouse.spark,
        partial(load_authors, warehouse, posts),
        partial(load_domains, warehouse, posts),
        partial(seed_dimensions, warehouse),
    )
    posts_with_keys = add_domain_key(add_author_key(posts)).withColumn(
        "source_key", source_key(F.col("source_name"))
    )
    upsert_latest(warehouse.table(tables.FACT_POST), posts_with_keys, version_order())


def backfill(
    warehouse: Warehouse, story_content: DataFrame, article_content: DataFrame
) -> None:
    """Backfill the star schema from the full silver tables. They hold no history, so no snapshots are loaded."""
    stories = story_candidates(story_content)
    articles = article_candidates(article_content)
    run_concurrently(
        warehouse.spark,
        partial(
            load_facts, warehouse, filter_to_calendar(stories.unionByName(articles))
        ),
        partial(load_tags, warehouse, filter_to_calendar(articles)),
        partial(quarantine.store, warehouse, STORIES, refused(stories)),
        partial(quarantine.store, warehouse, ARTICLES, refused(articles)),
    )


def read_posts(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Read the post facts with `author`, `domain`, sorted `tags`, `snapshot_count` and any `extra_columns`.

    Spark eliminates the tag and snapshot joins when those columns aren't selected.
    """
    authors = warehouse.read(tables.DIM_AUTHOR).selectExpr(
        "author_key", "username AS author"
    )
    tags = (
        read_tag_links(warehouse)
        .groupBy(*POST_KEY)
        .agg(F.sort_array(F.collect_list("tag_name")).alias("tags"))
    )
    snapshot_counts = (
        warehouse.read(tables.FACT_SNAPSHOT)
        .groupBy(*POST_KEY)
        .agg(F.count("*").alias("snapshot_count"))
    )
    return (
        warehouse.read(tables.FACT_POST)
        .join(tags, POST_KEY, "left")
        .join(snapshot_counts, POST_KEY, "left")
        .join(authors, "author_key")
        .join(warehouse.read(tables.DIM_DOMAIN), "domain_key")
        .select(
            *POST_KEY,
            "author",
            "domain",
            "date_key",
            "hour_key",
            "score",
            "comments_count",
            "reactions_count",
            "reading_time",
            F.coalesce("tags", F.array()).alias("tags"),
            F.coalesce("snapshot_count", F.lit(0)).alias("snapshot_count"),
            *extra_columns,
        )
    )


def read_tag_links(warehouse: Warehouse) -> DataFrame:
    """Read the post-tag bridge table joined with tag names."""
    return warehouse.read(tables.BRIDGE_POST_TAG).join(
        warehouse.read(tables.DIM_TAG), "tag_key"
    )
