"""Collector worklists: the items, comments, article details and profiles that are expected or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_values import as_string, member
from feedloom.operators.graphs import find_reachable_nodes
from feedloom.operators.keyed import join_aggregate
from feedloom.operators.ordering import with_row_number
from feedloom.plans.crawl.listings import (
    explode_listed_articles,
    explode_child_items,
    explode_feed_items,
)
from feedloom.plans.ingest import envelopes as routes


def _distinct_with_flag(df: DataFrame, flag_column: str) -> DataFrame:
    return df.distinct().withColumn(flag_column, F.lit(True))


def _with_landed_flag(items: DataFrame, story_envelopes: DataFrame) -> DataFrame:
    landed = story_envelopes.select(
        "batch_id", routes.requested_item_id().alias("item_id")
    )
    return items.join(
        _distinct_with_flag(landed, "landed"), ["batch_id", "item_id"], "left"
    ).fillna({"landed": False})


def build_feed_worklist(story_envelopes: DataFrame) -> DataFrame:
    """Return the items listed in each batch's feeds, numbered by first appearance, with a `landed` flag."""
    sort_key = F.struct(
        F.array_position(F.lit(routes.FEED_ENDPOINTS), F.col("endpoint")),
        "payload_key",
        "position",
    )
    feed_items = (
        explode_feed_items(story_envelopes)
        .groupBy("batch_id", "item_id")
        .agg(F.min(sort_key).alias("first"))
    )
    numbered_items = with_row_number(
        feed_items, "fetch_order", ["batch_id"], ["first"]
    ).drop("first")
    return _with_landed_flag(numbered_items, story_envelopes)


def build_comment_worklist(story_envelopes: DataFrame) -> DataFrame:
    """Return all descendants of each batch's feed items, with their `depth` and a `landed` flag."""

    def node_key(id_column: str) -> Column:
        return F.concat_ws(" ", id_column, "batch_id")

    children = explode_child_items(story_envelopes)
    edges = children.select(
        node_key("parent_id").alias("parent"), node_key("item_id").alias("node")
    )
    seeds = explode_feed_items(story_envelopes).select(
        node_key("item_id").alias("node")
    )
    descendants = find_reachable_nodes(edges.distinct(), seeds).selectExpr(
        "substring(node, instr(node, ' ') + 1) AS batch_id",
        "CAST(substring_index(node, ' ', 1) AS bigint) AS item_id",
        "CAST(depth AS int) AS depth",
    )
    return _with_landed_flag(descendants, story_envelopes)


def build_article_worklist(article_envelopes: DataFrame) -> DataFrame:
    """Return the articles on each batch's list pages, and whether that batch or any batch fetched their details."""
    listed_articles = (
        explode_listed_articles(article_envelopes)
        .groupBy("batch_id", "article_id")
        .agg(F.count_distinct("endpoint").alias("page_count"))
    )
    details = article_envelopes.select(
        "batch_id", routes.requested_article_id().alias("article_id")
    )
    worklist = listed_articles.join(
        _distinct_with_flag(details, "has_detail"), ["batch_id", "article_id"], "left"
    )
    return (
        join_aggregate(
            worklist,
            _distinct_with_flag(details.drop("batch_id"), "ever_detailed"),
            ["article_id"],
            "left",
        )
        .fillna(False)
        .select(*worklist.columns, "ever_detailed")
    )


def find_missing_profiles(
    story_envelopes: DataFrame, user_profiles: DataFrame
) -> DataFrame:
    """Return the authors of landed items with no stored or landed profile, using usernames as given in the items."""
    authors = (
        routes.parse_object_payloads(story_envelopes.filter(routes.is_item()))
        .withColumn("username", as_string(member(F.col("body"), "by")))
        .filter("username != ''")
        .groupBy("username")
        .agg(
            F.count_distinct("endpoint").alias("item_count"),
            F.min("ingested_at").alias("first_seen_at"),
        )
    )
    requested_username = F.regexp_extract("endpoint", r"(?s)\Auser/(.*)\.json\z", 1)
    landed_users = (
        story_envelopes.filter(routes.is_user())
        .select(requested_username.alias("username"))
        .distinct()
    )
    return authors.join(
        user_profiles.select("username").unionByName(landed_users),
        "username",
        "left_anti",
    )
