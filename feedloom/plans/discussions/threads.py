"""Resolve the thread hierarchy of stored comments. Parents may be missing, and parent links may form cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize
from feedloom.operators.graphs import find_roots


def _filter_comments(story_content: DataFrame) -> DataFrame:
    return story_content.filter("content_type = 'comment'")


def resolve_comment_paths(story_content: DataFrame) -> DataFrame:
    """Find each comment's nearest ancestor that is not a stored comment, omitting comments whose path hits a cycle.

    `top` is that ancestor's id, `branch` is its direct reply on the path, and `depth` is the number of edges.
    """
    edges = _filter_comments(story_content).selectExpr(
        "source_item_id AS node", "parent_item_id AS parent"
    )
    return find_roots(materialize(edges)).selectExpr(
        "node AS source_item_id", "top", "branch", "int(depth) AS depth"
    )


def resolve_thread_roots(story_content: DataFrame) -> DataFrame:
    """Return each comment's root story or job and its depth, or the reason it has no root: 'orphan' or 'loop'."""
    posts = story_content.filter("content_type != 'comment'").selectExpr(
        "source_item_id AS root_item_id"
    )
    paths = resolve_comment_paths(story_content).join(
        posts, F.col("top") == F.col("root_item_id"), "left"
    )
    is_rooted = F.col("root_item_id").isNotNull()
    outcome = (
        F.when(is_rooted, "rooted")
        .when(F.col("depth").isNull(), "loop")
        .otherwise("orphan")
    )
    return (
        _filter_comments(story_content)
        .join(paths, "source_item_id", "left")
        .select(
            "source_item_id",
            outcome.alias("outcome"),
            "root_item_id",
            F.when(is_rooted, F.col("depth")).alias("depth"),
        )
    )


def compute_thread_stats(story_content: DataFrame) -> DataFrame:
    """Compute size and structure metrics for each story's stored thread, and how many reported comments are missing."""
    comments = _filter_comments(story_content).join(
        resolve_comment_paths(story_content), "source_item_id"
    )
    # Pre-aggregate by branch and by author in one pass, so large threads are reduced before the shuffle by thread.
    partial_aggs = comments.groupingSets(
        [["top", "branch"], ["top", "author_username"]],
        "top",
        "branch",
        "author_username",
    ).agg(
        F.count("*").alias("comments"),
        F.max("depth").alias("depth"),
        F.max("posted_at").alias("posted_at"),
    )
    branch_size = F.when(F.col("branch").isNotNull(), F.col("comments"))
    metrics = {
        "stored_comments": F.sum(branch_size),
        "direct_replies": F.count("branch"),
        "max_depth": F.max("depth"),
        "largest_branch": F.max(branch_size),
        "participants": F.count("author_username"),
    }
    threads = partial_aggs.groupBy(F.col("top").alias("source_item_id")).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max("posted_at").alias("last_comment_at")
    )
    return (
        story_content.filter("content_type = 'story'")
        .join(threads, "source_item_id", "left")
        .fillna(0, list(metrics))
        .selectExpr(
            *threads.columns, "comments_count - stored_comments AS missing_comments"
        )
    )
