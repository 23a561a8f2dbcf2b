"""Who answers whom: influence and circles in the network of replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize
from feedloom.operators.graphs import connected_components, page_rank
from feedloom.operators.keyed import join_aggregate


def count_replies(story_content: DataFrame) -> DataFrame:
    """How often (`weight`) one author (`source`) answered a stored item of another (`target`)."""
    replies = story_content.filter("content_type = 'comment'").selectExpr(
        "parent_item_id", "author_username AS source"
    )
    parents = story_content.selectExpr(
        "source_item_id AS parent_item_id", "author_username AS target"
    )
    # Two columns of compressed files look small enough to broadcast long after they have ceased to be.
    return (
        replies.join(parents.hint("merge"), "parent_item_id")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def rank_authors(
    story_content: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Authors by PageRank over their replies: an answer counts for more if its author draws answers too."""
    return page_rank(count_replies(story_content), iterations, damping).selectExpr(
        "node AS author",
        "weight_out AS replies_sent",
        "weight_in AS replies_received",
        "rank AS influence",
    )


def find_mutual_reply_components(story_content: DataFrame) -> DataFrame:
    """Groups of authors linked by partners, who have each answered the other, named by their least member."""
    partners = materialize(
        count_replies(story_content)
        .groupBy(
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        )
        .agg(F.count("*").alias("directions"))
        .filter("directions = 2")
    )
    partner_counts = (
        partners.select(F.explode(F.array("a", "b")).alias("author"))
        .groupBy("author")
        .agg(F.count("*").alias("partner_count"))
    )
    members = connected_components(partners).selectExpr(
        "node AS author", "component AS circle_id"
    )
    sizes = members.groupBy("circle_id").agg(F.count("*").alias("circle_size"))
    return partner_counts.join(join_aggregate(members, sizes, ["circle_id"]), "author")
