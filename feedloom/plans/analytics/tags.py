"""Article tag popularity and co-occurrence."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import fold_tag, tag_set
from feedloom.functions.times import to_utc, week_start
from feedloom.operators.frames import materialize
from feedloom.operators.keyed import join_aggregate
from feedloom.plans.posts import filter_recent

_WEEK_COLUMNS = (
    "current_week",
    "previous_week",
    "two_weeks_ago",
    "three_weeks_ago",
    "four_weeks_ago",
)


def compute_weekly_popularity(
    article_content: DataFrame, as_of: datetime, count: int = 10
) -> DataFrame:
    """Return the top tags by reactions to valid articles from the last 30 days, with one column per week."""
    weeks_ago = (
        F.datediff(week_start(F.lit(to_utc(as_of))), week_start(F.col("published_at")))
        / 7
    )
    weekly_aggs = [
        F.expr(f"sum(IF(weeks_ago = {offset}, reactions_count, 0)) AS {week}_reactions")
        for offset, week in enumerate(_WEEK_COLUMNS)
    ]
    return (
        filter_recent(
            article_content.filter("is_valid"),
            as_of,
            timedelta(days=30),
            "published_at",
        )
        .withColumn("weeks_ago", weeks_ago)
        .select("weeks_ago", "reactions_count", F.explode("tags").alias("tag"))
        .filter("tag IS NOT NULL")
        .groupBy(fold_tag(F.col("tag")).alias("tag_name"))
        .agg(F.sum("reactions_count").alias("total_reactions_30d"), *weekly_aggs)
        .orderBy(F.desc("total_reactions_30d"), "tag_name")
        .limit(count)
    )


def compute_pair_affinity(article_content: DataFrame) -> DataFrame:
    """Return the tag pairs that co-occur in valid articles; `lift` is the ratio of observed to expected frequency.

    Articles are pre-aggregated by tag set, and pairs are generated from the few tags within each set.
    This avoids a self-join on articles, so a skewed tag on a third of them costs no more than a rare one.
    """
    tag_sets = materialize(
        article_content.filter("is_valid")
        .groupBy(tag_set(F.col("tags")).alias("tags"))
        .agg(
            F.count("*").alias("articles"), F.sum("reactions_count").alias("reactions")
        )
    )
    tagged_count = (
        tag_sets.filter("size(tags) > 0").agg(F.sum("articles").cast("double")).scalar()
    )
    exploded_tags = tag_sets.select(
        "*", F.posexplode("tags").alias("position", "tag_a")
    )
    tag_counts = exploded_tags.groupBy("tag_a").agg(F.sum("articles").cast("double"))
    pairs = (
        exploded_tags.selectExpr(
            "*", "explode(slice(tags, position + 2, size(tags))) AS tag_b"
        )
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("articles").alias("article_count"),
            F.sum("reactions").alias("total_reactions"),
        )
    )
    lift = F.col("article_count") * tagged_count / (F.col("with_a") * F.col("with_b"))
    joined = join_aggregate(pairs, tag_counts.toDF("tag_a", "with_a"), ["tag_a"])
    return join_aggregate(joined, tag_counts.toDF("tag_b", "with_b"), ["tag_b"]).select(
        *pairs.columns, lift.alias("lift")
    )
