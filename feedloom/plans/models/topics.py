"""Topic model over post titles, used to match content across sources even when their wording differs.

The title-keyword occurrence matrix is factorized into non-negative topics by alternating least
squares (ALS). Every keyword of every title is included, and the factors stay distributed.

MLlib does the random initialization and the first iteration. It would shuffle each title's factors to all of its
keywords in every later iteration too, so `factorization` runs those instead, using per-task partial sums.
"""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import distinct_keywords
from feedloom.functions.times import week_start
from feedloom.operators.frames import materialize, materialize_and_measure
from feedloom.operators.keyed import join_aggregate, top_n_per_key
from feedloom.operators.ordering import with_row_number
from feedloom.plans.models import factorization
from feedloom.plans.posts import count_by_source

TERMS_PER_TOPIC = 8
# Regularization scales with a keyword's frequency. At this strength, a single frequent keyword can't form its own
# topic; that takes several co-occurring keywords.
REG_PARAM = 0.3
# A keyword is kept for a topic only if its weight exceeds this fraction of the topic's maximum weight.
MIN_RELATIVE_WEIGHT = 0.2


@dataclass(frozen=True)
class TopicModel:
    """Keyword `weights` (`keyword`, `topic`, `weight`) and the top-weighted `terms` per topic (`topic`, `terms`)."""

    weights: DataFrame
    terms: DataFrame

    def assign(self, posts: DataFrame) -> DataFrame:
        """Return each post's source, id, time and the `topic` with the highest total keyword weight (null if none)."""
        post_keys = ["source_item_id", "source_name", "posted_at"]
        return (
            posts.select(
                *post_keys,
                F.explode_outer(distinct_keywords(F.col("title"))).alias("keyword"),
            )
            .join(self.weights, "keyword", "left")
            .groupBy(*post_keys, "topic")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*post_keys)
            .agg(F.max(F.struct("weight", "topic"))["topic"].alias("topic"))
        )


def _with_sequential_id(df: DataFrame, name: str, column: str) -> DataFrame:
    """Add a consecutive integer id `name`, ordered by `column`, because ALS requires 32-bit ids."""
    return materialize(
        with_row_number(df, name, [], [column]).withColumn(
            name, F.col(name).cast("int")
        )
    )


def _fit_keyword_weights(
    titles: DataFrame, topics: int, iterations: int, seed: int
) -> DataFrame:
    title_keywords = _with_sequential_id(titles, "title", "title_hash").select(
        "title", F.explode("keywords").alias("keyword")
    )
    vocabulary = _with_sequential_id(
        title_keywords.select("keyword").distinct(), "id", "keyword"
    )
    occurrences, counts = materialize_and_measure(
        title_keywords.join(vocabulary, "keyword").select("title", "id"),
        uses=F.count("*"),
    )
    num_blocks = titles.sparkSession.sparkContext.defaultParallelism
    initial_model = ALS(
        userCol="title",
        itemCol="id",
        rank=topics,
        maxIter=min(iterations, 1),
        regParam=REG_PARAM,
        implicitPrefs=True,
        alpha=0.0,
        nonnegative=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(occurrences.withColumn("rating", F.lit(1.0)))
    refined = factorization.refine_factors(
        initial_model.itemFactors,
        occurrences,
        counts["uses"],
        topics,
        REG_PARAM,
        iterations - 1,
    )
    factors = refined.join(vocabulary, "id")
    return materialize(
        factors.select(
            "keyword", F.posexplode("features").alias("topic", "weight")
        ).filter("weight > 0")
    )


def fit(
    posts: DataFrame, topics: int = 24, iterations: int = 10, seed: int = 0
) -> TopicModel:
    """Fit a topic model on post titles, deduplicated by keyword set so that reposts count once."""
    keywords = F.sort_array(distinct_keywords(F.col("title"))).alias("keywords")
    titles, counts = materialize_and_measure(
        posts.select(keywords)
        .distinct()
        .withColumn("title_hash", F.xxhash64("keywords")),
        uses=F.sum(F.size("keywords")),
    )
    if counts["uses"]:
        weights = _fit_keyword_weights(titles, topics, iterations, seed)
    else:
        weights = titles.limit(0).selectExpr(
            "'' AS keyword", "0 AS topic", "0F AS weight"
        )
    max_weights = weights.groupBy("topic").agg(F.max("weight").alias("heaviest"))
    is_above_threshold = F.col("weight") > MIN_RELATIVE_WEIGHT * F.col("heaviest")
    weights = materialize(
        join_aggregate(weights, max_weights, ["topic"])
        .filter(is_above_threshold)
        .drop("heaviest")
    )
    top_keywords = top_n_per_key(
        weights, ["topic"], [F.desc("weight"), "keyword"], TERMS_PER_TOPIC
    )
    terms = F.sort_array(F.collect_list(F.struct("rank", "keyword")))["keyword"]
    return TopicModel(weights, top_keywords.groupBy("topic").agg(terms.alias("terms")))


def find_shared_topics(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Return the topics that appear in both sources in each week, with their share of each source's posts.

    `overlap` is the smaller of the two shares; its weekly sum measures the similarity of the sources.
    """
    week_window = Window.partitionBy("week_start")
    shares = {
        f"{post_type}_share": F.try_divide(
            f"{post_type}_posts", F.sum(f"{post_type}_posts").over(week_window)
        )
        for post_type in ("story", "article")
    }
    return (
        model.assign(posts.filter("posted_at IS NOT NULL"))
        .groupBy(week_start(F.col("posted_at")).alias("week_start"), "topic")
        .agg(*count_by_source("posts"))
        .withColumns(shares)
        .withColumn("overlap", F.least(*shares))
        .filter("story_posts > 0 AND article_posts > 0")
        .join(model.terms, "topic")
        .select(
            "week_start",
            "topic",
            "terms",
            "story_posts",
            "article_posts",
            *shares,
            "overlap",
        )
    )
