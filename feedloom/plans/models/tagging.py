"""Tag suggestion for articles, based on the keywords in their title and description.

The model is a table of word-to-tag association rules. Fitting is two aggregations and inference
is a join, so neither the vocabulary nor the tags have to fit in memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import distinct_keywords, tag_set
from feedloom.operators.frames import materialize
from feedloom.operators.keyed import join_aggregate, top_n_per_key

# Pseudo-count of articles that have the word but not the tag, which lowers the confidence of rare words.
SMOOTHING = 5
# Minimum smoothed fraction of a word's articles that must have the tag for a rule to be kept. With a few tags
# per article, this limits a common word to a few dozen tags instead of all of them.
MIN_CONFIDENCE = 0.05


def _explode_keywords(articles: DataFrame) -> DataFrame:
    return articles.withColumn(
        "word", F.explode(distinct_keywords(F.concat_ws(" ", "title", "description")))
    )


@dataclass(frozen=True)
class TagModel:
    """Association rules in `evidence` (`word`, `tag_name`, `confidence`), with `common_tags` as the fallback."""

    evidence: DataFrame
    common_tags: list[str]

    def suggest(self, articles: DataFrame) -> DataFrame:
        """Return the top `len(common_tags)` ranked tags per article, using only its title and description."""
        # Squaring lets one strong predictor outweigh many weak ones. Integer votes make the sum order-independent.
        vote = (F.col("confidence") * F.col("confidence") * 1e9).cast("bigint")
        matched_rules = _explode_keywords(articles).join(self.evidence, "word")
        votes = matched_rules.select("source_item_id", "tag_name", vote.alias("vote"))
        fallback_tags = F.posexplode(
            F.lit(self.common_tags).cast("array<string>")
        ).alias("position", "tag_name")
        fallback = articles.select("source_item_id", fallback_tags).selectExpr(
            "source_item_id", "tag_name", f"{len(self.common_tags)} - position AS vote"
        )
        totals = (
            votes.unionByName(fallback)
            .groupBy("source_item_id", "tag_name")
            .agg(F.sum("vote").alias("votes"))
        )
        ranked = top_n_per_key(
            totals,
            ["source_item_id"],
            [F.desc("votes"), "tag_name"],
            len(self.common_tags),
        )
        return ranked.select("source_item_id", "rank", "tag_name")


def fit(articles: DataFrame, top_k: int = 3) -> TagModel:
    """Fit a model that suggests `top_k` tags, training on the articles that have at least one tag."""
    tagged = articles.select(
        "title", "description", tag_set(F.col("tags")).alias("tags")
    ).filter("size(tags) > 0")
    occurrences = _explode_keywords(tagged)
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("with_word"))
    pair_counts = (
        occurrences.select("word", F.explode("tags").alias("tag_name"))
        .groupBy("word", "tag_name")
        .count()
    )
    rules = materialize(
        join_aggregate(pair_counts, word_counts, ["word"])
        .select(
            "word",
            "tag_name",
            (F.col("count") / (F.col("with_word") + SMOOTHING)).alias("confidence"),
        )
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )
    tag_counts = (
        tagged.select(F.explode("tags").alias("tag_name")).groupBy("tag_name").count()
    )
    return TagModel(
        rules,
        [
            row.tag_name
            for row in tag_counts.orderBy(F.desc("count"), "tag_name").take(top_k)
        ],
    )
