"""Engagement rollup over the star schema dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import times
from feedloom.functions.numbers import engagement

ROLLUP_COLUMNS = ["source_name", "year_month", "is_weekend", "time_of_day"]


def engagement_rollup(facts: DataFrame, author_column: str = "author_key") -> DataFrame:
    """Roll up posts, engagement and exact distinct authors by source, month, weekend flag and time of day.

    Rolled-up columns are null in subtotal rows. `level` is the number of grouping columns; 0 is the grand total.
    Facts are pre-aggregated per author, so the five rollup levels expand those aggregates instead of every fact row.
    """
    per_author = facts.groupBy(
        "source_name",
        (F.col("date_key") / 100).cast("int").alias("year_month"),
        times.is_weekend(times.date_from_key(F.col("date_key"))).alias("is_weekend"),
        times.time_of_day(F.col("hour_key")).alias("time_of_day"),
        author_column,
    ).agg(
        F.count("*").alias("posts"),
        F.sum(
            engagement(F.col("score"), F.col("comments_count"))
            + F.col("reactions_count")
        ).alias("engagement"),
    )
    return (
        per_author.withColumn("author_source", F.col("source_name"))
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            (len(ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("posts").alias("post_count"),
            F.sum("engagement").alias("total_engagement"),
            F.count_distinct("author_source", author_column).alias("author_count"),
        )
        .select(
            "level", *ROLLUP_COLUMNS, "post_count", "total_engagement", "author_count"
        )
    )
