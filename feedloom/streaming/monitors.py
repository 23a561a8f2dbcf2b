"""Monitors for fast-rising stories, missing article details and source outages. Late data can revise the results."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom import tables
from feedloom.functions import times
from feedloom.operators.frames import materialize
from feedloom.operators.keyed import first_per_key
from feedloom.operators.merge import merge
from feedloom.plans.crawl.listings import explode_listed_articles
from feedloom.plans.ingest.envelopes import requested_article_id
from feedloom.settings import ARTICLES, STORIES
from feedloom.streaming.runner import Stream, foreach_batch_writer
from feedloom.warehouse import Warehouse


def velocity_alerts(
    warehouse: Warehouse,
    readings: DataFrame,
    get_stories: Callable[[], DataFrame],
    min_score: int = 50,
    hours: int = 2,
) -> DataStreamWriter:
    """Maintain one alert per story that reached `min_score` within `hours` of posting, from the earliest such reading.

    `get_stories` is called for every micro-batch, so that a long-running job picks up newly loaded stories.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        earliest, latest = batch_df.agg(
            F.unix_micros(F.min("alert_at")), F.unix_micros(F.max("alert_at"))
        ).first()
        if earliest is None:
            return
        # Only stories posted within `hours` before these readings can match, so filter to that range to prune the scan.
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (earliest - hours * times.MICROS_PER_HOUR, latest)
        )
        recent_stories_df = get_stories().filter(F.col("posted_at").between(*bounds))
        age_micros = times.micros_between(F.col("posted_at"), F.col("alert_at"))
        alerts_df = (
            batch_df.join(
                recent_stories_df.select("source_item_id", "title", "posted_at"),
                "source_item_id",
            )
            .filter(
                times.is_within_hours_after(
                    F.col("alert_at"), F.col("posted_at"), hours
                )
            )
            .withColumn(
                "minutes_after_posting", F.floor(age_micros / times.MICROS_PER_MINUTE)
            )
        )
        table = warehouse.table(tables.VELOCITY_ALERTS)
        merge(
            table,
            materialize(alerts_df),
            lambda df: first_per_key(df, table.spec.key, ["alert_at", "reading_key"]),
        )

    high_score_df = readings.filter(
        (F.col("source_name") == STORIES) & (F.col("score") >= min_score)
    )
    return foreach_batch_writer(
        high_score_df.withColumnRenamed("observed_at", "alert_at"),
        warehouse,
        "velocity_alerts",
        process_batch,
    )


def missing_details(
    warehouse: Warehouse,
    article_envelopes: Stream,
    patience: timedelta = timedelta(minutes=10),
) -> DataStreamWriter:
    """Track the first listing time, first detail time and resulting `outcome` per source batch and article.

    The outcome is 'missing', 'late' (more than `patience` after the listing), 'on_time', or 'unlisted' for a detail
    whose list page has not arrived yet.
    """
    listed_at = F.col("listed_at")
    detail_at = F.col("detail_at")
    outcome = (
        F.when(listed_at.isNull(), "unlisted")
        .when(detail_at.isNull(), "missing")
        .when(detail_at > listed_at + F.lit(patience), "late")
        .otherwise("on_time")
    )

    def aggregate_arrivals(df: DataFrame) -> DataFrame:
        first_arrivals_df = df.groupBy("batch_id", "article_id").agg(
            F.min(listed_at).alias("listed_at"), F.min(detail_at).alias("detail_at")
        )
        return first_arrivals_df.withColumn("outcome", outcome)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        listed_df = explode_listed_articles(batch_df).selectExpr(
            "batch_id", "article_id", "ingested_at AS listed_at"
        )
        details_df = batch_df.select(
            "batch_id",
            requested_article_id().alias("article_id"),
            F.col("ingested_at").alias("detail_at"),
        )
        arrivals_df = listed_df.unionByName(
            details_df.dropna(), allowMissingColumns=True
        )
        merge(
            warehouse.table(tables.DETAIL_ARRIVALS),
            materialize(aggregate_arrivals(arrivals_df)),
            aggregate_arrivals,
        )

    return foreach_batch_writer(
        article_envelopes, warehouse, "missing_details", process_batch
    )


def outages(
    warehouse: Warehouse,
    story_content: DataFrame,
    article_content: DataFrame,
    max_gap_hours: float = 2,
) -> DataStreamWriter:
    """Track gaps of more than `max_gap_hours` between a source's consecutive posts, and the hours over that threshold.

    Such a gap cannot fit within one clock hour, so the only state needed is the first and last post time per hour.
    Outages are recomputed from that small table after every micro-batch.
    """
    if max_gap_hours < 1:
        raise ValueError("Gaps of less than an hour can't be told from hourly state.")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy("source_name", "hour").agg(
            F.min("first_post_at").alias("first_post_at"),
            F.max("last_post_at").alias("last_post_at"),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hourly_table = warehouse.table(tables.POSTING_HOURS)
        outages_table = warehouse.table(tables.OUTAGES)
        merge(hourly_table, batch_df, aggregate_hourly)
        gaps_df = (
            hourly_table.read()
            .withColumn(
                "next_post_at",
                F.lead("first_post_at").over(
                    Window.partitionBy("source_name").orderBy("hour")
                ),
            )
            .withColumn(
                "stale_hours",
                times.hours_between(F.col("last_post_at"), F.col("next_post_at"))
                - max_gap_hours,
            )
        )
        outages_table.replace(
            outages_table.partitions, gaps_df.filter("stale_hours > 0")
        )

    stories_df = story_content.filter("content_type = 'story'").select(
        F.lit(STORIES).alias("source_name"), "posted_at"
    )
    posts_df = stories_df.union(
        article_content.select(F.lit(ARTICLES), "published_at")
    ).dropna()
    post_times_df = posts_df.selectExpr(
        "source_name",
        "date_trunc('hour', posted_at) AS hour",
        "posted_at AS first_post_at",
        "posted_at AS last_post_at",
    )
    return foreach_batch_writer(post_times_df, warehouse, "outages", process_batch)
