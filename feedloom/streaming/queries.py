"""Queries that replay a dataset directory through each streaming job into a new scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.plans.ingest import silver
from feedloom.plans.posts import valid_stories
from feedloom.plans.star import facts
from feedloom.session import run_concurrently
from feedloom.sources.dataset import LANDING_TABLES, Dataset
from feedloom.streaming import ingest, monitors, totals
from feedloom.streaming.runner import replay, replay_in_order, run_to_completion
from feedloom.warehouse import Warehouse

DEFAULT_INCREMENTS = 3


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream both sources' envelopes into bronze and return the stored rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_to_completion(
        *(
            ingest.to_bronze(warehouse, name, replay(dataset, table, num_batches))
            for name, table in LANDING_TABLES.items()
        )
    )
    return warehouse.read_sources(tables.ENVELOPES).drop("revision")


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream envelopes into silver and return the latest version of every story, comment and job."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_to_completion(
        ingest.to_silver(
            warehouse, silver.ITEMS, replay(dataset, "story_payloads", num_batches)
        )
    )
    silver_df = warehouse.read(tables.STORY_CONTENT)
    return silver_df.withColumn("ingested_at", F.col("processed_at")).drop(
        "batch_id", "processed_at"
    )


def stream_star_load(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream both sources through their end-to-end loads and return the snapshots with post author and domain."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_source(source_name: str) -> None:
        for envelopes in replay_in_order(
            dataset, LANDING_TABLES[source_name], "payload_key", num_batches
        ):
            run_to_completion(ingest.to_star(warehouse, source_name, envelopes))

    run_concurrently(
        spark, *(partial(load_source, source_name) for source_name in LANDING_TABLES)
    )
    snapshots_df = warehouse.read(tables.FACT_SNAPSHOT).drop(
        "observed_at", "reading_key"
    )
    return snapshots_df.join(
        facts.read_posts(warehouse).select(*facts.POST_KEY, "author", "domain"),
        facts.POST_KEY,
    )


def stream_hourly_snapshots(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all readings into the snapshot table and return each post's hourly metrics."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_to_completion(
        ingest.to_snapshots(warehouse, replay(dataset, "metric_readings", num_batches))
    )
    return (
        warehouse.read(tables.FACT_SNAPSHOT)
        .withColumnRenamed("observed_at", "last_observed_at")
        .drop("reading_key")
    )


def stream_tag_totals(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all article versions and return the article, reaction and comment totals per tag."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_to_completion(
        totals.tag_totals(warehouse, replay(dataset, "article_payloads", num_batches))
    )
    return warehouse.read(tables.TAG_TOTALS)


def stream_rolling_domains(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream the stored stories and return each domain's share count and total score per 24-hour sliding window."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stories_df = replay(
        dataset,
        "story_content",
        num_batches,
        "content_type",
        "posted_at",
        "url",
        "score",
    )
    run_to_completion(totals.rolling_domains(warehouse, stories_df))
    return warehouse.read(tables.ROLLING_DOMAINS)


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all readings and return the stories that reached a score of 50 within two hours of posting."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    readings_df = replay(dataset, "metric_readings", num_batches)
    run_to_completion(
        monitors.velocity_alerts(
            warehouse, readings_df, lambda: valid_stories(dataset.story_content)
        )
    )
    return warehouse.read(tables.VELOCITY_ALERTS).drop("reading_key")


def stream_missing_details(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Return articles whose detail is missing from their batch or arrived over ten minutes after the listing."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_to_completion(
        monitors.missing_details(
            warehouse, replay(dataset, "article_payloads", num_batches)
        )
    )
    return warehouse.read(tables.DETAIL_ARRIVALS).filter(
        "outcome IN ('missing', 'late')"
    )


def stream_freshness_outages(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all stored posts and return the periods in which a source had no posts for over two hours."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stories_df = replay(
        dataset, "story_content", num_batches, "content_type", "posted_at"
    )
    articles_df = replay(dataset, "article_content", num_batches, "published_at")
    run_to_completion(monitors.outages(warehouse, stories_df, articles_df))
    return warehouse.read(tables.OUTAGES)
