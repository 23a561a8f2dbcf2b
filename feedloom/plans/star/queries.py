"""Star schema queries over a dataset folder. Jobs that persist rows write to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.operators.frames import split_into_ranges
from feedloom.plans.posts import all_posts
from feedloom.plans.star import facts, rollup, seeds, snapshots
from feedloom.sources.dataset import Dataset
from feedloom.warehouse import Warehouse


def warehouse_init(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and seed a warehouse, and return its date dimension with the post count for each day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location) if location else Warehouse.scratch(spark)
    seeds.initialize_warehouse(warehouse)
    return seeds.calendar_coverage(
        warehouse, all_posts(dataset.story_content, dataset.article_content)
    )


def star_schema_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema from all stored posts, and return the facts with their dimension values."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.backfill(warehouse, dataset.story_content, dataset.article_content)
    return facts.read_posts(warehouse).drop("tags", "snapshot_count")


def _build_fact_candidates(dataset: Dataset) -> DataFrame:
    return facts.story_candidates(dataset.story_content).unionByName(
        facts.article_candidates(dataset.article_content)
    )


def dim_author_load(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Load the author dimension from the stored posts incrementally, in `processed_at` order, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    candidates = _build_fact_candidates(dataset).filter("seen_at IS NOT NULL")
    for increment in split_into_ranges(
        candidates, F.unix_micros("processed_at"), increments
    ):
        facts.load_authors(warehouse, increment)
    return warehouse.read(tables.DIM_AUTHOR).select(
        "source_name",
        "username",
        "author_key",
        "first_seen_at",
        "valid_to",
        "is_current",
    )


def dim_domain_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shared domain dimension from stories and then from articles, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for candidates in (
        facts.story_candidates(dataset.story_content),
        facts.article_candidates(dataset.article_content),
    ):
        facts.load_domains(warehouse, facts.filter_to_calendar(candidates))
    return warehouse.read(tables.DIM_DOMAIN)


def tag_bridge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tag dimension and bridge table from the stored articles, and return the article-tag links."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.load_tags(
        warehouse,
        facts.filter_to_calendar(facts.article_candidates(dataset.article_content)),
    )
    return facts.read_tag_links(warehouse).select(
        "source_item_id", "tag_name", "tag_key"
    )


def snapshot_upsert_hourly(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Upsert all readings incrementally, in arrival order, and return the hourly snapshots."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for increment in split_into_ranges(
        dataset.metric_readings, F.col("reading_key"), increments
    ):
        snapshots.upsert_readings(warehouse, increment)
    return warehouse.read(tables.FACT_SNAPSHOT).drop("observed_at", "reading_key")


def star_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the engagement of all stored posts by source, month, weekend flag and time of day, with subtotals."""
    return rollup.engagement_rollup(
        facts.filter_to_calendar(_build_fact_candidates(Dataset(spark, data_dir))),
        "username",
    )
