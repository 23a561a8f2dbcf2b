"""Import and export between a dataset folder and a warehouse."""

from functools import partial

from pyspark.sql import functions as F

from feedloom import tables
from feedloom.functions.text import empty_to_null
from feedloom.plans.ingest import silver
from feedloom.plans.star import facts, snapshots
from feedloom.session import run_concurrently
from feedloom.sources.dataset import LANDING_TABLES, Dataset
from feedloom.warehouse import Warehouse

SILVER_TABLES = {
    "story_content": silver.ITEMS,
    "article_content": silver.ARTICLE_DETAILS,
    "user_profiles": silver.PROFILES,
}


def adopt_content(warehouse: Warehouse, data: Dataset) -> None:
    """Import cleaned tables from a legacy store and backfill the star schema from them."""
    run_concurrently(
        warehouse.spark,
        *(
            partial(table.adopt, warehouse, data.read(name))
            for name, table in SILVER_TABLES.items()
        )
    )
    facts.backfill(
        warehouse,
        warehouse.read(tables.STORY_CONTENT),
        warehouse.read(tables.ARTICLE_CONTENT),
    )


def adopt_readings(warehouse: Warehouse, data: Dataset) -> None:
    """Import a legacy store's readings as snapshots, only for posts that exist in the fact table."""
    readings = data.metric_readings.join(
        warehouse.read(tables.FACT_POST), facts.POST_KEY, "left_semi"
    )
    snapshots.upsert_readings(warehouse, readings)


def export_dataset(warehouse: Warehouse, data: Dataset) -> None:
    """Export the bronze, silver and snapshot tables as plain Parquet, for external tools and the named queries."""
    for name, table in SILVER_TABLES.items():
        data.create(name, warehouse.read(table.spec))
    for source_name, name in LANDING_TABLES.items():
        envelopes = warehouse.read(tables.ENVELOPES[source_name])
        data.create(
            name,
            envelopes.withColumn("source_item_id", empty_to_null(F.col("item_key"))),
        )
    data.create("metric_readings", warehouse.read(tables.FACT_SNAPSHOT))
