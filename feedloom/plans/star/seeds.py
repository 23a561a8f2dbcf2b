"""Warehouse initialization and seed data for the static dimensions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.functions import times
from feedloom.operators.frames import create_literal_df
from feedloom.operators.merge import insert_absent
from feedloom.session import run_concurrently
from feedloom.settings import CALENDAR_END, CALENDAR_START, SOURCE_NAMES
from feedloom.sources.table import TableSpec
from feedloom.warehouse import Warehouse


def source_key(source_name: Column) -> Column:
    """Return a source's surrogate key: its 1-based position in `SOURCE_NAMES`."""
    return F.array_position(F.lit(list(SOURCE_NAMES)), source_name).cast("int")


def sources(spark: SparkSession) -> DataFrame:
    """Build the source dimension, with one row per known source."""
    names_df = create_literal_df(
        spark, F.explode(F.lit(list(SOURCE_NAMES))).alias("source_name")
    )
    return names_df.withColumn("source_key", source_key(F.col("source_name")))


def hours(spark: SparkSession) -> DataFrame:
    """Build the hour dimension, mapping each hour to its time-of-day label."""
    hours_df = create_literal_df(
        spark, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_key")
    )
    return hours_df.withColumn("time_of_day", times.time_of_day(F.col("hour_key")))


def calendar(spark: SparkSession) -> DataFrame:
    """Build the date dimension, covering every valid fact date. `weekday` ranges from 1 (Monday) to 7."""
    day = F.col("calendar_day")
    days_df = create_literal_df(
        spark,
        times.explode_date_range(CALENDAR_START, CALENDAR_END).alias("calendar_day"),
    )
    return days_df.select(
        times.date_key(day).alias("date_key"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.day(day).alias("day"),
        (F.weekday(day) + 1).alias("weekday"),
        times.is_weekend(day).alias("is_weekend"),
    )


def seed_dimensions(warehouse: Warehouse) -> None:
    """Seed the source, hour and date dimensions, skipping any that are already populated."""

    def seed_if_empty(
        spec: TableSpec, build_df: Callable[[SparkSession], DataFrame]
    ) -> None:
        table = warehouse.table(spec)
        if not table.partitions:
            insert_absent(table, build_df(warehouse.spark))

    builders = {
        tables.DIM_SOURCE: sources,
        tables.DIM_HOUR: hours,
        tables.DIM_DATE: calendar,
    }
    run_concurrently(
        warehouse.spark,
        *(partial(seed_if_empty, spec, build_df) for spec, build_df in builders.items())
    )


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create any missing tables in all four layers and seed the dimensions. Existing data is preserved."""
    seed_dimensions(warehouse)
    for spec in tables.ALL_TABLES:
        warehouse.table(spec).create()


def calendar_coverage(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Return the stored date dimension with the post count for each day."""
    posts_in_range = posts.filter(
        times.is_in_date_range(F.col("posted_at"), CALENDAR_START, CALENDAR_END)
    )
    counts = posts_in_range.groupBy(
        times.date_key(F.col("posted_at")).alias("date_key")
    ).agg(F.count("*").alias("post_count"))
    return (
        warehouse.read(tables.DIM_DATE)
        .join(counts, "date_key", "left")
        .fillna({"post_count": 0})
    )
