"""Helpers for creating, unioning, caching, materializing and splitting DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.session import new_scratch_path


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame of literal columns with one row, or one row per element if a column explodes an array."""
    return spark.range(1, numPartitions=1).select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the `with` block. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, folder_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics, so the result is broadcast only when it is small. `folder_by` names a partition column,
    which moves to the end of the schema; filters on it benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=folder_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, folder_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, folder_by), observation.get


def split_into_ranges(
    rows: DataFrame, range_column: Column, num_ranges: int
) -> list[DataFrame]:
    """Split rows into consecutive ranges of similar size by a non-null numeric column; equal values stay together."""
    if num_ranges == 1:
        return [rows]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = rows.agg(F.percentile_approx(range_column, quantiles, 100)).first()[0]
    if not bounds:
        return [rows]
    inner_ranges = [
        rows.filter((range_column >= low) & (range_column < high))
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        rows.filter(range_column < bounds[0]),
        *inner_ranges,
        rows.filter(range_column >= bounds[-1]),
    ]
