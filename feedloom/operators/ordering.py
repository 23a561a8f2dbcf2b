"""Skew-tolerant `row_number` and `lag` for groups of any size.

A window function sends each group to a single task. These operators instead range-partition on the group
and sort columns, which splits a large group into consecutive blocks. Blocks are processed independently,
and a summary with one row per group and block supplies the state needed from the preceding blocks.

Group columns must not be null, and `order_by` must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize
from feedloom.operators.keyed import SortOrder


def _range_partition_and_sort(
    df: DataFrame, group_columns: Sequence[str], order_by: SortOrder
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give all downstream steps the same blocks.
    return materialize(
        df.repartitionByRange(*group_columns, *order_by)
        .sortWithinPartitions(*group_columns, *order_by)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame, output_column: str, group_columns: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `output_column` with the 1-based row number within each group."""
    blocks = _range_partition_and_sort(df, group_columns, order_by)
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_columns).orderBy("_block")
    ) - F.col("size")
    offsets = (
        blocks.groupBy(*group_columns, "_block")
        .agg(F.count("*").alias("size"), F.min("_position").alias("start"))
        .select(
            *group_columns,
            "_block",
            (preceding_count - F.col("start") + 1).alias("_offset")
        )
    )
    row_number = F.col("_position") + F.col("_offset")
    return blocks.join(offsets, [*group_columns, "_block"]).select(
        *df.columns, row_number.alias(output_column)
    )


def with_lag(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_columns: Sequence[str],
    order_by: SortOrder,
) -> DataFrame:
    """Add `output_column` with `value` from the previous row in the group, or null for the first row."""
    blocks = _range_partition_and_sort(df, group_columns, order_by)
    previous_block_values = (
        blocks.groupBy(*group_columns, "_block")
        .agg(F.max_by(value, "_position").alias("last"))
        .select(
            *group_columns,
            "_block",
            F.lag("last")
            .over(Window.partitionBy(*group_columns).orderBy("_block"))
            .alias("_carried")
        )
    )
    block_window = Window.partitionBy(*group_columns, "_block").orderBy("_position")
    previous_value = F.when(
        F.row_number().over(block_window) == 1, F.col("_carried")
    ).otherwise(F.lag(value).over(block_window))
    # Only groups that span a block boundary carry a value over, so this has fewer rows than there are blocks.
    boundary_values = previous_block_values.filter(F.col("_carried").isNotNull())
    return blocks.join(boundary_values, [*group_columns, "_block"], "left").select(
        *df.columns, previous_value.alias(output_column)
    )
