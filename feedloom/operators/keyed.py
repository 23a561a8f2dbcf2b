"""Per-key deduplication, ranking and joins that tolerate heavy skew, such as one key holding a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def _pick(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: SortOrder,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Partial aggregation reduces each task's output to one row per key before the shuffle.
    columns = df.columns
    values = F.struct(*(name for name in columns if name not in key_columns))
    deduplicated = df.groupBy(*key_columns).agg(
        agg_fn(values, F.struct(*order_by)).alias("picked")
    )
    return deduplicated.selectExpr(
        *(name if name in key_columns else f"picked.{name}" for name in columns)
    )


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by` ascending with nulls first."""
    return _pick(df, key_columns, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row for each key, sorted by `order_by` ascending with nulls first."""
    return _pick(df, key_columns, order_by, F.max_by)


def top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first `count` rows for each key, with a 1-based `rank` column.

    For counts up to 1,000, Spark also applies the rank filter before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def join_aggregate(
    df: DataFrame,
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with skewed keys to an aggregate that has one row per key.

    Adaptive query execution broadcasts the aggregate if it is small enough, and otherwise splits the
    skewed partitions. Splitting requires both sides to come directly from a shuffle, but an aggregate
    would retain its own output partitioning, so it is rebalanced first.
    """
    return df.join(aggregated_df.hint("rebalance"), list(key_columns), how)
