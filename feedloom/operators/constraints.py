"""Data quality checks for constraints that a database would enforce but file-based tables don't.

Each check returns one row with `violation_count`. Rows are aggregated by key before comparison, so a
hot key is reduced to a single row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import union_all
from feedloom.operators.profiling import any_null


def _sum_violations(df: DataFrame, violations: Column) -> DataFrame:
    return df.agg(F.coalesce(F.sum(violations), F.lit(0)).alias("violation_count"))


def check(df: DataFrame, condition: Column) -> DataFrame:
    """Count the rows for which the condition is false. As in a SQL CHECK constraint, null isn't a violation."""
    return _sum_violations(df.filter(~condition), F.lit(1))


def unique(df: DataFrame, key_columns: Sequence[Column | str]) -> DataFrame:
    """Count duplicate rows by key, excluding the first row of each key."""
    return _sum_violations(df.groupBy(*key_columns).count(), F.col("count") - 1)


def count_foreign_key_violations(
    df: DataFrame, key_columns: Sequence[str], parent_df: DataFrame
) -> DataFrame:
    """Count the rows whose key has no nulls and is missing from `parent_df`, which must use the same column names."""
    unmatched = (
        df.groupBy(*key_columns)
        .count()
        .join(parent_df.select(*key_columns), list(key_columns), "left_anti")
    )
    return _sum_violations(unmatched, F.when(~any_null(key_columns), F.col("count")))


def summarize_violations(violation_counts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named constraint, with its violation count and whether it `passed`."""
    summary = union_all(
        df.withColumn("constraint_name", F.lit(name))
        for name, df in violation_counts.items()
    )
    return summary.selectExpr(
        "constraint_name", "violation_count", "violation_count = 0 AS passed"
    )
