"""Data profiling metrics for table health checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.columns import check_identifier

BASELINE_DAYS = 7


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when at least one of the columns is null."""
    return F.expr(
        " OR ".join(f"{check_identifier(name)} IS NULL" for name in columns) or "false"
    )


def compute_daily_profiles(
    df: DataFrame, time_column: str, required_columns: Sequence[str], *group_by: Column
) -> DataFrame:
    """Compute metrics per day of `time_column` and per `group_by` group, which can be stored and merged later."""
    timestamp = F.col(check_identifier(time_column))
    return df.groupBy(*group_by, F.to_date(timestamp).alias("day")).agg(
        F.count("*").alias("row_count"),
        F.min(timestamp).alias("earliest_at"),
        F.max(timestamp).alias("latest_at"),
        F.struct(
            *(F.count_if(F.isnull(name)).alias(name) for name in required_columns)
        ).alias("null_counts"),
        F.count_if(any_null(required_columns)).alias("null_rows"),
    )


def merge_profiles(daily_profiles: DataFrame, today: date) -> DataFrame:
    """Merge the output of `compute_daily_profiles` into a single profile, as described in `compute_profile`."""

    def sum_or_zero(counts: Column | str) -> Column:
        return F.zeroifnull(F.sum(counts))

    days_ago = F.datediff(F.lit(today), "day")
    row_count = F.col("row_count")
    in_baseline = days_ago.between(1, BASELINE_DAYS)
    # Count the days with data using a bitmask, which avoids the second shuffle of a distinct count.
    days_with_data = F.bit_count(
        F.bit_or(F.when(in_baseline, F.call_function("shiftleft", F.lit(1), days_ago)))
    )
    baseline_average = F.try_divide(
        F.sum(F.when(in_baseline, row_count)), days_with_data
    )
    null_counts = (
        sum_or_zero(f"null_counts.{name}").alias(name)
        for name in daily_profiles.schema["null_counts"].dataType.names
    )
    return daily_profiles.agg(
        sum_or_zero(row_count).alias("row_count"),
        F.max("latest_at").alias("latest_at"),
        sum_or_zero(F.when(days_ago == 0, row_count)).alias("today_count"),
        F.coalesce(baseline_average, F.lit(0.0)).alias("seven_day_average"),
        F.struct(*null_counts).alias("null_counts"),
        sum_or_zero("null_rows").alias("null_rows"),
    )


def compute_profile(
    df: DataFrame, time_column: str, required_columns: Sequence[str], today: date
) -> DataFrame:
    """Profile a DataFrame in a single pass, returning one row even for empty input.

    The columns are `row_count`; `latest_at`; `today_count`; `seven_day_average`, the mean daily row count over
    the seven days before today, excluding empty days; `null_counts`, a struct with a count per required column;
    and `null_rows`, the number of rows with a null in any required column.
    """
    return merge_profiles(
        compute_daily_profiles(df, time_column, required_columns), today
    )
