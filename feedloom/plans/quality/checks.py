"""Per-source data-quality checks: freshness, daily row count and nulls in required columns.

Metrics are computed separately from their evaluation. `measure` covers one point in time and `compute_daily_metrics`
a date range; both return one row per source and `checked_at`, so the same thresholds apply to either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import (
    day_start,
    explode_date_range,
    hours_between,
    is_in_date_range,
    to_utc,
)
from feedloom.operators.frames import create_literal_df, union_all
from feedloom.operators.profiling import BASELINE_DAYS, any_null, compute_profile
from feedloom.settings import SOURCE_NAMES

CHECK_NAMES = ("freshness_check", "row_count_anomaly_check", "null_rate_check")
REQUIRED_COLUMNS = ("title", "url", "score")

PostsBySource = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Limits:
    """Maximum age of each source's latest post, and minimum daily row count as a fraction of the baseline."""

    max_age_hours: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SOURCE_NAMES, 2.0)
    )
    min_share_of_baseline: float = 0.5

    def max_age(self) -> Column:
        """Return the freshness threshold, in hours, for each row's source."""
        hours = [float(threshold) for threshold in self.max_age_hours.values()]
        return F.map_from_arrays(F.lit(list(self.max_age_hours)), F.lit(hours))[
            F.col("source_name")
        ]


DEFAULT_THRESHOLDS = Limits()


def profiles_to_metrics(
    profiles: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Union the per-source profiles, adding `source_name` and `checked_at`."""
    combined = union_all(
        df.withColumn("source_name", F.lit(name)) for name, df in profiles.items()
    )
    return combined.withColumn("checked_at", F.lit(to_utc(as_of)))


def measure(posts: PostsBySource, as_of: datetime) -> DataFrame:
    """Profile all posts of each source, returning one row per source even if it is empty."""
    today = to_utc(as_of).date()
    return profiles_to_metrics(
        {
            name: compute_profile(posts[name], "posted_at", REQUIRED_COLUMNS, today)
            for name in posts
        },
        as_of,
    )


def compute_daily_metrics(
    posts: PostsBySource, first_day: date, as_of: datetime
) -> DataFrame:
    """Compute point-in-time metrics for each day from `first_day` on, ignoring posts after `as_of`'s time on that day.

    Posts are aggregated by day in a single pass; the rest is window functions over the daily aggregates.
    """
    last_day = to_utc(as_of).date()
    time_of_day = F.lit(to_utc(as_of) - day_start(last_day))
    # Posts before the first baseline window are bucketed into one day, which only affects the cumulative metrics.
    earliest_day = first_day - timedelta(days=BASELINE_DAYS + 1)
    checked_at = F.col("day").cast("timestamp") + time_of_day
    is_visible = F.col("posted_at") <= checked_at

    combined = union_all(
        df.withColumn("source_name", F.lit(name)) for name, df in posts.items()
    )
    combined = combined.filter(F.col("posted_at") <= to_utc(as_of)).select(
        "source_name",
        F.greatest(F.to_date("posted_at"), F.lit(earliest_day)).alias("day"),
        "posted_at",
        any_null(REQUIRED_COLUMNS).alias("has_null"),
    )
    sources = create_literal_df(
        combined.sparkSession, F.explode(F.lit(list(posts))).alias("source_name")
    )
    date_spine = sources.withColumn("day", explode_date_range(earliest_day, last_day))
    daily = (
        combined.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("source_name", "day")
        .agg(
            F.count("posted_at").alias("posts"),
            F.max("posted_at").alias("latest"),
            F.count_if("has_null").alias("nulls"),
            F.count_if(is_visible).alias("posts_seen"),
            F.max(F.when(is_visible, F.col("posted_at"))).alias("latest_seen"),
            F.count_if(is_visible & F.col("has_null")).alias("nulls_seen"),
        )
    )
    window = Window.partitionBy("source_name").orderBy("day")
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_window = window.rowsBetween(-BASELINE_DAYS, -1)
    return daily.select(
        "source_name",
        checked_at.alias("checked_at"),
        F.greatest("latest_seen", F.max("latest").over(history_window)).alias(
            "latest_at"
        ),
        F.col("posts_seen").alias("today_count"),
        F.coalesce(
            F.avg(F.nullifzero("posts")).over(baseline_window), F.lit(0.0)
        ).alias("seven_day_average"),
        (F.col("nulls_seen") + F.zeroifnull(F.sum("nulls").over(history_window))).alias(
            "null_rows"
        ),
    ).filter(F.col("checked_at") >= day_start(first_day))


def evaluate_thresholds(
    metrics: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `age_hours`, `minimum_expected` and the pass/fail flags `is_fresh`, `has_volume` and `is_filled`."""
    derived_columns = {
        "age_hours": hours_between(F.col("latest_at"), F.col("checked_at")),
        "minimum_expected": F.col("seven_day_average")
        * thresholds.min_share_of_baseline,
    }
    check_flags = {
        "is_fresh": F.coalesce(
            F.col("age_hours") <= thresholds.max_age(), F.lit(False)
        ),
        "has_volume": F.expr("today_count > 0 AND today_count >= minimum_expected"),
        "is_filled": F.col("null_rows") == 0,
    }
    return metrics.withColumns(derived_columns).withColumns(check_flags)


def build_check_results(
    metrics: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one audit table row per metrics row and check, with the expectation, observed value and JSON details."""

    def build_result(
        name: str,
        observed_col: str,
        passed_col: str,
        expectation: Column,
        *details: Column | str,
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.col(observed_col).cast("double").alias("observed_value"),
            F.col(passed_col).alias("passed"),
            expectation.alias("expectation"),
            F.to_json(F.struct(*details), {"ignoreNullFields": "false"}).alias(
                "details"
            ),
        )

    freshness_name, volume_name, nulls_name = CHECK_NAMES
    freshness_expectation = F.format_string(
        "the newest post is at most %s hours old", thresholds.max_age()
    )
    volume_expectation = F.lit(
        f"today has posts, at least {thresholds.min_share_of_baseline:.0%} of the {BASELINE_DAYS}-day average"
    )
    nulls_expectation = F.lit(f"no null in {', '.join(REQUIRED_COLUMNS)}")
    checks = F.array(
        build_result(
            freshness_name,
            "age_hours",
            "is_fresh",
            freshness_expectation,
            "latest_at",
            "checked_at",
        ),
        build_result(
            volume_name,
            "today_count",
            "has_volume",
            volume_expectation,
            "today_count",
            "seven_day_average",
            "minimum_expected",
        ),
        build_result(
            nulls_name,
            "null_rows",
            "is_filled",
            nulls_expectation,
            F.lit(list(REQUIRED_COLUMNS)).alias("required_columns"),
        ),
    )
    return evaluate_thresholds(metrics, thresholds).select(
        F.to_date("checked_at").alias("check_date"),
        "source_name",
        F.inline(checks),
        "checked_at",
    )


def check_freshness(
    posts: PostsBySource, as_of: datetime, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each source's latest post time, its age, and whether that is within the freshness threshold."""
    evaluated = evaluate_thresholds(measure(posts, as_of), thresholds)
    return evaluated.selectExpr(
        "source_name", "latest_at", "age_hours", "is_fresh AS passed"
    )


def check_row_counts(
    posts: PostsBySource, as_of: datetime, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each source's post count for today with its seven-day average. Only those eight days are read."""
    today = to_utc(as_of).date()
    is_recent = is_in_date_range(
        F.col("posted_at"), today - timedelta(days=BASELINE_DAYS), today
    )
    evaluated = evaluate_thresholds(
        measure({name: df.filter(is_recent) for name, df in posts.items()}, as_of),
        thresholds,
    )
    return evaluated.selectExpr(
        "source_name",
        "today_count",
        "seven_day_average",
        "minimum_expected",
        "has_volume AS passed",
    )


def check_required_nulls(posts: PostsBySource, as_of: datetime) -> DataFrame:
    """Return each source's null count per required column, and the count and rate of rows with any such null."""
    return evaluate_thresholds(measure(posts, as_of)).selectExpr(
        "source_name",
        "row_count",
        *(f"null_counts.{name} AS null_{name}s" for name in REQUIRED_COLUMNS),
        "null_rows",
        "try_divide(null_rows, row_count) AS null_rate",
        "is_filled AS passed",
    )
