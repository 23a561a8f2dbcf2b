"""Column expressions for counts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_DECIMAL_TYPE = "decimal(18,2)"


def int_or_zero(value: Column) -> Column:
    """Cast the value to a 32-bit integer, defaulting to 0 on null or overflow."""
    return F.coalesce(value.try_cast("int"), F.lit(0))


def count_or_zero(value: Column) -> Column:
    """Cast the value as `int_or_zero` does, and clamp negative values to 0."""
    return F.greatest(value.try_cast("int"), F.lit(0))


def two_decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimal places, with ties away from zero. Return null if the denominator is 0.

    Uses decimal division because floating-point error would round ties such as 201/200 down.
    """
    decimal_type = "decimal(21,2)"
    return F.try_divide(
        numerator.cast(decimal_type), denominator.cast(decimal_type)
    ).cast(TWO_DECIMAL_TYPE)


def engagement(score: Column, comment_count: Column) -> Column:
    """Return the score plus twice the comment count, since a comment signals more interest than a vote."""
    return score.cast("bigint") + 2 * comment_count.cast("bigint")
