"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the value, evaluating the value once and only for rows that reach this expression.

    Spark skips codegen for lambdas, so a large, rarely taken branch doesn't prevent the JVM from JIT-compiling
    the surrounding code.
    """
    return F.transform(F.array(value), func)[0]
