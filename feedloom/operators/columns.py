"""Resolve an input table's column names to the schema a job expects."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_identifier(name: str) -> str:
    """Return the name if it is a plain identifier, and refuse anything that could be read as more."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain identifier.")
    return name


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view of the session's catalog, named by plain identifiers joined with dots."""
    return spark.table(".".join(check_identifier(part) for part in name.split(".")))


@dataclass(frozen=True)
class ColumnSpec:
    """A target column and its candidate source column names, in priority order.

    `default` replaces null values, and fills the whole column if it is `optional` and missing.
    If `data_type` is None, the source type is preserved.
    """

    name: str
    candidates: tuple[str, ...]
    data_type: str | None
    optional: bool = False
    default: Any = None

    def resolve(self, available_columns: Sequence[str]) -> Column:
        """Build this column's expression from the first candidate found in `available_columns`."""
        matches = [
            name
            for name in map(check_identifier, self.candidates)
            if name in available_columns
        ]
        if not matches and not self.optional:
            raise ValueError(
                f"No column for {self.name}: tried {', '.join(self.candidates)}; "
                f"the table has {', '.join(available_columns)}."
            )
        column = F.col(matches[0]) if matches else F.lit(None)
        if self.data_type:
            column = column.cast(self.data_type)
        if self.default is not None:
            column = F.coalesce(column, F.lit(self.default))
        return column.alias(check_identifier(self.name))


def resolve_columns(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Select exactly the columns in `specs`, aliased to their target names."""
    return df.select(*(spec.resolve(df.columns) for spec in specs))
