"""Partitioning strategies for stored tables.

A merge rewrites only the partitions it touches. Tables are partitioned by hour, day or ID range, so new data creates
new partitions and historical ones are left unchanged, however large the table grows.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

IDS_PER_BLOCK = 2**20
SHARDS = 8
# No source issues IDs this large. Larger values are bad data and would each create their own partition.
_MAX_PLAUSIBLE_ID = 2**40


class PartitionAssignment(NamedTuple):
    """The partition `label` expression for a set of rows, and their existing (`stored`) and `new` target partitions."""

    label: Column
    stored: list[str]
    new: list[str]


@dataclass(frozen=True)
class Partitioning:
    """Creates one partition per distinct value of `unit`, a string expression computed from each row."""

    unit: Callable[[], Column]

    def place(
        self, units: Collection[str], partitions: Collection[str]
    ) -> PartitionAssignment:
        """Assign rows with the given `units` to partitions, given the table's existing `partitions`."""
        return PartitionAssignment(
            self.unit(),
            sorted({*units} & {*partitions}),
            sorted({*units} - {*partitions}),
        )


@dataclass(frozen=True)
class HourRangePartitioning(Partitioning):
    """Groups a day's new hours from the same write into one range partition, such as `2026-01-15T00-16`.

    An hourly load writes only its own hour, while a backfill writes whole days instead of thousands of
    small files. Existing ranges are never extended, and a late row rewrites only the range containing its hour.
    """

    column: str

    def place(
        self, units: Collection[str], partitions: Collection[str]
    ) -> PartitionAssignment:
        incoming_hours = defaultdict(set)
        labels = defaultdict(lambda: [None] * 24)
        stored = []
        for day, hours in map(_parse_hour_range_label, units):
            incoming_hours[day].update(hours)
        for partition in partitions:
            day, hours = _parse_hour_range_label(partition)
            if day in incoming_hours:
                labels[day][hours.start : hours.stop] = [partition] * len(hours)
                stored += [partition] if incoming_hours[day].intersection(hours) else []
        new = []
        for day, hours in incoming_hours.items():
            gaps = [
                [*group]
                for label, group in groupby(range(24), labels[day].__getitem__)
                if label is None
            ]
            for new_hours in filter(None, map(hours.intersection, gaps)):
                first, last = min(new_hours), max(new_hours)
                new.append(f"{day}T{first:02}-{last:02}")
                labels[day][first : last + 1] = new[-1:] * (last - first + 1)
        labels_by_day = F.from_json(
            F.lit(json.dumps(labels)), "map<string, array<string>>"
        )
        return PartitionAssignment(
            labels_by_day[F.to_date(self.column).cast("string")][F.hour(self.column)],
            stored,
            new,
        )


def _parse_hour_range_label(label: str) -> tuple[str, range]:
    day, _, hours = label.partition("T")
    return day, range(int(hours[:2]), int(hours[3:]) + 1)


# A single partition, for small or append-only tables.
UNPARTITIONED = Partitioning(lambda: F.lit("all"))


def by_id_block(column: str) -> Partitioning:
    """Partition by ID range, since source IDs are sequential. Non-numeric and out-of-range IDs share one partition."""

    def block_label() -> Column:
        numeric_id = F.col(column).try_cast("bigint")
        label = F.floor(numeric_id / IDS_PER_BLOCK).cast("string")
        return F.when(numeric_id.between(0, _MAX_PLAUSIBLE_ID), label).otherwise(
            "other"
        )

    return Partitioning(block_label)


def by_day(column: str) -> Partitioning:
    """Partition by the UTC day of a date or timestamp column."""
    return Partitioning(
        lambda: F.coalesce(F.to_date(column).cast("string"), F.lit("other"))
    )


def by_hour_range(column: str) -> HourRangePartitioning:
    """Partition by UTC hour ranges of a non-null timestamp column."""
    return HourRangePartitioning(
        lambda: F.concat(
            F.to_date(column).cast("string"), F.date_format(column, "'T'HH-HH")
        ),
        column,
    )


def by_shard(column: str) -> Partitioning:
    """Hash-partition on an unordered key, such as a batch ID. Intended for narrow tables used for point lookups."""
    return Partitioning(
        lambda: F.pmod(F.xxhash64(column), F.lit(SHARDS)).cast("string")
    )
