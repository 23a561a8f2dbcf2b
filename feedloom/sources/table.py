"""Versioned Parquet tables with atomic partition overwrites.

Overwriting Parquet in place deletes the old files before the new ones are committed, so a job
that fails in between loses data. Here every write goes to a new directory and is then committed
by creating a small version file, a manifest of the active directories:

    <table>/data/revision=<number>/attempt=<random>/part=<partition>/*.parquet
    <table>/versions/<number>.json

Writes are therefore atomic for readers, and no files are ever deleted. Spark treats `revision` and `part` as
ordinary partition columns, so filters and joins on them benefit from partition pruning.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators.keyed import SortOrder, last_per_key
from feedloom.sources.buckets import read_buckets, write_buckets
from feedloom.sources.files import Folder
from feedloom.sources.partitioning import UNPARTITIONED, Partitioning

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the table first. No data is lost, and the job can be retried."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name (`layer.table`), DDL schema, unique key and storage layout.

    A `revision` column, if declared, holds the table version that wrote the row. Setting `latest_by` makes the table
    append-only and deduplicates on read, returning the latest row per key in that order; use it when no partitioning
    colocates a key's rows. `buckets` is the number of files per partition, bucketed and sorted by key. `looked_up`
    enables Bloom filters on the first key column for point lookups. `diverse` lists high-cardinality columns to write
    without dictionary encoding, since Parquet would otherwise build a dictionary per file and usually abandon it.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    partitioning: Partitioning = UNPARTITIONED
    latest_by: Callable[[], SortOrder] | None = None
    buckets: int = 0
    looked_up: bool = False
    diverse: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def file_schema(self) -> StructType:
        return StructType([field for field in self.schema if field.name != "revision"])

    def write_options(self) -> dict[str, str]:
        """Return the Parquet writer options.

        Tables used for point lookups get small row groups and Bloom filters with a false positive rate low enough
        that even probing thousands of missing keys rarely reads a row group.
        """
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in self.diverse
        }
        if not self.looked_up:
            return encoding_options
        return {
            **encoding_options,
            "parquet.block.row.count.limit": "65536",
            "parquet.page.row.count.limit": "1024",
            f"parquet.bloom.filter.enabled#{self.key[0]}": "true",
            f"parquet.bloom.filter.fpp#{self.key[0]}": "1e-6",
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.candidates.number#{self.key[0]}": "8",
        }


class Commit(NamedTuple):
    """A write committed as version `revision`. `attempt` distinguishes concurrent writers of the same version."""

    revision: int
    attempt: str

    @property
    def folder(self) -> str:
        return f"revision={self.revision}/attempt={self.attempt}"


def _version_file(version: int) -> str:
    return f"versions/{version:012d}.json"


class Table:
    """A table snapshot, pinned to the latest version when opened and advanced by its own commits.

    `on_change` is called with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_change: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.version = 0
        self._folder = Folder(spark, path)
        self._on_change = on_change
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version. Versions are contiguous, so binary search finds it without a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_version_file(version))

        step = 1
        while not is_missing(self.version + step):
            self.version, step = self.version + step, 2 * step
        self.version += bisect_left(
            range(self.version + 1, self.version + step), True, key=is_missing
        )
        manifest = (
            json.loads(self._folder.read_text(_version_file(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, int] = manifest.get("progress", {})
        self.writes = {
            name: [*map(Commit._make, commits)]
            for name, commits in manifest.get("partitions", {}).items()
        }

    @cached_property
    def data_path(self) -> str:
        """The fully qualified path of the directory containing all Parquet files."""
        return self._folder.address("data")

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return sorted(self.writes)

    def create(self) -> None:
        """Create an empty table with its schema if it does not exist."""
        if not self.version:
            self._publish({}, {})

    def scan(
        self, partitions: Iterable[str] | None = None, by_bucket: bool = False
    ) -> DataFrame:
        """Return the raw rows of the table or the given partitions, including `revision` and `part`.

        `by_bucket` uses a bucketed scan with one task per bucket, so joins and aggregations on the key avoid a shuffle.
        """
        fields = [
            f"{field.name} {field.dataType.simpleString()}"
            for field in self.spec.file_schema
        ]
        ddl = ", ".join([*fields, "revision bigint", "attempt string", "part string"])
        folders = self._relative_folders(partitions)
        if not folders:
            df = (
                self.spark.range(0)
                .limit(0)
                .selectExpr(f"CAST(NULL AS struct<{ddl}>) AS row")
                .select("row.*")
            )
        elif by_bucket and self.spec.buckets:
            df = read_buckets(
                self.spark,
                self.data_path,
                folders,
                ddl,
                self.spec.key,
                self.spec.buckets,
            )
        else:
            paths = (f"{self.data_path}/{folder}" for folder in folders)
            df = (
                self.spark.read.schema(ddl)
                .option("basePath", self.data_path)
                .parquet(*paths)
            )
        return df.drop("attempt")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the files of the others."""
        spec = self.spec
        df = self.scan(partitions, by_bucket=bool(spec.latest_by)).selectExpr(
            *spec.schema.names
        )
        return last_per_key(df, spec.key, spec.latest_by()) if spec.latest_by else df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of `df` to match the table's file schema."""
        return df.selectExpr(*self.spec.file_schema.names).to(self.spec.file_schema)

    def labelled(self, df: DataFrame, part_expr: Column | None = None) -> DataFrame:
        """Conform `df` to the file schema and add the `part` column, without shuffling."""
        return self.conform(df).withColumn(
            "part", self.spec.partitioning.unit() if part_expr is None else part_expr
        )

    def arrange(self, df: DataFrame, part_expr: Column | None = None) -> DataFrame:
        """Add the `part` column and rebalance, so that tasks don't each write a small file to every partition."""
        spec = self.spec
        with_part_df = self.labelled(df, part_expr)
        if spec.buckets:
            bucket = F.pmod(F.hash(*spec.key), F.lit(spec.buckets))
            return (
                with_part_df.withColumn("bucket", bucket)
                .hint("rebalance", "part", "bucket")
                .drop("bucket")
            )
        return (
            with_part_df
            if spec.partitioning is UNPARTITIONED
            else with_part_df.hint("rebalance", "part")
        )

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> int:
        """Atomically append `df` and return the number of rows written."""
        return self.replace([], df, progress)

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> int:
        """Atomically drop the given partitions and append `df`; return the number of rows written.

        `progress` maps a job name to the offset this write reaches, such as a micro-batch ID. It is committed
        atomically with the data, so a restarted job can tell whether the write succeeded.
        """
        return self.swap(partitions, self.arrange(df), progress)

    def swap(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> int:
        """Like `replace`, for a DataFrame that already has the `part` column and is distributed for writing."""
        spec = self.spec
        commit = Commit(self.version + 1, uuid.uuid4().hex)
        observation = Observation()
        sorted_df = df if spec.buckets else df.sortWithinPartitions("part", *spec.key)
        writer = sorted_df.observe(
            observation, F.count("*").alias("rows")
        ).write.partitionBy("part")
        writer = writer.options(**spec.write_options())
        output_path = f"{self.data_path}/{commit.folder}"
        if spec.buckets:
            write_buckets(self.spark, writer, output_path, spec.key, spec.buckets)
        else:
            writer.parquet(output_path)
        partition_commits = self._without(partitions)
        for name in self._folder.names(f"data/{commit.folder}"):
            if (partition := name.removeprefix("part=")) != name:
                partition_commits[partition] = [
                    *partition_commits.get(partition, []),
                    commit,
                ]
        self._publish(partition_commits, progress or {})
        row_count = observation.get["rows"]
        logger.info(
            "Wrote %d rows to %s, which is at version %d.",
            row_count,
            spec.name,
            self.version,
        )
        return row_count

    def drop(
        self, partitions: Iterable[str], progress: Mapping[str, int] | None = None
    ) -> None:
        """Drop the given partitions from the table."""
        self._publish(self._without(partitions), progress or {})

    def compact(self, max_writes: int = 8) -> list[str]:
        """Compact the partitions fragmented by more than `max_writes` appends and return their names.

        Compaction assigns the rows a new `revision`, so tables that rely on it to detect new rows are skipped.
        """
        if "revision" in self.spec.schema.names and not self.spec.latest_by:
            return []
        fragmented = [
            partition
            for partition in self.partitions
            if len(self.writes[partition]) > max_writes
        ]
        if fragmented:
            self.replace(fragmented, self.read(fragmented).hint("rebalance"))
        return fragmented

    def live_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the active Parquet directories of the table or the given partitions."""
        return [
            f"{self.data_path}/{folder}"
            for folder in self._relative_folders(partitions)
        ]

    def unused_folders(self) -> list[str]:
        """Return the directories of replaced or uncommitted writes, safe to delete once no job is using the table."""
        return sorted(
            {*self._folder.matching("data/revision=*/attempt=*/part=*")}
            - {*self.live_folders()}
        )

    def _relative_folders(self, partitions: Iterable[str] | None) -> list[str]:
        return [
            f"{commit.folder}/part={partition}"
            for partition in (self.partitions if partitions is None else partitions)
            for commit in self.writes.get(partition, [])
        ]

    def _without(self, partitions: Iterable[str]) -> dict[str, list[Commit]]:
        excluded = set(partitions)
        return {
            partition: commits
            for partition, commits in self.writes.items()
            if partition not in excluded
        }

    def _publish(
        self, partition_commits: dict[str, list[Commit]], progress: Mapping[str, int]
    ) -> None:
        progress = {**self.progress, **progress}
        if self.version and (partition_commits, progress) == (
            self.writes,
            self.progress,
        ):
            return
        version = self.version + 1
        manifest = {
            "version": version,
            "schema": self.spec.schema.simpleString(),
            "progress": progress,
            "partitions": partition_commits,
        }
        try:
            self._folder.create_text(_version_file(version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another job."
            ) from error
        self.version, self.writes, self.progress = version, partition_commits, progress
        if self._on_change:
            self._on_change(self)
