"""Read and write bucketed, sorted Parquet without a permanent catalog table.

Spark can join and aggregate on the bucket key without a shuffle, but it only gets bucketing metadata from the
catalog. Each read and write therefore registers a short-lived table. It is external, so dropping it keeps the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feedloom.functions.text import sql_literal


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"feedloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    key_columns: Sequence[str],
    count: int,
) -> None:
    """Write bucketed Parquet to a new folder. Each task writes one sorted file per non-empty bucket."""
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(count, *key_columns).sortBy(*key_columns).saveAsTable(
            table_name, format="parquet", path=folder
        )


def read_buckets(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    ddl: str,
    key_columns: Sequence[str],
    count: int,
) -> DataFrame:
    """Read the given subfolders of `root`, written by `write_buckets`, as a bucketed table."""
    columns_sql = ", ".join(key_columns)
    path_glob = f"{root}/{{{','.join(folders)}}}"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet "
            f"OPTIONS (path {sql_literal(path_glob)}, basePath {sql_literal(root)}) "
            f"CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) INTO {count} BUCKETS"
        )
        return spark.table(table_name)
