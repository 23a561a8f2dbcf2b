"""Helpers for running streaming jobs and replaying stored tables as streams."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom.operators.frames import materialize, split_into_ranges
from feedloom.session import new_scratch_path
from feedloom.sources.dataset import Dataset
from feedloom.streaming.windows import WindowWriter
from feedloom.warehouse import Warehouse


class Assembled(NamedTuple):
    """A source stream, `parts`, with a batch-only transformation, `assemble`, to apply to each micro-batch."""

    parts: DataFrame
    assemble: Callable[[DataFrame], DataFrame]


Stream = DataFrame | Assembled


def foreach_batch_writer(
    stream: Stream,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each micro-batch and its ID, resuming from the checkpoint `name`."""
    if isinstance(stream, Assembled):
        source_df, transform = stream
        return foreach_batch_writer(
            source_df,
            warehouse,
            name,
            lambda df, batch_id: batch_fn(materialize(transform(df)), batch_id),
        )
    return stream.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(name)
    ).foreachBatch(batch_fn)


def run_to_completion(*writers: DataStreamWriter) -> None:
    """Run streaming jobs concurrently until all available input is processed, then flush any open windows."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for writer in writers:
        if isinstance(writer, WindowWriter):
            writer.store_open_windows()


def replay(
    dataset: Dataset, table_name: str, num_batches: int, *columns: str
) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, to backfill a new job.

    Reads only the given columns, or all columns if none are given. A file source cannot split a file across
    micro-batches, so a table with too few files is first copied into enough smaller ones.
    """
    df = dataset.read(table_name).select(*columns or "*")
    path = dataset.path(table_name)
    num_files = len(df.inputFiles())
    if num_files < num_batches or num_files == 1:
        path = new_scratch_path(dataset.spark, table_name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        num_files = len(dataset.spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = dataset.spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", max(math.ceil(num_files / num_batches), 1)
    ).parquet(path)


def replay_in_order(
    dataset: Dataset, table_name: str, order_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Replay a stored table in order, appending the next range of `order_col` to the stream before each yield."""
    df = dataset.read(table_name)
    path = new_scratch_path(dataset.spark, table_name)
    for range_df in split_into_ranges(df, F.col(order_col), num_batches):
        range_df.write.mode("append").option(
            "parquet.enable.dictionary", "false"
        ).parquet(path)
        yield dataset.spark.readStream.schema(df.schema).parquet(path)
