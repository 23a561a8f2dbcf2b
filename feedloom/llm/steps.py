"""Helpers for running an operator's steps with bounded disk and memory usage."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as the step finishes, for the duration of the context.

    Steps materialize their output as tables in the shared scratch directory, so the shuffle files are never reread.
    If left to the garbage collector, they would accumulate to several times the size of the corpus.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `max_bytes` of `text`. A longer text is never split."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return a batch's `text` column as UTF-8 bytes."""
    return batch["text"].cast(pa.binary()).to_pylist()


def list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. `rows` must not be empty."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))
