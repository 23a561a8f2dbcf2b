"""Split JSON array files of any size and nesting depth into their objects, preserving the original bytes.

Spark's JSON reader can't split such a file, and it reformats numbers. This module instead reads each file in input
splits, as comma-delimited fragments. A comma outside any string separates array elements at depth 1 and object
members at depth 2. Running sums of the preceding quotes and brackets determine which case applies.

No task computes a running sum over a whole file's text. Consecutive fragments are concatenated into chunks on the map
side. Whether a chunk starts inside a string is unknown at that point, so its depth change is computed for both cases.
A running sum over those totals, one row per chunk, then gives each chunk its initial parser state.
"""

import re
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATOR = ","

# Replaces the commas between members while an element is reassembled. JSON has no unescaped control characters.
_MEMBER_DELIMITER = "\0"
_ESCAPE_PATTERN = re.compile(rb"\\[^,]")
_IS_STRUCTURAL_BYTE = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
# Added to the depth when two values have no comma between them, so the file fails the bracket balance check.
_UNBALANCED_DEPTH = 2**24

_FILE_KEY = ["file_hash", "file_check"]
_CHUNK_KEY = [*_FILE_KEY, "split", "place"]
_CHUNK_DDL = "file_hash bigint, file_check int, split bigint, place bigint"


def _find_structural_chars(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and byte values of unescaped commas, brackets and quotes, and the running quote count."""
    offsets = np.flatnonzero(
        np.frombuffer(
            _ESCAPE_PATTERN.sub(b"  ", text).translate(_IS_STRUCTURAL_BYTE), bool
        )
    )
    chars = np.frombuffer(text, np.uint8)[offsets]
    return offsets, chars, np.cumsum(chars == ord('"'))


def _depth_change(chars: np.ndarray, outside_string: np.ndarray) -> int:
    """Return the net depth change from brackets outside strings, or `_UNBALANCED_DEPTH` if a comma is missing."""
    deltas = _DEPTH_DELTAS[
        chars[outside_string & (chars != ord('"')) | (chars == ord(SEPARATOR))]
    ]
    return (
        _UNBALANCED_DEPTH
        if np.any((deltas[:-1] < 0) & (deltas[1:] > 0))
        else int(deltas.sum())
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments into one chunk per split, with its quote count and both depth changes."""
    for batch in filter(len, batches):
        is_boundary = np.any(
            [np.diff(batch[name].to_numpy()) != 0 for name in (*_FILE_KEY, "split")],
            axis=0,
        )
        starts, fragments = [0, *np.flatnonzero(is_boundary) + 1], batch[
            "text"
        ].to_numpy(zero_copy_only=False)
        chunks = [
            b"".join(fragments[start:end])
            for start, end in pairwise([*starts, len(batch)])
        ]
        totals = [
            (
                int(quote_counts[-1]),
                _depth_change(chars, quote_counts % 2 == 0),
                _depth_change(chars, quote_counts % 2 == 1),
            )
            for _, chars, quote_counts in map(_find_structural_chars, chunks)
        ]
        columns = [
            *batch.select(_CHUNK_KEY).take(starts).columns,
            pa.array(chunks),
            *map(pa.array, zip(*totals)),
        ]
        yield pa.record_batch(
            columns, [*_CHUNK_KEY, "text", "quotes", "from_outside", "from_inside"]
        )


def _split_chunk(text: bytes, initial_quotes: int, initial_depth: int) -> list[bytes]:
    """Split a chunk before each element and delimit the members. The first part continues an earlier chunk's element."""
    offsets, chars, quote_counts = _find_structural_chars(text)
    outside_string = (initial_quotes + quote_counts) % 2 == 0
    depths = initial_depth + np.cumsum(_DEPTH_DELTAS[chars] * outside_string)
    is_separator = outside_string & (chars == ord(SEPARATOR))
    buffer = np.frombuffer(text, np.uint8).copy()
    buffer[offsets[is_separator & (depths <= 2)]] = ord(_MEMBER_DELIMITER)
    text, element_starts = (
        buffer.tobytes(),
        offsets[is_separator & (depths <= 1)].tolist(),
    )
    return [text[start:end] for start, end in pairwise([0, *element_starts, len(text)])]


def _split_chunks_into_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's parts with their `number` and `is_inner` flag. Text from malformed files is discarded."""
    for batch in filter(len, batches):
        states = (
            batch.select(["text", "first_quotes", "first_depth", "is_whole"])
            .to_pydict()
            .values()
        )
        chunk_parts = [
            _split_chunk(text, quotes, depth) if is_whole else [b""]
            for text, quotes, depth, is_whole in zip(*states)
        ]
        indexed_parts = [
            (row_index, part_index, 1 < part_index < len(parts) - 1, part)
            for row_index, parts in enumerate(chunk_parts)
            for part_index, part in enumerate(parts)
        ]
        row_indices, *columns = map(pa.array, zip(*indexed_parts))
        columns = [*batch.select(_CHUNK_KEY).take(row_indices).columns, *columns]
        yield pa.record_batch(columns, [*_CHUNK_KEY, "number", "is_inner", "text"])


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _with_parser_state(chunks: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add each chunk's initial quote count and depth, and `is_whole`: whether its file's quotes and brackets balance."""
    depth_change = F.expr("IF(first_quotes % 2 = 0, from_outside, from_inside)")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_whole = (F.sum(depth_change).over(unbounded_window) == 0) & (
        F.sum("quotes").over(unbounded_window) % 2 == 0
    )
    states = (
        chunks.drop("text")
        .withColumn(
            "first_quotes", _exclusive_running_sum(F.col("quotes"), file_window)
        )
        .withColumns(
            {
                "first_depth": _exclusive_running_sum(depth_change, file_window),
                "is_whole": is_whole,
            }
        )
    )
    return chunks.select(*_CHUNK_KEY, "text").join(states, _CHUNK_KEY)


def parse_array_objects(fragments: DataFrame) -> DataFrame:
    """Return one row per array element in each file, with its 0-based `position` and the raw text of its `members`.

    `fragments` is a text scan that uses `SEPARATOR` as the line separator, and must still be in scan order. It has each
    fragment's `text`, the offset of its `split`, and other columns that identify the file, which are passed through.
    Non-object elements have null members. A file with unbalanced quotes or brackets yields one row with null members.
    """
    # A path is much longer than a fragment, so key the fragments by two hashes of the file columns instead.
    file_columns = fragments.drop("text", "split").columns
    file_hashes = dict(
        zip(_FILE_KEY, (F.xxhash64(*file_columns), F.hash(*file_columns)))
    )
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("split", "place")
    text = F.concat(F.lit(SEPARATOR), "text").cast("binary")
    chunks = materialize(
        fragments.withColumns(
            {**file_hashes, "place": F.monotonically_increasing_id(), "text": text}
        )
        .select(*_CHUNK_KEY, "text")
        .mapInArrow(
            _build_chunks,
            f"{_CHUNK_DDL}, text binary, quotes bigint, from_outside bigint, from_inside bigint",
        )
    )
    parts = materialize(
        _with_parser_state(chunks, file_window).mapInArrow(
            _split_chunks_into_parts,
            f"{_CHUNK_DDL}, number bigint, is_inner boolean, text binary",
        )
    )
    element_counts = parts.groupBy(*_CHUNK_KEY).agg(F.max("number").alias("begun"))
    element_offsets = element_counts.select(
        *_CHUNK_KEY,
        _exclusive_running_sum(F.col("begun"), file_window).alias("earlier"),
    )
    chunk_metadata = materialize(
        element_offsets.join(
            fragments.select(*file_columns).distinct().withColumns(file_hashes),
            _FILE_KEY,
        )
    )
    positioned_parts = parts.join(chunk_metadata, _CHUNK_KEY).withColumns(
        {
            "position": F.expr("greatest(earlier + number - 1, 0)"),
            "text": F.col("text").cast("string"),
        }
    )
    # An inner part is a complete element. Only parts at a chunk boundary can share a position with another part.
    ordered_text = F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("split", "place", "text")))["text"]
    )
    boundary_elements = (
        positioned_parts.filter("NOT is_inner")
        .groupBy(*file_columns, "position")
        .agg(ordered_text.alias("text"))
    )
    elements = (
        positioned_parts.filter("is_inner")
        .select(*boundary_elements.columns)
        .union(boundary_elements)
    )

    def extract_object_body(prefix_pattern: str) -> Column:
        pattern = (
            rf"(?s)\A{_MEMBER_DELIMITER}\s*+{prefix_pattern}\{{(.*)\}}\s*+\]?\s*+\z"
        )
        return F.get(F.regexp_extract_all("text", F.lit(pattern)), 0)

    body = F.when(F.col("position") == 0, extract_object_body(r"\[\s*+")).otherwise(
        extract_object_body("")
    )
    return elements.select(
        *file_columns, "position", F.split(body, _MEMBER_DELIMITER).alias("members")
    )
