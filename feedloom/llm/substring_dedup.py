"""Substring deduplication: remove passages that occur in an earlier document, using content-defined chunking.

1. Split each text at the local minima of a rolling gear hash. Cut points depend only on the surrounding bytes, so a
   passage is chunked the same way regardless of its offset or of what is inserted before it.
2. Deduplicate chunks by digest. Each points to its offset in its source document (`holder`), the first to contain it.
3. Group chunks that are consecutive in both documents into runs. Extend each run into the partially matching chunks
   at its boundaries by comparing it with the source text, and remove it if it then has enough words.
4. Run an exact pass over what runs can't resolve: their boundaries, where another document may match further, and
   word sequences that contain no whole chunk. These word windows are matched by their own digests, unless they
   contain a chunk that is unique to the document.

Digests and offsets are aggregated before the shuffle, so a passage shared by many documents is only a skewed join
key, and its source text is looked up once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedloom.llm.corpus import deduplicate_by_id, select_texts
from feedloom.llm.steps import (
    list_array,
    short_lived_shuffles,
    slice_text_batches,
    get_utf8_texts,
)
from feedloom.operators.frames import materialize

MIN_WORDS = 50
# A cut point has the minimum hash within this many bytes, so chunks are longer than this, and twice as long on average.
CUT_RADIUS = 20

_SLICE_BYTES = 2 * 1024**2
# A pseudorandom value for each possible byte.
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
# Rolling hash window size: a byte no longer affects the hash after this many shifts.
_HASHED_BYTES = 16
# Maximum extension of a run, in multiples of the cut radius. Few chunks are that long.
_CONTEXT_REACH = 8
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def compute_gear_hashes(text: bytes) -> np.ndarray:
    """Compute the rolling hash `2 * previous + gear[byte]` at every byte, vectorized by doubling the window size."""
    hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def find_cut_points(text: bytes, radius: int = CUT_RADIUS) -> list[int]:
    """Return each chunk's start offset followed by the last chunk's end offset, or an empty list for empty text."""
    hashes = compute_gear_hashes(text)
    if len(text) <= 2 * radius:
        return [0, len(text)] if text else []
    rolling_min, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    center_hashes = hashes[radius:-radius]
    is_local_min = (center_hashes <= rolling_min[: -radius - 1]) & (
        center_hashes <= rolling_min[radius + 1 :]
    )
    cuts = [0]
    # Text that repeats a short pattern ties at every repetition, so keep only cuts more than `radius` apart.
    for cut in (np.flatnonzero(is_local_min) + radius + 1).tolist():
        if cut - cuts[-1] > radius:
            cuts.append(cut)
    return [*cuts, len(text)]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        starts = []
        ends = []
        digests = []
        chunk_counts = []
        for text in get_utf8_texts(batch):
            cuts = find_cut_points(text, radius)
            starts += cuts[:-1]
            ends += cuts[1:]
            digests += [
                xxh3_64_intdigest(text[start:end]) for start, end in pairwise(cuts)
            ]
            chunk_counts.append(len(cuts[1:]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                ),
                "start": np.array(starts, np.int32),
                "end": np.array(ends, np.int32),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def chunk_texts(docs: DataFrame, radius: int = CUT_RADIUS) -> DataFrame:
    """Return one row per chunk: `doc_id`, `start` and `end` as UTF-8 byte offsets, and a 64-bit `digest`."""
    schema = "doc_id bigint, start int, end int, digest bigint"
    return select_texts(docs).mapInArrow(partial(_chunk_batches, radius=radius), schema)


def _find_shared_chunks(texts: DataFrame, radius: int) -> DataFrame:
    """Return each document's sorted `shared` chunks, with their source (`holder`) and offset delta (`shift`)."""
    chunks = chunk_texts(texts, radius)
    sources = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("holder"),
        F.min_by("start", "doc_id").alias("held_at"),
        F.max("doc_id").alias("last"),
    )
    chunk = F.expr("struct(start, end, holder, held_at - start AS shift)")
    return (
        chunks.join(materialize(sources.filter("last > holder").drop("last")), "digest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("shared"))
    )


def _find_chunk_runs(shared_chunks: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive chunks that are also consecutive in one earlier document (`holder`)."""
    chunks = F.col("shared")

    def is_run_boundary(left: Column, right: Column) -> Column:
        same_source = (left["holder"] == right["holder"]) & (
            left["shift"] == right["shift"]
        )
        return ~((left["end"] == right["start"]) & same_source).eqNullSafe(True)

    first_chunks = F.filter(
        chunks, lambda chunk, i: is_run_boundary(F.get(chunks, i - 1), chunk)
    )
    last_chunks = F.filter(
        chunks, lambda chunk, i: is_run_boundary(chunk, F.get(chunks, i + 1))
    )
    runs = F.zip_with(
        first_chunks,
        last_chunks,
        lambda first, last: first.withField("end", last["end"]),
    )
    return shared_chunks.select("doc_id", F.inline(runs)).filter("holder != doc_id")


def _get_run_boundaries(
    runs: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return each document's run boundaries (`edges`), with up to `context_bytes` of adjacent source text (`beyond`).

    Boundaries are sorted by `holder`, `shift` and `start`. The source text is padded with a space at both ends.
    """
    join_keys = ["holder", "is_end", "at"]
    edges = runs.selectExpr(
        "*", "stack(2, false, start + shift, true, end + shift) AS (is_end, at)"
    )
    lookups = edges.groupBy("holder").agg(
        F.collect_set(F.struct("is_end", "at")).alias("asked")
    )
    before_expr = f"substr(padded, greatest(edge.at + 2 - {context_bytes}, 1), least(edge.at + 1, {context_bytes}))"
    context_expr = (
        f"IF(edge.is_end, substr(padded, edge.at + 2, {context_bytes}), {before_expr})"
    )
    contexts = materialize(
        texts.withColumnRenamed("doc_id", "holder")
        .join(lookups.hint("shuffle_hash"), "holder")
        .selectExpr("holder", "asked", "binary(concat(' ', text, ' ')) AS padded")
        .selectExpr(
            "holder",
            f"inline(transform(asked, edge -> struct(edge.is_end, edge.at, {context_expr})))",
        )
        .toDF(*join_keys, "beyond")
    )
    edge = F.struct("holder", "shift", "start", "end", "is_end", "beyond")
    return (
        edges.join(contexts, join_keys)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )


def _agreement(text: bytes, source_text: bytes) -> int:
    """Return the common prefix length, minus one if the source's word may continue, to exclude a partial word match."""
    length = len(commonprefix([text, source_text]))
    return length if source_text[length : length + 1].isspace() else length - 1


def _extend_runs(text: bytes, edges: list[dict]) -> list[tuple[int, int]]:
    """Extend each run to the byte range that matches its source, merging runs that touch in both documents."""
    spans, last_source = [], None
    for start_edge, end_edge in zip(edges[::2], edges[1::2]):
        start = start_edge["start"]
        end = start_edge["end"]
        before = start_edge["beyond"]
        after = end_edge["beyond"]
        start -= _agreement(
            text[max(start - len(before), 0) : start][::-1], before[::-1]
        )
        end += _agreement(text[end : end + len(after)], after)
        source = start_edge["holder"], start_edge["shift"]
        if source == last_source and start <= spans[-1][1]:
            prev_start, prev_end = spans.pop()
            start = min(start, prev_start)
            end = max(end, prev_end)
        spans.append((start, end))
        last_source = source
    return spans


def _find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each range of consecutive true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    (transitions,) = (padded[1:] != padded[:-1]).nonzero()
    return transitions[::2], transitions[1::2]


def _find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return _find_true_ranges(np.frombuffer(text.translate(_IS_WORD_BYTE), bool))


def _find_unique_ranges(
    text: bytes, cuts: list[int], shared_starts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of ranges unique to this text: unshared chunks plus the bytes their cuts depend on."""
    offsets = np.array(cuts)
    hashes = compute_gear_hashes(text)
    is_shared = np.zeros(len(cuts), bool)
    is_shared[offsets.searchsorted(shared_starts)] = True
    starts, ends = offsets[1:-2], offsets[2:-1]
    # A cut that ties with a preceding hash depends on earlier cuts, so another document may be chunked differently.
    is_strict_min = (
        hashes[starts[:, None] - np.arange(2, radius + 2)] > hashes[starts - 1, None]
    ).all(axis=1)
    is_unique = is_strict_min & ~is_shared[1:-2]
    return starts[is_unique] - radius - _HASHED_BYTES, ends[is_unique] + radius


def _resolve_text_passages(
    text: bytes,
    shared_starts: np.ndarray,
    edges: list[dict],
    min_words: int,
    radius: int,
) -> tuple:
    """Return the chunk count, duplicate passage bounds, and unresolved windows' word indices, lengths and digests."""
    cuts, (starts, ends) = find_cut_points(text, radius), _find_word_bounds(text)
    ends = ends[min_words - 1 :]
    starts = starts[: len(ends)]
    is_unresolved = np.ones(len(starts), bool)
    bounds = []
    for start, end in _extend_runs(text, edges):
        start_idx = starts.searchsorted(start)
        end_idx = ends.searchsorted(end, "right")
        if start_idx < end_idx:
            bounds += [start_idx, end_idx + min_words - 1]
            # These windows needn't be emitted for later documents either, since the source document contains them.
            is_unresolved[start_idx:end_idx] = False
    if is_unresolved.any():
        unique_starts, unique_ends = _find_unique_ranges(
            text, cuts, shared_starts, radius
        )
        is_unresolved &= (
            np.append(unique_ends, len(text) + 1)[unique_starts.searchsorted(starts)]
            > ends
        )
    word_idx = np.flatnonzero(is_unresolved).astype(np.int32)
    digests = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts[word_idx].tolist(), ends[word_idx].tolist())
    ]
    lengths = (ends[word_idx] - starts[word_idx]).astype(np.int32)
    return (
        len(cuts[1:]),
        np.array(bounds, np.int32),
        word_idx,
        lengths,
        np.array(digests, np.uint64).view(np.int64),
    )


def _resolve_passage_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shared_starts = (
            batch["shared_starts"].fill_null([]).to_numpy(zero_copy_only=False)
        )
        rows = zip(get_utf8_texts(batch), shared_starts, batch["edges"].to_pylist())
        results = (
            _resolve_text_passages(text, starts, edges or [], min_words, radius)
            for text, starts, edges in rows
        )
        chunk_counts, *list_columns = zip(*results)
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(chunk_counts, pa.int64()),
                batch["repeated"].fill_null(0),
                *map(list_array, list_columns),
            ],
            [
                "doc_id",
                "n_chunks",
                "n_repeated_chunks",
                "bounds",
                "word",
                "length",
                "digest",
            ],
        )


def _resolve_passages_by_chunks(
    texts: DataFrame, min_words: int, radius: int
) -> DataFrame:
    """Return each document's chunk counts, duplicate passages and unresolved windows (`word`, `length`, `digest`).

    `bounds` is a flat list of word indices, alternating between a passage's start and its exclusive end.
    """
    shared_chunks = materialize(_find_shared_chunks(texts, radius))
    # Shorter runs are mostly common phrases. The few that belong to a duplicate passage are left to the exact pass.
    runs = _find_chunk_runs(shared_chunks).filter(
        F.col("end") - F.col("start") >= 2 * min_words
    )
    edges = materialize(_get_run_boundaries(runs, texts, _CONTEXT_REACH * radius))
    chunk_stats = shared_chunks.selectExpr(
        "doc_id",
        "shared.start AS shared_starts",
        "bigint(size(array_remove(shared.holder, doc_id))) AS repeated",
    )
    return materialize(
        _join_to_texts(texts, chunk_stats, edges).mapInArrow(
            partial(_resolve_passage_batches, min_words=min_words, radius=radius),
            "doc_id bigint, n_chunks bigint, n_repeated_chunks bigint, bounds array<int>, "
            "word array<int>, length array<int>, digest array<bigint>",
        )
    )


def _join_to_texts(texts: DataFrame, *per_document_dfs: DataFrame) -> DataFrame:
    # Offset arrays compress so well that file sizes understate their in-memory size, so they must not be broadcast.
    for df in per_document_dfs:
        texts = texts.join(df.hint("shuffle_hash"), "doc_id", "left")
    return texts


def _find_duplicate_windows(resolved: DataFrame) -> DataFrame:
    """Return, per document, the start word indices (`known`) of unresolved windows found in an earlier document."""
    windows = resolved.selectExpr("doc_id", "inline(arrays_zip(word, length, digest))")
    join_keys = ["digest", "length"]
    sources = windows.groupBy(*join_keys).agg(
        F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")
    )
    duplicates = windows.join(
        materialize(sources.filter("last > holder").drop("last")), join_keys
    ).filter("doc_id != holder")
    return duplicates.groupBy("doc_id").agg(F.collect_list("word").alias("known"))


def _merge_word_ranges(
    text: bytes, bounds: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Merge overlapping or adjacent word ranges and yield the byte start, byte end and word count of each result."""
    starts, ends = _find_word_bounds(text)
    start_counts, end_counts = (
        np.bincount(bounds[offset::2], minlength=len(starts) + 1) for offset in (0, 1)
    )
    for start_idx, end_idx in zip(
        *_find_true_ranges((start_counts - end_counts).cumsum() > 0)
    ):
        yield int(starts[start_idx]), int(ends[end_idx - 1]), int(end_idx - start_idx)


def _remove_passage_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        deduped_texts, spans, removed_counts = [], [], []
        for text, bounds, window_starts in zip(
            get_utf8_texts(batch),
            batch["bounds"].to_pylist(),
            batch["known"].to_pylist(),
        ):
            bounds += [
                bound
                for word_idx in window_starts or []
                for bound in (word_idx, word_idx + min_words)
            ]
            passages = list(_merge_word_ranges(text, bounds)) if bounds else []
            cuts = [
                0,
                *(cut for start, end, _ in passages for cut in (start, end)),
                len(text),
            ]
            deduped_texts.append(
                b"".join(text[start:end] for start, end in zip(cuts[::2], cuts[1::2]))
            )
            spans.append([(start, end) for start, end, _ in passages])
            removed_counts.append(sum(word_count for _, _, word_count in passages))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "removed_words": pa.array(removed_counts, pa.int64()),
                "spans": pa.array(spans, span_type),
                "text": pa.array(deduped_texts, pa.binary()).cast(pa.string()),
                "n_chunks": batch["n_chunks"],
                "n_repeated_chunks": batch["n_repeated_chunks"],
            }
        )


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    radius: int = CUT_RADIUS,
    exact: bool = True,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs byte for byte in a document with a smaller id.

    Returns one row per document: `doc_id`, `removed_words`, the removed `spans` (UTF-8 byte offsets, end exclusive),
    the remaining `text`, `n_chunks` and `n_repeated_chunks` (those found in an earlier document). Words are separated
    by ASCII whitespace, and repetition within a document is kept. `radius` controls chunk size and does not affect
    what is removed. With `exact=False`, the exact pass is skipped and only chunk runs are used, which may miss
    duplicates but gives no false positives.

    Null and empty texts are returned as empty strings, and long texts are not truncated. Rows with a null id are
    dropped, rows with the same id are deduplicated (see `deduplicate_by_id`), and other columns are ignored. Empty
    input gives empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))
    min_words = max(min_words, 1)
    with short_lived_shuffles(docs.sparkSession):
        resolved = _resolve_passages_by_chunks(texts, min_words, radius)
        duplicate_windows = materialize(
            _find_duplicate_windows(resolved if exact else resolved.limit(0))
        )
    return _join_to_texts(
        texts, resolved.drop("word", "length", "digest"), duplicate_windows
    ).mapInArrow(
        partial(_remove_passage_batches, min_words=min_words),
        "doc_id bigint, removed_words bigint, spans array<struct<start: int, end: int>>, text string, "
        "n_chunks bigint, n_repeated_chunks bigint",
    )
