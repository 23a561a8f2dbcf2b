"""Convert documents to sets of hashed word shingles and count the shingles unique to each document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedloom.llm.steps import slice_text_batches, get_utf8_texts

# Shingles are compared by hashes of this width, which leaves room for a rank in a 64-bit integer. The probability
# that a collision makes the overlap of two 20,000-word texts off by one is about one in a hundred million.
HASH_BITS = 57

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text whose shingles a task sorts at once, before and after the shuffle respectively.
_SLICE_BYTES = 2 * 1024**2
_BUCKET_BYTES = 3 * 1024**2


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct hashes of all `width`-word shingles. A shorter text is hashed as a single shingle.

    A-Z are lowercased, and words are split on ASCII whitespace.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _MULTIPLIER + hashes[offset : offset + num_shingles]
    return distinct((shingles >> np.uint64(64 - HASH_BITS)).view(np.int64))


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group the columns into lists, with one row per bucket. `buckets` must be sorted in ascending order."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(starts, len(buckets)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[starts], **list_columns})


def _unpack_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy() for name in names]


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the (shingle, document id) postings of each batch slice into buckets."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = [shingle_set(text, width) for text in get_utf8_texts(batch)]
        # A shingle is keyed by its bucket plus 32 bits. A collision can only make a unique shingle look shared.
        keys = np.concatenate(shingle_sets) % (buckets << 32)
        order = np.argsort(keys)
        keys = keys[order]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingle_sets)))[
            order
        ]
        # Two postings are enough to show that a shingle is shared, so emit at most two per key.
        keep_mask = np.ones(len(keys), bool)
        keep_mask[2:] = keys[2:] != keys[:-2]
        keys = keys[keep_mask]
        yield _pack_buckets(
            keys >> 32, keys=keys.astype(np.int32), owners=doc_ids[keep_mask]
        )


def _count_unique_in_bucket(postings: pa.Table, buckets: int) -> pa.Table:
    """Count the shingles unique to each document within one bucket, and re-bucket the counts by document id."""
    keys, doc_ids = _unpack_columns(postings, "keys", "owners")
    order = np.argsort(keys)
    keys = keys[order]
    is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    doc_ids, counts = np.unique(
        doc_ids[order[is_boundary[:-1] & is_boundary[1:]]], return_counts=True
    )
    doc_buckets = (doc_ids.view(np.uint64) * _MULTIPLIER >> np.uint64(32)).view(
        np.int64
    ) % buckets
    order = np.argsort(doc_buckets, stable=True)
    return pa.Table.from_batches(
        [
            _pack_buckets(
                doc_buckets[order],
                owners=doc_ids[order],
                counts=counts[order].astype(np.int32),
            )
        ]
    )


def _sum_partial_counts(partial_counts: pa.Table) -> pa.Table:
    doc_ids, counts = _unpack_columns(partial_counts, "owners", "counts")
    unique_doc_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "private": np.bincount(inverse, counts).astype(np.int64),
        }
    )


def count_unique_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return, per `doc_id`, a close lower bound (`private`) on the number of shingles found in no other document.

    Documents with no unique shingles are omitted. A corpus has too many shingles to shuffle one row each, so they
    are packed into buckets. The number of buckets scales with the corpus, which keeps the bucket size constant.
    """
    buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BUCKET_BYTES + 1
    postings = texts.mapInArrow(
        partial(_build_postings, width=width, buckets=buckets),
        "bucket bigint, keys array<int>, owners array<bigint>",
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        lambda table: _count_unique_in_bucket(table, buckets),
        "bucket bigint, owners array<bigint>, counts array<int>",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_partial_counts, "doc_id bigint, private bigint"
    )
