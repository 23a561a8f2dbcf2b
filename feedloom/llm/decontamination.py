"""Detect and remove benchmark passages in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is looked up
map-side and each hash match is verified word by word, so only true matches are shuffled.
A benchmark too large for a single broadcast is sharded, and the corpus is scanned once per shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    select_texts,
    exclude_docs,
)
from feedloom.operators.frames import materialize, materialize_and_measure, union_all

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 1024**2

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Per-window overhead in a broadcast table, excluding the words and item ids.
_ENTRY_BYTES = 96


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATOR_CHARS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as `words`, with the `item_ids` that contain it."""
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item_id"),
            _words(F.col("text")).alias("words"),
        )
        .filter("item_id IS NOT NULL AND size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
        )
        .groupBy(F.slice("words", "start", window_words).alias("words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _match_windows(
    texts: DataFrame, windows: DataFrame, min_window_words: int
) -> DataFrame:
    """Return one row per window occurrence, and at least one row per document."""
    # Windows vary in length, so a prefix hash determines which lengths to look up at each position.
    prefixes = windows.selectExpr(
        f"xxhash64(slice(words, 1, {min_window_words})) AS opening",
        "size(words) AS length",
    ).distinct()
    hashed_windows = windows.selectExpr(
        "xxhash64(words) AS hash",
        "concat_ws(' ', string(size(words)), words) AS phrase",
        "item_ids",
    )
    window = F.slice("words", "start", "length")
    # Verify the length too, or a window truncated at the end of the document could match a shorter one.
    # An equality predicate would become part of the join key and be computed for every window.
    is_verified = F.array_contains(
        F.array("phrase"), F.concat_ws(" ", F.col("length").cast("string"), window)
    )
    return (
        texts.select("doc_id", _words(F.col("text")).alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {min_window_words} + 1, 1))) AS start",
        )
        .join(
            F.broadcast(prefixes),
            F.xxhash64(F.slice("words", "start", min_window_words)) == F.col("opening"),
            "left",
        )
        .join(
            F.broadcast(hashed_windows),
            (F.xxhash64(window) == F.col("hash")) & is_verified,
            "left",
        )
        .filter("start = 1 OR item_ids IS NOT NULL")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "IF(item_ids IS NULL, NULL, sequence(start - 1, start + length - 2)) AS hit",
            "item_ids",
        )
    )


def _to_consecutive_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into half-open (`start`, `end`) ranges."""
    range_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        range_starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    windows, metrics = materialize_and_measure(
        _build_benchmark_windows(benchmark, window_words),
        shortest=F.min(F.size("words")),
        bytes=F.sum(
            F.octet_length(F.concat_ws(" ", "words", "item_ids")) + _ENTRY_BYTES
        ),
    )
    num_shards = (metrics["bytes"] or 0) // max_broadcast_bytes + 1
    shard_matches = [
        _match_windows(
            select_texts(docs),
            windows.filter(f"pmod(xxhash64(words), {num_shards}) = {shard}"),
            metrics["shortest"] or 1,
        )
        for shard in range(num_shards)
    ]
    return (
        # Materialize the scans sequentially so that executors hold only one shard at a time.
        union_all(map(materialize, shard_matches))
        .groupBy("doc_id")
        .agg(
            F.expr("CAST(max(n_words) AS bigint) AS n_words"),
            F.expr("sort_array(array_distinct(flatten(collect_list(hit)))) AS hit"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("hit").cast("long").alias("n_hit"),
            _to_consecutive_ranges(F.col("hit")).alias("spans"),
            "item_ids",
            (F.size("hit") > 0).alias("contaminated"),
        )
    )


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find n-gram overlap between documents and the `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Returns one row per document
    with `doc_id`, `n_words`, `n_hit` (the number of words covered by a matching window), their `spans` (zero-based
    word offsets, end exclusive), the matched `item_ids` as sorted strings, and `contaminated`.

    Null and empty texts have no words, and long texts are not truncated. Items with a null id or no words are
    ignored, and duplicate items count once. Rows with a null `doc_id` are dropped and the rest are deduplicated
    by id (see `deduplicate_by_id`). An empty benchmark flags no documents, and empty `docs` returns no rows.
    """
    return _compute_overlap(
        deduplicate_by_id(select_texts(docs)),
        benchmark,
        window_words,
        max_broadcast_bytes,
    )


def drop_contaminated(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_overlap`. The result is deduplicated by id and keeps all columns."""
    return exclude_docs(deduplicate_by_id(docs), overlap.filter("contaminated"))


def remove_spans(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, removing the words matched by `find_overlap` and their trailing separators."""
    # Segment 0 is the text before the first word; segment n + 1 is word n with its trailing separators.
    segments = F.concat(
        F.array(F.regexp_extract("text", f"^[{_SEPARATOR_CHARS}]*", 0)),
        F.regexp_extract_all(
            "text", F.lit(f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*"), 0
        ),
    )
    unmatched_segments = F.zip_with(
        F.array_prepend("spans.end", -1),
        F.array_append("spans.start", F.size("pieces") - 1),
        lambda start, end: F.slice("pieces", start + 2, end - start),
    )
    return (
        deduplicate_by_id(select_texts(docs))
        .join(
            overlap.filter("contaminated").select("doc_id", "spans"), "doc_id", "left"
        )
        .withColumn("pieces", F.when(F.col("spans").isNotNull(), segments))
        .select(
            "doc_id",
            F.coalesce(F.array_join(F.flatten(unmatched_segments), ""), "text").alias(
                "text"
            ),
        )
    )
