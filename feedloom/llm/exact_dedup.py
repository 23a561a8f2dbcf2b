"""Exact deduplication by Karp-Miller-Rosenberg block labeling. Hash collisions cannot affect the result.

Texts are split into fixed-size blocks. The blocks are sorted and numbered, so two blocks get the same
label if and only if they are equal. Adjacent labels are then paired and the pairs relabeled, halving each
document's length per pass, until a single label identifies the whole text.

A symbol (a block or pair) that occurs only once proves its document is unique, so it is dropped unlabeled.
Symbol counts are pre-aggregated before the shuffle, so a frequent symbol is only a skewed join key.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    select_texts,
    exclude_docs,
)
from feedloom.llm.steps import short_lived_shuffles
from feedloom.operators.frames import materialize, materialize_and_measure, union_all
from feedloom.operators.keyed import join_aggregate

BLOCK_BYTES = 1024


def _normalize_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", ascii_lower(F.col("text")).alias("normalized")
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each document into `width` symbols indexed by `position`. An empty text yields one empty block."""
    return (
        _normalize_texts(docs)
        .selectExpr("doc_id", "CAST(normalized AS binary) AS data")
        .selectExpr(
            "*",
            f"CAST(greatest(ceil(length(data) / {block_bytes}), 1) AS int) AS width",
        )
        .selectExpr("*", "explode(sequence(0, width - 1)) AS position")
        .withColumn(
            "symbol",
            F.expr(f"substr(data, position * {block_bytes} + 1, {block_bytes})"),
        )
        .drop("data")
    )


def _label_repeated_symbols(symbols: DataFrame) -> DataFrame:
    """Assign an integer label (`name`) to each symbol that occurs more than once, and drop the rest."""
    repeated = (
        symbols.groupBy("symbol")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("symbol")
    )
    # Generated ids depend on the partitioning. Materialize them so they are stable across task retries.
    labels = materialize(
        repeated.select("symbol", F.monotonically_increasing_id().alias("name"))
    )
    return symbols.join(labels, "symbol")


def _pair_adjacent_labels(labeled_symbols: DataFrame) -> DataFrame:
    """Combine adjacent labels into one symbol, unless either was dropped. `whole` marks single-label documents."""
    return (
        labeled_symbols.groupBy(
            "doc_id", "width", F.shiftright("position", 1).alias("position")
        )
        .agg(
            F.expr("max(name) FILTER (WHERE position % 2 = 0) AS first"),
            F.expr("max(name) FILTER (WHERE position % 2 = 1) AS second"),
        )
        .filter(
            "first IS NOT NULL AND (second IS NOT NULL OR position * 2 + 1 = width)"
        )
        .selectExpr(
            "doc_id",
            "width = 1 AS whole",
            "shiftright(width + 1, 1) AS width",
            "position",
            "struct(first, coalesce(second, -1) AS second) AS symbol",
        )
    )


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return `doc_id`, `keep_id` and `group_size` for each document that has a duplicate."""
    symbols = _split_into_blocks(docs, block_bytes)
    labels_by_level = []
    with short_lived_shuffles(docs.sparkSession):
        for level in count():
            pairs, metrics = materialize_and_measure(
                _pair_adjacent_labels(_label_repeated_symbols(symbols)),
                open=F.count_if(~F.col("whole")),
            )
            labels_by_level.append(
                pairs.filter("whole").selectExpr(
                    "doc_id", f"{level} AS level", "symbol.first AS name"
                )
            )
            if not metrics["open"]:
                break
            symbols = pairs.filter("NOT whole")
    doc_labels = union_all(labels_by_level)
    groups = doc_labels.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_aggregate(doc_labels, groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size"
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z, marking each group's largest id as kept.

    Returns one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, a digest of
    the lowercased text that, unlike a label, is comparable across runs. Null and empty texts form one group.
    Rows with a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_id`). Empty input
    returns no rows. Texts may be of any length; the number of passes is logarithmic in the length of the
    longest duplicate.
    """
    docs = deduplicate_by_id(select_texts(docs))
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        _normalize_texts(docs)
        .withColumn("text_sha256", F.sha2("normalized", 256))
        .join(_find_duplicate_groups(docs, block_bytes), "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, deduplicated by id and with all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_docs(
        docs, _find_duplicate_groups(docs, block_bytes).filter("doc_id != keep_id")
    )
