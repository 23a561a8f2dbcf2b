"""Exact Jaccard similarity self-join on word shingle sets, using prefix trees.

1. Documents with too many corpus-unique shingles can't reach the threshold and are pruned. The rest are
   deduplicated to one representative per distinct set.
2. Shingles are ordered globally, rarest first. Each set becomes a path in that order, and similar sets
   must share a shingle in the prefixes of their paths (prefix filtering).
3. Paths with similar prefixes form a candidate group (`crowd`) and are indexed in prefix trees of bounded size.
   A set probes the trees that have one of its prefix shingles near the root, and is sent to each of them once.
4. Probe sets traverse a tree together. They share the overlap counted along an edge, and skip a subtree when the
   remaining path is too short (see `prefix_tree`). Tasks emit a spanning forest and link counts, never all pairs.

All-pairs comparison would be quadratic in a large cluster of near duplicates. A few sampled pivots are therefore
compared with the whole cluster first, which connects most of it. Only sets still outside the largest component
are then compared with all others; the skipped pairs are already in the same component. Counting links still
requires every comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedloom.llm.corpus import deduplicate_by_id, select_texts, exclude_docs
from feedloom.llm.prefix_tree import PrefixTree
from feedloom.llm.shingles import (
    HASH_BITS,
    distinct,
    count_unique_shingles,
    shingle_set,
)
from feedloom.llm.steps import (
    list_array,
    short_lived_shuffles,
    slice_text_batches,
    get_utf8_texts,
)
from feedloom.operators.frames import materialize, materialize_and_measure
from feedloom.operators.graphs import connected_components
from feedloom.operators.keyed import join_aggregate

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SHINGLES_PER_TREE = 400_000

_SLICE_BYTES = 1024**2
# Fixed cost that each set adds to a task, measured in shingles.
_SET_OVERHEAD = 100
_SCOUTS = 32


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set `size`, plus its `shingles` and their `digest` if enough are shared to match."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        sets = [shingle_set(text, width) for text in get_utf8_texts(batch)]
        sizes = np.array([len(shingles) for shingles in sets])
        can_link = (sizes > 0) & (
            100 * (sizes - batch["private"].fill_null(0).to_numpy()) >= percent * sizes
        )
        sets = [
            shingles if keep else shingles[:0] for shingles, keep in zip(sets, can_link)
        ]
        digests = pa.array(
            [xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": digests,
                "shingles": list_array(sets),
            }
        )


def _paths(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return each representative with its `path`: its shared shingles, sorted in the global order."""
    postings = sets.join(representatives, "doc_id", "left_semi").select(
        "doc_id", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    sort_key = F.shiftleft(F.ceil(F.log2("count")), HASH_BITS) + F.col("shingle")
    return (
        join_aggregate(postings, frequencies, ["shingle"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("path"))
        .join(representatives.drop("digest"), "doc_id")
        .withColumn("load", F.size("path") + _SET_OVERHEAD)
    )


def _prefix_shingles(paths: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Explode each path's prefix. Any set sharing the given fraction of its shingles contains a prefix shingle."""
    prefix_length = F.expr(
        f"size(path) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1"
    )
    prefix = F.slice("path", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
    return paths.select("doc_id", "load", F.explode(prefix).alias("shingle"))


def _assign_candidate_groups(paths: DataFrame, percent: int) -> DataFrame:
    """Assign sets to candidate groups (`crowd`), either as indexed sets (`stored`) or as probes.

    A set is indexed in the group keyed by its most frequent prefix shingle. Every similar pair is compared in
    exactly one group.
    """
    # The larger set of a pair is the probe. The indexed set must then share a larger fraction, so its prefix is shorter.
    index_prefixes = _prefix_shingles(paths, 2 * percent, 100 + percent)
    indexed = materialize(
        join_aggregate(
            index_prefixes, index_prefixes.groupBy("shingle").count(), ["shingle"]
        )
        .groupBy("doc_id", "load")
        .agg(F.max(F.struct("count", "shingle"))["shingle"].alias("crowd"))
    )
    shingle_to_group = (
        index_prefixes.join(indexed, "doc_id").select("shingle", "crowd").distinct()
    )
    probes = (
        _prefix_shingles(paths, percent, 100)
        .join(shingle_to_group, "shingle")
        .drop("shingle")
        .distinct()
    )
    return materialize(
        indexed.withColumn("stored", F.lit(True)).unionByName(
            probes.withColumn("stored", F.lit(False))
        )
    )


def _filter_candidate_groups(crowds: DataFrame, is_selected: Column) -> DataFrame:
    """Restrict candidate groups to the pairs that involve a selected set.

    Each group is split in two: selected indexed sets with all probes, and the other indexed sets with selected probes.
    """
    subgroups = F.when(F.col("stored"), F.array(is_selected)).otherwise(
        F.array_distinct(F.array(F.lit(True), ~is_selected))
    )
    return crowds.withColumn("half", F.explode(subgroups)).select(
        "doc_id", "load", "stored", F.struct("crowd", "half").alias("crowd")
    )


def _tasks(crowds: DataFrame, tree_shingles: int) -> DataFrame:
    """Hash-partition each group's indexed sets by `tree` and its probes by `shift`, with one task per combination."""
    loads = [
        F.sum(F.when(F.col("stored") == stored, F.col("load")))
        for stored in (True, False)
    ]
    # With partitions the size of the smaller side, replication at most doubles the shuffled data.
    partition_size = F.least(
        F.greatest(F.least(*loads), F.lit(tree_shingles / _SCOUTS)),
        F.lit(tree_shingles),
    )
    num_trees, num_probe_partitions = (F.ceil(load / partition_size) for load in loads)
    partition_counts = (
        crowds.groupBy("crowd")
        .agg(num_trees.alias("trees"), num_probe_partitions.alias("shifts"))
        .dropna()
    )
    return (
        join_aggregate(crowds, partition_counts, ["crowd"])
        .withColumn(
            "own", F.expr("pmod(xxhash64(doc_id, stored), IF(stored, trees, shifts))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, IF(stored, shifts, trees) - 1))")
        )
        .selectExpr(
            "doc_id",
            "stored",
            "crowd",
            "IF(stored, own, other) AS tree",
            "IF(stored, other, own) AS shift",
        )
    )


class _SetArrays:
    """The columns of a table of shingle sets, as NumPy arrays."""

    def __init__(self, table: pa.Table):
        self.ids, self.sizes, self.copies = (
            table[name].to_numpy() for name in ("doc_id", "size", "copies")
        )
        paths = table["path"].combine_chunks()
        self.paths = np.split(
            paths.flatten().to_numpy(), np.cumsum(paths.value_lengths().to_numpy())
        )[:-1]
        self.links = np.zeros(len(self.ids), np.int64)


def _find_task_links(table: pa.Table, percent: int) -> pa.Table:
    """Return the link count and a local component representative (`partner`) for each set linked in this task."""
    is_indexed = table["stored"].to_numpy()
    if is_indexed.all() or not is_indexed.any():
        return pa.table(
            dict.fromkeys(["doc_id", "partner", "links"], np.zeros(0, np.int64))
        )
    indexed = _SetArrays(table.filter(is_indexed))
    probes = _SetArrays(table.filter(~is_indexed))
    component_ids = indexed.ids.copy()
    last_match = np.full(len(probes.ids), -1)
    for i, matches in PrefixTree(indexed.paths, indexed.sizes).search(
        probes.paths, probes.sizes, percent
    ):
        size_diff = probes.sizes[matches] - indexed.sizes[i]
        linked = matches[
            (size_diff > 0)
            | ((size_diff == 0) & (probes.ids[matches] > indexed.ids[i]))
        ]
        indexed.links[i] += probes.copies[linked].sum()
        probes.links[linked] += indexed.copies[i]
        previous_matches = last_match[linked]
        for component_id in distinct(
            component_ids[previous_matches[previous_matches >= 0]]
        ):
            component_ids[component_ids == component_id] = component_ids[i]
        last_match[linked] = i
    link_counts = np.concatenate([indexed.links, probes.links])
    columns = {
        "doc_id": np.concatenate([indexed.ids, probes.ids]),
        "partner": np.concatenate([component_ids, component_ids[last_match]]),
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _compare_candidates(
    crowds: DataFrame, paths: DataFrame, percent: int, tree_shingles: int
) -> DataFrame:
    return materialize(
        _tasks(crowds, tree_shingles)
        .join(paths, "doc_id")
        .groupBy("crowd", "tree", "shift")
        .applyInArrow(
            lambda table: _find_task_links(table, percent),
            "doc_id bigint, partner bigint, links bigint",
        )
    )


def _links_to_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("doc_id AS a", "partner AS b")).toDF(
        "doc_id", "component"
    )


def _find_components(
    crowds: DataFrame, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the `component` of every linked set.

    Compares the sampled pivots (`scout`) first, then the sets outside their group's largest component.
    """
    group_sizes = crowds.groupBy("crowd", "stored").count()
    is_pivot = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("count") / _SCOUTS)) == 0
    crowds = materialize(
        join_aggregate(crowds, group_sizes, ["crowd", "stored"]).withColumn(
            "scout", is_pivot
        )
    )
    components = _links_to_components(
        compare(_filter_candidate_groups(crowds, F.col("scout")))
    )

    non_pivots, metrics = materialize_and_measure(
        crowds.filter("NOT scout").join(components, "doc_id", "left"),
        others=F.count("*"),
    )
    if not metrics["others"]:
        return components
    largest_components = (
        non_pivots.filter("component IS NOT NULL")
        .groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    is_outside_largest = F.coalesce(F.col("component") != F.col("largest"), F.lit(True))
    edges = compare(
        materialize(
            _filter_candidate_groups(
                join_aggregate(non_pivots, largest_components, ["crowd"], "left"),
                is_outside_largest,
            )
        )
    )
    return (
        components
        if edges.isEmpty()
        else _links_to_components(edges.drop("links").union(components))
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
    tree_shingles: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Link documents whose shingle sets (see `shingle_set`) have a Jaccard similarity of at least `percent`.

    Returns one row per document with `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected
    component, plus `n_links` if `count_links` is set. `tree_shingles` controls task size and doesn't affect the result.

    Null and blank texts have an empty set and match nothing, and long texts are not truncated. Rows with a null id
    are dropped and the rest are deduplicated by id (see `deduplicate_by_id`). Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be between 1 and 100 percent.")
    texts = deduplicate_by_id(select_texts(docs))
    with short_lived_shuffles(docs.sparkSession):
        unique_shingle_counts = materialize(count_unique_shingles(texts, shingle_words))
        sets = materialize(
            texts.join(unique_shingle_counts, "doc_id", "left").mapInArrow(
                partial(_build_shingle_sets, width=shingle_words, percent=percent),
                "doc_id bigint, size bigint, digest binary, shingles array<bigint>",
            )
        )
        candidates = sets.filter("digest IS NOT NULL")
        representatives = materialize(
            candidates.groupBy("digest", "size").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        paths = materialize(
            _paths(candidates, representatives).filter(
                f"100 * size(path) >= {percent} * size"
            )
        )
        candidate_groups = _assign_candidate_groups(paths, percent)
        compare = partial(
            _compare_candidates,
            paths=paths,
            percent=percent,
            tree_shingles=tree_shingles,
        )
        if count_links:
            edges = compare(candidate_groups)
            components = _links_to_components(edges).join(
                edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id"
            )
        else:
            components = _find_components(candidate_groups, compare).withColumn(
                "links", F.lit(0)
            )
    components_by_digest = (
        representatives.join(components, "doc_id", "left")
        .withColumn("n_links", F.expr("coalesce(links, 0) + copies - 1"))
        .selectExpr("digest", "coalesce(component, doc_id) AS component_id", "n_links")
    )
    singletons = sets.filter("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS component_id", "0L AS n_links"
    )
    result = (
        candidates.join(components_by_digest, "digest")
        .select(*singletons.columns)
        .union(singletons)
    )
    return (result if count_links else result.drop("n_links")).withColumnRenamed(
        "size", "n_shingles"
    )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for the smallest `doc_id` in each component from `find_near_duplicates`."""
    return exclude_docs(
        deduplicate_by_id(docs), components.filter("doc_id != component_id")
    )
