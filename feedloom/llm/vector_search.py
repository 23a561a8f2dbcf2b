"""Exact top-k inner product search using a vector-approximation file (VA-file).

The file has one row per block of vectors, with their quantized cells and, in a separate column, their exact values.

1. Filter. Each query block scans the cells of every stripe (a group of blocks). This gives lower and upper bounds on
   the best score in each block. The kth largest lower bound is the query's pruning threshold (`floor`).
2. Refine. Each query is joined only to the blocks whose upper bound reaches its threshold. Exact vectors are scored
   in descending order of upper bound, until no remaining vector can change the result.

In the filter step, only the cells, a tenth the size of the exact values, are replicated across tasks. Its cost grows
with queries times vectors, as in any exact high-dimensional search, but the work per task is bounded.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.steps import short_lived_shuffles
from feedloom.llm.vector_cells import Cells, kth_largest, score_top_k_candidates
from feedloom.operators.frames import materialize, materialize_and_measure
from feedloom.operators.keyed import join_aggregate, top_n_per_key

BLOCK_VECTORS = 2048
# Blocks hold fewer vectors when dimensionality is high, to keep their exact values at about 1 MB.
_BLOCK_COMPONENTS = 2**17
_MAX_STRIPE_BLOCKS = 256
_BLOCK_DDL = "block bigint, ids binary, lows binary, widths binary, bits int, numbers binary, exact binary"


@dataclass(frozen=True)
class ApproximationFile:
    """An index of materialized `blocks`, with ids below `block_count`, that supports up to `k` results per query."""

    blocks: DataFrame
    block_count: int
    block_vectors: int
    k: int


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed as floor(`scale` * x) for each component of `embedding`.

    Rows with a null id, a null embedding, or a null, infinite or NaN component are dropped. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are never read.
    """
    is_finite = "x -> x IS NOT NULL AND abs(double(x)) < double('infinity')"
    return (
        embeddings.select(F.col("vec_id").cast("long"), "embedding")
        .filter(f"vec_id IS NOT NULL AND forall(embedding, {is_finite})")
        .groupBy("vec_id")
        .agg(
            F.max(
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
            ).alias("vector")
        )
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    """Convert the `vector` column to a matrix, zero-padding shorter vectors."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack_block(table: pa.Table, bits: int) -> pa.Table:
    table = table.sort_by("vec_id")
    exact = _to_matrix(table)
    cells = Cells.of(table["vec_id"].to_numpy(), exact, bits)
    arrays = {
        "ids": cells.ids,
        "lows": cells.lows,
        "widths": cells.widths,
        "numbers": cells.numbers,
        "exact": exact,
    }
    packed = {
        name: pa.array([bytes(values)], pa.binary()) for name, values in arrays.items()
    }
    return pa.table(
        {"block": table["block"][:1], "bits": pa.array([bits], pa.int32()), **packed}
    )


def _unpack_cells(block: dict) -> Cells:
    ids, lows, widths = np.frombuffer(block["ids"], np.int64), *map(
        np.frombuffer, (block["lows"], block["widths"])
    )
    return Cells(ids, lows, widths, block["bits"], block["numbers"])


def _exact(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids, values = (np.frombuffer(block[name], np.int64) for name in ("ids", "exact"))
    return ids, values.reshape(len(ids), len(values) // len(ids))


def _partition_into_blocks(
    vectors: DataFrame, bits: int, block_vectors: int
) -> tuple[DataFrame, int]:
    """Hash-partition the vectors by id into packed blocks, and return the blocks and their count."""
    vectors, metrics = materialize_and_measure(
        vectors, count=F.count("*"), components=F.sum(F.size("vector"))
    )
    num_blocks = math.ceil(
        max(
            metrics["count"] / block_vectors,
            (metrics["components"] or 0) / _BLOCK_COMPONENTS,
            1,
        )
    )
    partitioned = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    return (
        partitioned.groupBy("block").applyInArrow(
            lambda table: _pack_block(table, bits), _BLOCK_DDL
        ),
        num_blocks,
    )


def build_approximation_file(
    vectors: DataFrame, k: int, bits: int = 6, block_vectors: int = BLOCK_VECTORS
) -> ApproximationFile:
    """Build a VA-file for top-`k` search from the output of `quantize`, using `bits` bits per component.

    Neither `bits` nor `block_vectors` affects the results. Duplicate vectors have equal scores and ties go to the
    smaller id, so only the first `k` + 1 copies of a vector are stored; the extra copy allows for a self-match.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("A search needs k of 1 or more, and 1 to 8 bits.")
    with short_lived_shuffles(vectors.sparkSession):
        blocks, num_blocks = _partition_into_blocks(
            top_n_per_key(vectors, ["vector"], ["vec_id"], k + 1), bits, block_vectors
        )
        return ApproximationFile(materialize(blocks), num_blocks, block_vectors, k)


def _scan_stripe(k: int, query_blocks: pa.Table, stripe: pa.Table) -> pa.Table:
    """Compute bounds on each query's best score per block, pruning blocks ruled out by the rest of the stripe."""
    if not query_blocks.num_rows or not stripe.num_rows:
        return pa.table({})
    query_ids, queries = _exact(query_blocks.to_pylist()[0])
    lower, upper = np.empty((2, len(queries), stripe.num_rows))
    for i, block in enumerate(stripe.to_pylist()):
        estimates, errors = _unpack_cells(block).estimates(query_ids, queries)
        max_estimates = estimates.max(axis=1)
        lower[:, i], upper[:, i] = max_estimates - errors, max_estimates + errors
    candidates = query_idx, block_idx = np.nonzero(
        upper >= kth_largest(lower, k)[:, None]
    )
    bounds = {"lower": lower[candidates], "upper": upper[candidates]}
    return pa.table(
        {
            "vec_id": query_ids[query_idx],
            "block": stripe["block"].take(block_idx),
            **bounds,
        }
    )


def _find_candidate_blocks(va_file: ApproximationFile, queries: DataFrame) -> DataFrame:
    """Return, per query (`vec_id`), each `block` that may contain a top-k result and the score threshold (`floor`)."""
    query_blocks, num_groups = _partition_into_blocks(queries, 1, va_file.block_vectors)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_stripes = min(
        math.ceil(
            max(va_file.block_count / _MAX_STRIPE_BLOCKS, parallelism / num_groups)
        ),
        va_file.block_count,
    )
    replicated_queries = query_blocks.selectExpr(
        "ids",
        "exact",
        "block AS group",
        f"explode(sequence(0L, {num_stripes - 1})) AS stripe",
    )
    replicated_cells = va_file.blocks.drop("exact").selectExpr(
        "*",
        f"block % {num_stripes} AS stripe",
        f"explode(sequence(0L, {num_groups - 1})) AS group",
    )
    bounds = (
        replicated_queries.groupBy("group", "stripe")
        .cogroup(replicated_cells.groupBy("group", "stripe"))
        .applyInArrow(
            partial(_scan_stripe, va_file.k),
            "vec_id bigint, block bigint, lower double, upper double",
        )
    )
    window = Window.partitionBy("vec_id").orderBy(F.desc("lower"))
    kth_lower = F.nth_value("lower", va_file.k).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_threshold = bounds.withColumn("floor", F.coalesce(kth_lower, F.lit(-math.inf)))
    return with_threshold.filter("upper >= floor").select("vec_id", "block", "floor")


def _refine_candidates(k: int, visitors: pa.Table, blocks: pa.Table) -> pa.Table:
    """Return up to `k` top-scoring vectors of one block for each query in `visitors`."""
    if not visitors.num_rows:
        return pa.table({})
    (block,), query_ids, thresholds = (
        blocks.to_pylist(),
        visitors["vec_id"].to_numpy(),
        visitors["floor"].to_numpy(),
    )
    scored = score_top_k_candidates(
        _unpack_cells(block),
        _exact(block)[1],
        query_ids,
        _to_matrix(visitors),
        thresholds,
        k,
    )
    scored = scored[:, np.lexsort([scored[1], ~scored[2], scored[0]])]
    ranks = np.arange(scored.shape[1]) - np.searchsorted(scored[0], scored[0])
    return pa.table(dict(zip(["query_id", "vec_id", "score"], scored[:, ranks < k])))


def search(va_file: ApproximationFile, queries: DataFrame) -> DataFrame:
    """Return each query's top `k` vectors by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` must come from `quantize`. Self-matches (same id) are excluded, and ties go to the smaller id. If there
    are fewer than `k` other vectors, all are returned. An empty file or query set gives no rows. Vectors may differ
    in length or be empty; missing components count as 0. A score that overflows 64 bits raises an error.
    """
    with short_lived_shuffles(queries.sparkSession):
        candidates = materialize(_find_candidate_blocks(va_file, queries))
    # A block with a large-norm vector is a candidate for nearly all queries, so salt the key to avoid skew.
    salt_counts = candidates.groupBy("block").agg(
        F.ceil(F.count("*") / va_file.block_vectors).alias("shifts")
    )
    salted_queries = join_aggregate(
        candidates.join(queries, "vec_id"), salt_counts, ["block"]
    ).selectExpr(
        "block AS visited",
        "pmod(xxhash64(vec_id, block), shifts) AS shift",
        "vec_id",
        "vector",
        "floor",
    )
    replicated_blocks = va_file.blocks.join(salt_counts, "block").selectExpr(
        "*", "explode(sequence(0L, shifts - 1)) AS turn"
    )
    scored = (
        salted_queries.groupBy("visited", "shift")
        .cogroup(replicated_blocks.groupBy("block", "turn"))
        .applyInArrow(
            partial(_refine_candidates, va_file.k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    top_k = top_n_per_key(scored, ["query_id"], [F.desc("score"), "vec_id"], va_file.k)
    return top_k.select("query_id", "rank", "vec_id", "score")
