"""Non-negative alternating least squares (ALS) iterations on the title-keyword occurrence matrix.

Because all matrix entries have equal weight, a title's optimal factors depend only on the sum of its keywords' factors
and on the Gram matrix of all keywords, and vice versa. Titles are therefore partitioned into blocks once. In each
iteration a block receives its keywords' factors, solves for its titles and emits one partial sum per keyword. Title
factors are never shuffled, and only Gram matrices are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import cached, materialize

# Approximate number of keyword occurrences a task holds in memory at once.
_USES_PER_BLOCK = 500_000
# Number of rows solved together, sized to fit in the CPU cache.
_ROWS_PER_CHUNK = 4096
# A row has converged when a sweep changes no factor by more than this fraction of the row's largest factor.
_TOLERANCE = 1e-7
# Sentinel keyword id for the row that holds the Gram matrix of a block's titles.
_GRAM_MATRIX_ID = -1


def refine_factors(
    factors: DataFrame,
    uses: DataFrame,
    size: int,
    rank: int,
    penalty: float,
    iterations: int,
) -> DataFrame:
    """Return the keyword factors (`id`, `features`) after additional ALS iterations.

    `uses` holds the distinct (`title`, `id`) occurrences and `size` is its row count. Up to rounding, the results
    match MLlib's non-negative ALS with implicit preferences and an alpha of 0.
    """

    # Nested functions are serialized by value, so executors don't need this package installed.
    def solve_nnls(
        gram: np.ndarray, sums: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Minimize x (gram + penalty * count) x / 2 - x sum subject to x >= 0 for each row, by coordinate descent."""
        solution = np.zeros(sums.shape)
        off_diagonal = gram - np.diag(np.diag(gram))
        for start in range(0, len(sums), _ROWS_PER_CHUNK):
            active_rows = np.arange(start, min(start + _ROWS_PER_CHUNK, len(sums)))
            rhs, diagonal = (
                sums[active_rows].T.copy(),
                np.diag(gram)[:, None] + penalty * counts[active_rows],
            )
            x = np.zeros(rhs.shape)
            while len(active_rows):
                x_prev = x.copy()
                for topic in range(rank):
                    x[topic] = (
                        np.maximum(rhs[topic] - off_diagonal[topic] @ x, 0)
                        / diagonal[topic]
                    )
                unconverged = np.abs(x - x_prev).max(axis=0) > _TOLERANCE * x.max(
                    axis=0
                )
                if 2 * unconverged.sum() <= len(active_rows):
                    solution[active_rows] = x.T
                    active_rows = active_rows[unconverged]
                    rhs, diagonal, x = (
                        arr.compress(unconverged, axis=1) for arr in (rhs, diagonal, x)
                    )
        return solution

    def to_matrix(list_array: pa.Array) -> np.ndarray:
        return list_array.flatten().to_numpy().astype(float).reshape(-1, rank)

    def to_list_array(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, rows.size + 1, rank, dtype=np.int32), rows.astype("f4").ravel()
        )

    def sum_by_group(
        group_ids: np.ndarray, rows: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(group_ids, column[row_indices]) for column in rows.T.copy()]
        )

    def pack_block(block: pa.Table) -> pa.Table:
        title_ids = block["title"].to_numpy()
        keyword_ids = block["id"].to_numpy()
        unique_ids, keyword_idx = np.unique(
            keyword_ids[np.lexsort((keyword_ids, title_ids))], return_inverse=True
        )
        arrays = {
            "ids": unique_ids,
            "places": keyword_idx,
            "lengths": np.unique(title_ids, return_counts=True)[1],
        }
        list_columns = {
            name: pa.array([values.astype(np.int32)]) for name, values in arrays.items()
        }
        return pa.table({"block": block["block"][:1], **list_columns})

    def compute_gram(keyword_factors: DataFrame) -> np.ndarray:
        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (to_matrix(batch["features"]) for batch in batches)
            yield pa.record_batch(
                {
                    "gram": [
                        sum(
                            (mat.T @ mat for mat in matrices), np.zeros((rank, rank))
                        ).ravel()
                    ]
                }
            )

        return sum_grams(
            keyword_factors.mapInArrow(compute_partial_gram, "gram array<double>")
        )

    def sum_grams(partial_grams: DataFrame) -> np.ndarray:
        entries = (
            partial_grams.select(F.posexplode("gram"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return np.array([value for _, value in sorted(entries)]).reshape(rank, rank)

    def run_iteration(
        blocks: DataFrame, routing: DataFrame, keyword_factors: DataFrame
    ) -> DataFrame:
        keyword_gram = compute_gram(keyword_factors)

        def solve_titles(block: pa.Table, keywords: pa.Table) -> pa.Table:
            keywords = keywords.sort_by("id").combine_chunks()
            keyword_idx, lengths = (
                block[name][0].values.to_numpy() for name in ("places", "lengths")
            )
            title_idx = np.repeat(np.arange(len(lengths)), lengths)
            title_factors = solve_nnls(
                keyword_gram,
                sum_by_group(
                    title_idx, to_matrix(keywords["features"].chunk(0)), keyword_idx
                ),
                lengths,
            )
            sums = {
                "id": keywords["id"],
                "uses": np.bincount(keyword_idx),
                "sum": to_list_array(
                    sum_by_group(keyword_idx, title_factors, title_idx)
                ),
            }
            gram = {
                "id": pa.array([_GRAM_MATRIX_ID], pa.int32()),
                "gram": [(title_factors.T @ title_factors).ravel()],
            }
            return pa.concat_tables(
                [pa.table(sums), pa.table(gram)], promote_options="default"
            )

        factors_by_block = (
            routing.join(keyword_factors.hint("shuffle_hash"), "id")
            .repartition(num_blocks, "used_in")
            .groupBy("used_in")
        )
        schema = "id int, uses bigint, sum array<float>, gram array<double>"
        partials = materialize(
            blocks.groupBy("block")
            .cogroup(factors_by_block)
            .applyInArrow(solve_titles, schema)
        )
        title_gram = sum_grams(partials.filter(F.col("id") == _GRAM_MATRIX_ID))

        def solve_keywords(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = solve_nnls(
                    title_gram, to_matrix(batch["sum"]), batch["uses"].to_numpy()
                )
                yield pa.record_batch(
                    {"id": batch["id"], "features": to_list_array(features)}
                )

        vector_sum = F.expr(
            f"array({', '.join(f'sum(sum[{topic}])' for topic in range(rank))}) AS sum"
        )
        sums = (
            partials.filter(F.col("id") != _GRAM_MATRIX_ID)
            .groupBy("id")
            .agg(F.sum("uses").alias("uses"), vector_sum)
        )
        return materialize(
            sums.mapInArrow(solve_keywords, "id int, features array<float>")
        )

    if iterations < 1:
        return factors
    num_blocks = math.ceil(size / _USES_PER_BLOCK)
    uses_by_block = (
        uses.withColumn("block", F.col("title") % num_blocks)
        .repartition(num_blocks, "block")
        .groupBy("block")
    )
    packed = materialize(
        uses_by_block.applyInArrow(
            pack_block,
            "block int, ids array<int>, places array<int>, lengths array<int>",
        )
    )
    routing = packed.selectExpr("block AS used_in", "explode(ids) AS id")
    with cached(packed.drop("ids").repartition(num_blocks, "block")) as blocks:
        for _ in range(iterations):
            factors = run_iteration(blocks, routing, factors)
    return factors
