"""Quantization and search within one block of a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is divided into equal-width cells between the block's minimum and maximum. A vector is approximated
by its cell indices, a few bits each, which give lower and upper bounds on its inner product with any query.
"""

from dataclasses import dataclass

import numpy as np

# Bounds are widened by this fraction of the largest possible term to allow for floating-point rounding error.
_EPSILON = 1e-9


def pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to the given number of dimensions."""
    return np.pad(
        vectors[:, :dimensions], [(0, 0), (0, max(dimensions - vectors.shape[1], 0))]
    )


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the kth largest value of each row, or -inf if rows have fewer than `k` values."""
    return (
        np.partition(values, -k)[:, -k]
        if values.shape[1] >= k
        else np.full(len(values), -np.inf)
    )


@dataclass(frozen=True)
class Cells:
    """Quantized vectors: their `ids` and bit-packed cell `numbers` on a grid with origin `lows` and cell `widths`."""

    ids: np.ndarray
    lows: np.ndarray
    widths: np.ndarray
    bits: int
    numbers: bytes

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "Cells":
        """Quantize the rows of a matrix with up to 8 bits per component."""
        lows = vectors.min(axis=0).astype(float)
        widths = (vectors.max(axis=0) - lows) / 2**bits
        codes = np.minimum(
            (vectors - lows) / np.where(widths > 0, widths, 1), 2**bits - 1
        ).astype(np.uint8)
        return cls(
            ids,
            lows,
            widths,
            bits,
            np.packbits([codes >> bit & 1 for bit in range(bits)]).tobytes(),
        )

    def centres(self) -> np.ndarray:
        """Return the centre of each vector's cell."""
        shape = self.bits, len(self.ids), len(self.lows)
        bit_planes = np.unpackbits(np.frombuffer(self.numbers, np.uint8))[
            : np.prod(shape)
        ].reshape(shape)
        return (
            self.lows
            + (sum(plane << bit for bit, plane in enumerate(bit_planes)) + 0.5)
            * self.widths
        )

    def estimates(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate scores against the cell centres, and an error bound per query.

        Self-matches score -inf. The block's ids must be sorted in ascending order.
        """
        queries = pad_or_truncate(queries, len(self.lows)).astype(float)
        scores = queries @ self.centres().T
        self_match_idx = np.flatnonzero(np.isin(query_ids, self.ids))
        scores[self_match_idx, np.searchsorted(self.ids, query_ids[self_match_idx])] = (
            -np.inf
        )
        max_magnitude = np.abs(self.lows) + self.widths * 2**self.bits
        return scores, np.abs(queries) @ (self.widths / 2 + _EPSILON * max_magnitude)


def score_top_k_candidates(
    cells: Cells,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute exact scores in descending order of upper bound, with early termination per query.

    A query stops once no remaining vector can reach both its current kth score and its threshold. Returns an array
    with one column per scored pair and three rows: query id, vector id and score.
    """
    estimates, errors = cells.estimates(query_ids, queries)
    queries = pad_or_truncate(queries, vectors.shape[1])
    order = np.argsort(-estimates)
    top_scores = np.repeat(thresholds[:, None], min(k, len(vectors)), axis=1)
    active_idx = np.arange(len(queries))
    results = [np.zeros((3, 0), np.int64)]
    for next_rows in order.T:
        upper_bounds = estimates[active_idx, next_rows[active_idx]] + errors[active_idx]
        active_idx = active_idx[
            (upper_bounds >= top_scores[active_idx].min(axis=1))
            & (upper_bounds > -np.inf)
        ]
        if not len(active_idx):
            break
        rows = next_rows[active_idx]
        if (
            np.abs(np.vecdot(queries[active_idx].astype(float), vectors[rows]))
            >= 2.0**63
        ).any():
            raise OverflowError(
                "An inner product doesn't fit in 64 bits; quantize with a smaller scale."
            )
        scores = np.vecdot(queries[active_idx], vectors[rows])
        min_idx = active_idx, top_scores[active_idx].argmin(axis=1)
        top_scores[min_idx] = np.maximum(top_scores[min_idx], scores)
        results.append(np.stack([query_ids[active_idx], cells.ids[rows], scores]))
    return np.hstack(results)
