"""Prefix tree index built and probed within each task of the Jaccard similarity join."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from feedloom.llm.shingles import distinct

# Probes are searched in batches, sized to keep the (shingle, probe) membership matrix within this many cells.
_MAX_CELLS = 8 * 1024**2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


class PrefixTree:
    """A path-compressed trie that stores each set as a path of its elements in ascending order.

    Paths are sorted lexicographically, so a node is represented by a range of paths and the length of their common
    prefix. A path may omit elements that occur in no other set; `sizes` must still count them.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray):
        self._elements = distinct(np.concatenate(paths))
        encoded_paths = [np.searchsorted(self._elements, path) for path in paths]
        self._members = sorted(
            range(len(paths)),
            key=lambda set_idx: encoded_paths[set_idx].astype(">u4").tobytes(),
        )
        self._paths = [encoded_paths[set_idx] for set_idx in self._members]
        self._lengths = np.array([len(path) for path in self._paths])
        self._sizes = sizes[self._members]
        self._agreement = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for matches with a Jaccard similarity of at least `percent`."""
        batch_size = max(_MAX_CELLS // len(self._elements), 1)
        for start in range(0, len(probes), batch_size):
            for set_idx, matches in self._walk(
                probes[start : start + batch_size],
                sizes[start : start + batch_size],
                percent,
            ):
                yield set_idx, matches + start

    def _walk(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        vocab_size = len(self._elements)
        elements = np.concatenate(probes)
        codes = np.minimum(np.searchsorted(self._elements, elements), vocab_size - 1)
        is_indexed = self._elements[codes] == elements
        probe_ids = np.repeat(np.arange(len(probes)), list(map(len, probes)))[
            is_indexed
        ]
        codes = codes[is_indexed]
        membership = np.zeros((vocab_size, len(probes)), np.uint8)
        membership[codes, probe_ids] = 1
        cell_keys = probe_ids * vocab_size + codes
        probe_ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes)))

        # Two sets meet the threshold if (100 + percent) * overlap >= percent * (the sum of their sizes).
        overlap_weight = 100 + percent
        scaled_sizes = percent * sizes
        slack = overlap_weight * self._lengths - percent * self._sizes
        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            low, high, parent_depth, candidates, overlap = stack.pop()
            prefix_lengths = self._agreement[low : high - 1]
            depth = prefix_lengths.min(initial=self._lengths[low])
            path = self._paths[low]
            # Count the overlap along this edge once for all sets in the subtree.
            overlap = (
                overlap
                + membership[path[parent_depth:depth]].sum(axis=0, dtype=np.int32)[
                    candidates
                ]
            )
            if high - low == 1:
                matches = candidates[
                    overlap_weight * overlap
                    >= scaled_sizes[candidates] + percent * self._sizes[low]
                ]
                if len(matches):
                    yield self._members[low], matches
                continue
            # Prune a probe unless both its own suffix and some path's suffix are long enough to reach the threshold.
            probe_remaining = probe_ends[candidates] - np.searchsorted(
                cell_keys,
                candidates * vocab_size + (path[depth - 1] + 1 if depth else 0),
            )
            can_match = (
                overlap_weight * (overlap - depth) + slack[low:high].max()
                >= scaled_sizes[candidates]
            ) & (
                overlap_weight * (overlap + probe_remaining)
                >= scaled_sizes[candidates] + percent * self._sizes[low:high].min()
            )
            if can_match.any():
                candidates, overlap = candidates[can_match], overlap[can_match]
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == depth)),
                    high,
                ]
                stack.extend(
                    (start, end, depth, candidates, overlap)
                    for start, end in pairwise(child_bounds)
                )
