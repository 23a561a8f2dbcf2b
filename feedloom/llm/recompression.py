"""A run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Two steps alternate until one symbol is left. Block compression replaces each maximal run of a symbol with a
nonterminal. Pair compression does the same for each pair of a left and a right symbol, using a new partition of the
alphabet each round. Both steps are local, so equal substrings get equal symbols except near their boundaries. Two
positions can therefore be compared symbol by symbol, in a number of steps logarithmic in the text's length.
"""

from typing import NamedTuple

import numpy as np


class _BoundarySymbols(NamedTuple):
    """The longest symbol that starts (or ends) at each position, and its repeat count up to the end of its block."""

    symbols: np.ndarray
    copies: np.ndarray


class Grammar:
    """A run-length grammar for a text of non-negative integers, whose first and last symbols must be unique.

    Symbol s spans `lengths[s]` positions and expands to either `repeats[s]` copies of `firsts[s]`, or `firsts[s]`
    followed by `lasts[s]`.
    """

    def __init__(self, text: np.ndarray):
        self._symbols = text.astype(np.int64)
        self._edges = np.arange(len(text) + 1)
        terminals = np.arange(text.max() + 1)
        self._rules = [
            (terminals, terminals, np.ones_like(terminals), np.ones_like(terminals))
        ]
        self._size = len(terminals)
        self._opening, self._closing = (
            _BoundarySymbols(self._symbols.copy(), np.ones(len(text), np.int64))
            for _ in range(2)
        )
        rng = np.random.default_rng(0)
        while len(self._symbols) > 1:
            self._compress_blocks()
            self._compress_pairs(*rng.integers(-(2**63), 2**63, 2) | 1)
        self.firsts, self.lasts, self.repeats, self.lengths = map(
            np.concatenate, zip(*self._rules)
        )

    def _compress_blocks(self) -> None:
        is_continuation = np.concatenate(
            [[False], self._symbols[1:] == self._symbols[:-1], [False]]
        )
        first_idx, last_idx = (
            np.flatnonzero(is_continuation[1:] != is_continuation[:-1]).reshape(-1, 2).T
        )
        run_lengths = last_idx - first_idx + 1
        member_idx = np.flatnonzero(is_continuation[1:] | is_continuation[:-1])
        self._opening.copies[self._edges[member_idx]] = (
            np.repeat(last_idx, run_lengths) - member_idx + 1
        )
        self._closing.copies[self._edges[member_idx + 1] - 1] = (
            member_idx - np.repeat(first_idx, run_lengths) + 1
        )
        self._name(first_idx, last_idx, run_lengths, run_lengths, is_continuation)

    def _compress_pairs(self, multiplier: int, offset: int) -> None:
        is_left = self._symbols * multiplier + offset < 0
        is_continuation = np.concatenate(
            [[False], is_left[:-1] & ~is_left[1:], [False]]
        )
        last_idx = np.flatnonzero(is_continuation)
        self._name(
            last_idx - 1,
            last_idx,
            self._symbols[last_idx],
            np.ones_like(last_idx),
            is_continuation,
        )

    def _name(
        self,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
        subkeys: np.ndarray,
        repeats: np.ndarray,
        is_continuation: np.ndarray,
    ) -> None:
        """Replace each span from `first_idx` to `last_idx` with a nonterminal keyed by its first symbol and subkey."""
        if not len(first_idx):
            return
        starts = self._edges[first_idx]
        ends = self._edges[last_idx + 1]
        rule_keys, rule_ids = np.unique(
            subkeys * self._size + self._symbols[first_idx], return_inverse=True
        )
        representatives = np.empty_like(rule_keys)
        representatives[rule_ids] = np.arange(len(rule_ids))
        children = (
            self._symbols[first_idx[representatives]],
            self._symbols[last_idx[representatives]],
        )
        self._rules.append(
            (*children, repeats[representatives], (ends - starts)[representatives])
        )
        rule_ids, self._size = rule_ids + self._size, self._size + len(rule_keys)
        for boundary, positions in ((self._opening, starts), (self._closing, ends - 1)):
            boundary.symbols[positions], boundary.copies[positions] = rule_ids, 1
        self._symbols[first_idx] = rule_ids
        self._symbols, self._edges = (
            self._symbols[~is_continuation[:-1]],
            self._edges[~is_continuation],
        )

    def extensions(
        self, positions: np.ndarray, other_positions: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return the longest common extension length, forward or backward, for each pair of distinct positions."""
        boundary, children, direction = (
            (self._closing, self.lasts, -1)
            if backward
            else (self._opening, self.firsts, 1)
        )
        origins = np.stack([positions, other_positions])
        active = np.arange(len(positions))
        match_lengths = np.zeros(len(positions), np.int64)
        symbols = boundary.symbols[origins]
        copies = boundary.copies[origins]
        while len(active):
            lengths = self.lengths[symbols]
            is_match = symbols[0] == symbols[1]
            match_lengths[active] += is_match * lengths[0] * copies.min(axis=0)
            # Skip matching symbols entirely. On a mismatch, descend into the longer symbol's first child (last if backward).
            should_expand = lengths >= lengths[::-1]
            copies = np.where(should_expand, self.repeats[symbols], copies)
            symbols = np.where(should_expand, children[symbols], symbols)
            next_positions = (
                origins[:, active[is_match]]
                + direction * match_lengths[active[is_match]]
            )
            symbols[:, is_match], copies[:, is_match] = (
                boundary.symbols[next_positions],
                boundary.copies[next_positions],
            )
            is_active = is_match | (lengths.max(axis=0) > 1)
            active = active[is_active]
            symbols = symbols[:, is_active]
            copies = copies[:, is_active]
        return match_lengths
