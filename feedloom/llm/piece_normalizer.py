"""SentencePiece normalization that tracks the source offset of every output byte."""

import numpy as np

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class CharacterMap:
    """Compiled normalization rules: a double-array trie over source bytes, then null-terminated replacements."""

    def __init__(self, compiled_map: bytes):
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack each unit's bit fields according to the double-array format.
        self._labels = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled_map[4 + trie_bytes :], np.uint8)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def _longest_rules(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest match length in bytes (0 if none) and the offset of its replacement."""
        match_lengths = np.zeros(len(source), np.int64)
        replacement_offsets = np.zeros(len(source), np.int64)
        # Traverse the trie from all positions at once. The 0xFF sentinel is invalid UTF-8, so it ends every traversal.
        padded = np.append(source, 0xFF)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            byte = padded[starts + depth]
            has_transition = self._labels[nodes ^ byte] == byte
            starts = starts[has_transition]
            units = (nodes ^ byte)[has_transition]
            depth = depth + 1
            nodes = units ^ self._offsets[units]
            is_match = self._ends_rule[units]
            match_lengths[starts[is_match]], replacement_offsets[starts[is_match]] = (
                depth,
                self._values[nodes[is_match]],
            )
        return match_lengths, replacement_offsets

    def rewrite(
        self, source: np.ndarray, source_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules left to right by longest match. Replacement bytes map to the start of their match.

        Returns the rewritten bytes, their source offsets, and the indent: the number of leading source bytes that
        belong to characters which each normalize to a single space.
        """
        match_lengths, replacement_offsets = self._longest_rules(source)
        match_starts, prev_match_end = [], 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= prev_match_end:
                match_starts.append(start)
                prev_match_end = start + match_lengths[start]
        match_starts = np.array(match_starts, np.int64)
        # Each source byte maps to a slice of the buffer: itself, a replacement, or nothing if it continues a match.
        buffer = np.concatenate([source, self._replacements])
        starts = np.arange(len(source))
        lengths = np.ones(len(source), np.int64)
        lengths[_concat_ranges(match_starts + 1, match_lengths[match_starts] - 1)] = 0
        is_inside_match = lengths == 0
        replacement_starts = replacement_offsets[match_starts]
        starts[match_starts] = len(source) + replacement_starts
        lengths[match_starts] = (
            self._replacement_ends[
                np.searchsorted(self._replacement_ends, replacement_starts)
            ]
            - replacement_starts
        )
        indent = np.append(
            is_inside_match | ((lengths == 1) & (buffer[starts] == _SPACE)), False
        ).argmin()
        return (
            buffer[_concat_ranges(starts, lengths)],
            np.repeat(source_offsets, lengths),
            int(indent),
        )


class AligningNormalizer:
    """Applies the character map, optionally removes extra spaces, and escapes spaces as `SPACE_MARK`."""

    def __init__(
        self, compiled_map: bytes, add_dummy_prefix: bool, remove_extra_spaces: bool
    ):
        self._map = CharacterMap(compiled_map) if compiled_map else None
        self._add_dummy_prefix = add_dummy_prefix
        self._remove_extra_spaces = remove_extra_spaces

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the offset in `text` of each normalized byte, plus the end offset."""
        data = np.frombuffer(text, np.uint8)
        indent = len(text) - len(text.lstrip(b" "))
        source_offsets = np.arange(len(text), dtype=np.int32)
        if not text.isascii():
            source_offsets = np.maximum.accumulate(
                source_offsets * (data & 0xC0 != 0x80)
            )
        if self._map:
            data, source_offsets, indent = self._map.rewrite(data, source_offsets)
        if self._remove_extra_spaces:
            keep_mask = (data != _SPACE) | (np.append(_SPACE, data)[:-1] != _SPACE)
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]
        normalized = data.tobytes()
        source_offsets = np.append(source_offsets, np.int32(len(text)))
        if self._add_dummy_prefix and text:
            normalized = b" " + normalized
            source_offsets = np.append(
                np.int32(indent * self._remove_extra_spaces), source_offsets
            )
        widths = np.ones(len(source_offsets), np.intp)
        widths[:-1][np.frombuffer(normalized, np.uint8) == _SPACE] = len(SPACE_MARK)
        normalized = normalized.replace(b" ", SPACE_MARK)
        source_offsets = np.repeat(source_offsets, widths)
        length = len(normalized)
        while self._remove_extra_spaces and normalized.endswith(SPACE_MARK, 0, length):
            length -= len(SPACE_MARK)
        return normalized[:length], source_offsets[: length + 1]
