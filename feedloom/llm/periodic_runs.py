"""Detect and collapse periodic runs (tandem repeats): spans in which a word sequence of any length repeats.

In a run of period q, many consecutive words equal the word q positions later, so a sampling grid spaced by that many
words must hit one. The spacing grows with q, so all periods together need about n log n samples. From each sample,
longest common extension (LCE) queries on a grammar of the text give the exact run boundaries. This requires no suffix
array and no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.corpus import select_texts
from feedloom.llm.recompression import Grammar
from feedloom.llm.steps import slice_text_batches

# Bytes of text per grammar, and grid points processed per chunk.
_SLICE_BYTES = 1024**2
_GRID_POINTS = 2**18
_WORD_WITH_SPACE_PATTERN = re.compile(r"\s*+\S+|\s+", re.ASCII)
_RESULT_DDL = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least `min_words` words and at least `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A period must come at least twice.")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


DEFAULT_THRESHOLDS = RunThresholds()


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and a parallel array counting from 1 to `counts[i]`."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return (
        indices,
        np.arange(1, len(indices) + 1) - (np.cumsum(counts) - counts)[indices],
    )


def _iter_sample_grid(
    starts: np.ndarray, sizes: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of sample positions and periods that hit every run in the texts at `starts`."""
    text_indices, periods = _expand_counts(sizes // thresholds.min_repeats)
    spacings = thresholds.shortest(periods) - periods
    counts = (sizes[text_indices] - periods) // spacings
    for chunk in np.split(
        np.arange(len(counts)),
        np.flatnonzero(np.diff(np.cumsum(counts) // _GRID_POINTS)) + 1,
    ):
        indices, ordinals = _expand_counts(counts[chunk])
        yield starts[text_indices[chunk]][indices] + ordinals * spacings[chunk][
            indices
        ] - 1, periods[chunk][indices]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period, since multiples of a period match the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, (np.diff(runs[:2], prepend=-1) != 0).any(axis=0)]


def _find_runs(
    symbols: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    thresholds: RunThresholds,
) -> np.ndarray:
    """Return a 3 x n array of run starts, lengths and periods, sorted by start and period."""
    grammar, run_chunks = Grammar(symbols), []
    for positions, periods in _iter_sample_grid(starts, sizes, thresholds):
        matches = np.flatnonzero(symbols[positions] == symbols[positions + periods])
        positions = positions[matches]
        periods = periods[matches]
        backward_lce = grammar.extensions(
            positions - 1, positions + periods - 1, backward=True
        )
        lengths = (
            backward_lce + periods + grammar.extensions(positions, positions + periods)
        )
        candidates = np.stack([positions - backward_lce, lengths, periods])
        run_chunks.append(
            _deduplicate_runs(candidates[:, lengths >= thresholds.shortest(periods)])
        )
    runs = _deduplicate_runs(np.hstack(run_chunks))
    return runs[:, np.lexsort(runs[[2, 0]])]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded words with unique sentinels around each text, plus each text's offset and word count."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    sizes = np.bincount(
        tokens.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )
    boundaries = np.append(0, np.cumsum(sizes))
    sentinel_indices = np.arange(len(texts) + 1)
    symbols = np.insert(
        encoded.indices.to_numpy()[is_word],
        boundaries,
        len(encoded.dictionary) + sentinel_indices,
    )
    return symbols, (boundaries + sentinel_indices + 1)[:-1], sizes


def _collapse_run_batches(
    batches: Iterator[pa.RecordBatch], thresholds: RunThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        symbols, starts, sizes = _encode_words(batch["text"])
        run_starts, lengths, periods = _find_runs(symbols, starts, sizes, thresholds)
        row_indices = np.searchsorted(starts, run_starts, "right") - 1
        drop_starts, drop_ends = (
            np.bincount(run_starts + offsets, minlength=len(symbols))
            for offsets in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends) == 0
        num_dropped = np.add.reduceat(~keep_mask, starts, dtype=np.int64)
        # The sentinel after each text is always kept, which preserves the text's trailing whitespace.
        collapsed = [
            "".join(
                compress(
                    _WORD_WITH_SPACE_PATTERN.findall(batch["text"][row].as_py()),
                    keep_mask[starts[row] :],
                )
            )
            for row in np.flatnonzero(num_dropped)
        ]
        runs = pa.StructArray.from_arrays(
            [run_starts - starts[row_indices], lengths, periods],
            ["start", "length", "period"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": sizes,
                "n_dropped": num_dropped,
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(row_indices, np.arange(len(sizes) + 1)), runs
                ),
                "text": pc.replace_with_mask(
                    batch["text"],
                    num_dropped > 0,
                    pa.array(collapsed, batch["text"].type),
                ),
            }
        )


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the periodic runs in each text and keep only the first period of each run.

    Returns `doc_id`, `n_words`, `n_dropped`, the `runs` (zero-based `start`, `length` and smallest `period`, in words)
    sorted by start and period, and the `text` with dropped words and their leading whitespace removed. Runs may overlap
    or be nested; a word is dropped if it falls after the first period of any run that contains it.

    Words are split on ASCII whitespace and compared exactly. Each input row produces one output row, including
    duplicates and rows without an id. Null text is treated as empty, long texts are processed in full, other columns
    are ignored, and empty input produces empty output.
    """
    return select_texts(docs).mapInArrow(
        partial(_collapse_run_batches, thresholds=thresholds), _RESULT_DDL
    )


def strongest(runs: Column) -> Column:
    """Return the run with the most repetitions (the first one on ties), or null if there are no runs."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_most_repeated)
