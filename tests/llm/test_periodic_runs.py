"""Test run detection against a brute-force search over all periods and positions. The repetitive texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import periodic_runs
from feedloom.llm.recompression import Grammar
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import rows


def find_reference_runs(tokens, min_words=24, min_repeats=3):
    """Return (start, length, period) for every run, sorted by start and period."""
    token_ids = {}
    symbols = np.array(
        [token_ids.setdefault(token, len(token_ids)) for token in tokens]
    )
    runs = []
    for period in range(1, len(tokens) // min_repeats + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            if not any(
                tokens[start + shift : end] == tokens[start : end - shift]
                for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_remove_runs(tokens, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [token for i, token in enumerate(tokens) if i not in dropped_indices]


def reference_strongest_run(runs):
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def split(text):
    return [token.decode() for token in (text or "").encode().split()]


def generate_nested_repeats(rng, depth):
    """Generate nested repeats over a three-word vocabulary, truncated at random positions."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 9)[
        : rng.randint(len(pattern), min(9 * len(pattern), 400 + len(pattern)))
    ]


def generate_fibonacci_word(count):
    previous, current = "a", "ab"
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


TEXTS = [
    *(
        " ".join(generate_nested_repeats(random.Random(seed), 1 + seed % 3))
        for seed in range(300)
    ),
    *(
        " ".join((words(period, period) * 30)[: max(24, 3 * period) + delta])
        for period in (1, 2, 7, 8, 9, 50)
        for delta in (-1, 0, 1)
    ),
    " ".join(generate_fibonacci_word(3000)),
    "same " * 3000,
    " ".join([generate_text(1500, "long period")] * 3),
    "é x\x1cy\x0b\x0c\r\n\t" * 30,
    "Word word " * 11,
]
RECORDS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


@pytest.mark.parametrize("limits", [(24, 3), (2, 2)], ids=["usual", "every square"])
def test_runs_and_retained_words_match_brute_force(limits):
    result = periodic_runs.collapse_runs(
        documents(RECORDS), periodic_runs.RunThresholds(*limits)
    )
    result = result.withColumn(
        "strongest", periodic_runs.strongest(F.col("runs"))
    ).collect()
    assert len(result) == len(RECORDS)
    for row, (doc_id, text) in zip(result, RECORDS):
        tokens = split(text)
        runs = find_reference_runs(tokens, *limits)
        retained_tokens = reference_remove_runs(tokens, runs)
        assert row[:4] == (
            doc_id,
            len(tokens),
            len(tokens) - len(retained_tokens),
            runs,
        )
        assert (split(row.text), row.strongest) == (
            retained_tokens,
            reference_strongest_run(runs),
        )
        assert runs or row.text == (text or "")


def test_preserves_whitespace_around_run():
    text = " Title\n\n" + "la di " * 11 + "la di\nThe end\n"
    assert rows(periodic_runs.collapse_runs(documents([(1, text)])), "text") == [
        (" Title\n\nla di\nThe end\n",)
    ]


def test_text_spanning_multiple_slices_is_single_run():
    result_df = periodic_runs.collapse_runs(
        documents([(1, "to and fro " * 150_000), (2, "to and fro")])
    )
    assert rows(result_df, "runs.length", "text") == [
        ([450_000], "to and fro "),
        ([], "to and fro"),
    ]


def test_empty_input_returns_no_rows():
    assert rows(periodic_runs.collapse_runs(documents([]))) == []


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(2, 4), min_size=1, max_size=3), st.integers(1, 5)
        ),
        max_size=5,
    )
)
def test_longest_common_extensions_match_naive_comparison(segments):
    text = [
        0,
        *(symbol for pattern, repeats in segments for symbol in pattern * repeats),
        1,
    ]
    grammar, (left_positions, right_positions) = Grammar(
        np.array(text)
    ), np.triu_indices(len(text), 1)
    for step in (1, -1):
        assert grammar.extensions(
            left_positions, right_positions, backward=step < 0
        ).tolist() == [
            [a == b for a, b in zip(text[left::step], text[right::step])].index(False)
            for left, right in zip(left_positions, right_positions)
        ]


def test_repetitive_text_compresses_to_small_grammar():
    assert (
        len(
            Grammar(
                np.array(
                    [
                        0,
                        *(
                            ord(letter) - 95
                            for letter in generate_fibonacci_word(100_000)
                        ),
                        1,
                    ]
                )
            ).lengths
        )
        < 300
    )
