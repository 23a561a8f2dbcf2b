"""Tests for line deduplication, checked against the brute-force edit distance of all line pairs."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from feedloom.llm import line_dedup
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    components,
    documents,
    replace_random_words,
    generate_text,
    together,
    words,
)
from tests.support import make_df, rows

LONG_LINE = LONG_TEXT.replace("\n", " ")
RECORDS = [
    *((doc_id, text and text[:20_000]) for doc_id, text in EDGE_CASE_ROWS),
    (1, "Accept all cookies!\n\nOwn words\n---\naccept  ALL cookies"),
    (2, "\n---\nAccept all cookies.\r\n"),
    # Lines with the same words in a different order are not similar.
    (3, generate_text(12, "order")),
    (4, " ".join(reversed(generate_text(12, "order").split()))),
    *(
        (
            100 + n,
            f"{generate_text(8, n)}\n{replace_random_words(generate_text(30, 'family'), n % 8, n)}\nAll rights reserved",
        )
        for n in range(70)
    ),
]
# Lines of 40 words, each followed by a variant with one word replaced, deleted or inserted.
LINE_VARIANT_RECORDS = [
    (
        n,
        f"{line}\n{[replace_random_words(line, 1, n), line.split(' ', 1)[1], f'{line} added'][n % 3]}",
    )
    for n, line in enumerate(generate_text(40, f"original {n}") for n in range(150))
]


def make_one_word_edit_pairs(count, seed):
    """Return a line of `count` words and a variant with one word misspelled, replaced, inserted or deleted."""
    rng = random.Random(f"{count} {seed}")
    tokens = words(count, f"short {count} {seed}")
    word_idx, [new_word] = rng.randrange(count), words(1, f"other {count} {seed}")
    word = tokens[word_idx]
    char_idx = rng.randrange(len(tokens[word_idx]))
    replacement = [
        [f"{word[:char_idx]}0{word[char_idx + 1 :]}"],
        [f"0{word}"],
        [new_word],
        [new_word, word],
        [],
    ][seed % 5]
    return " ".join(tokens), " ".join(
        [*tokens[:word_idx], *replacement, *tokens[word_idx + 1 :]]
    )


SHORT_PAIRS = [
    ("copyright 2023 all rights reserved", "copyright 2024 all rights reserved"),
    ("to and fro " * 40 + "again", "to and fro " * 40 + "anew"),
    ("漢字" * 50, "新" + "漢字" * 50),
    *(
        pair
        for count in range(1, 26)
        for seed in range(20)
        if min(map(len, pair := make_one_word_edit_pairs(count, seed))) > 3
    ),
]


def make_typo_pair(count, num_typos, seed):
    """Return a line of `count` words and a variant with `num_typos` typos; use Chinese characters if `count` is 0."""
    rng = random.Random(f"{count} {num_typos} {seed}")
    word_seed = f"typos {count} {num_typos} {seed}"
    tokens = (
        words(count, word_seed)
        if count
        else [chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(60)]
    )
    edited_tokens = list(tokens)
    for i in rng.sample(range(len(tokens)), num_typos):
        char_idx = rng.randrange(len(tokens[i]))
        edited_tokens[i] = f"{tokens[i][:char_idx]}0{tokens[i][char_idx + 1 :]}"
    return [(" " if count else "").join(line) for line in (tokens, edited_tokens)]


# (words per line, number of typos)
TYPO_CASES = [
    (3, 2),
    (5, 2),
    (8, 2),
    (12, 2),
    (12, 3),
    (20, 2),
    (20, 3),
    (40, 3),
    (40, 5),
    (100, 8),
    (0, 2),
]
BOILERPLATE_PAIRS = [
    ("Page 1 of 20 in this forum thread", "Page 2 of 30 in this forum thread"),
    (
        "Copyright 2019-2023 Example Ltd. All rights reserved.",
        "Copyright 2018-2024 Example Ltd. All rights reserved.",
    ),
]


def make_shared_prefix_lines(count):
    """Return dissimilar lines with a common prefix. The session tokens are synthetic test data."""
    return [
        f"your session token for this request is {random.Random(n).getrandbits(128):032x}"
        for n in range(count)
    ]


def edit_distance(left, right):
    """Compute Levenshtein distance with Myers' bit-parallel algorithm, storing each DP column as two bit vectors."""
    char_masks, full_mask = {}, 2 ** len(left) - 1
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def are_similar(left, right):
    max_len = max(len(left), len(right))
    return (
        5 * abs(len(left) - len(right)) <= max_len
        and 5 * edit_distance(left, right) <= max_len
    )


def brute_force(records):
    lines_by_doc = {
        doc_id: text.split("\n") for doc_id, text in get_texts_by_id(records).items()
    }
    normalized = {
        (doc_id, line_idx): " ".join(regex.findall(r"[^\p{P} \t\r]+", line.lower()))
        for doc_id, lines in lines_by_doc.items()
        for line_idx, line in enumerate(lines)
    }
    first_seen = {
        line: position for position, line in reversed(normalized.items()) if line
    }
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in combinations(first_seen, 2)
        if are_similar(left, right)
    ]
    representatives = set(components(first_seen.values(), edges).values())
    for doc_id, lines in lines_by_doc.items():
        dropped = [
            i
            for i in range(len(lines))
            if normalized[doc_id, i] and (doc_id, i) not in representatives
        ]
        yield doc_id, len(lines), dropped, "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )


@pytest.fixture(scope="module")
def results():
    huge_line = " ".join([LONG_LINE] * 55)
    long_texts = [
        LONG_LINE,
        replace_random_words(LONG_LINE, 1, "one word"),
        huge_line,
        replace_random_words(huge_line, 1, "one word"),
        LONG_TEXT,
    ]
    docs_df = documents(RECORDS)
    long_lines_df = documents(list(enumerate(long_texts, 1)))
    short_pairs_df = documents(
        [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(SHORT_PAIRS)]
    )
    outputs = together(
        lambda: rows(line_dedup.remove_repeated_lines(docs_df)),
        lambda: rows(
            line_dedup.remove_repeated_lines(short_pairs_df), "doc_id", "dropped"
        ),
        lambda: rows(
            line_dedup.remove_repeated_lines(long_lines_df), "doc_id", "dropped"
        ),
        lambda: rows(
            line_dedup.remove_repeated_lines(documents(LINE_VARIANT_RECORDS)),
            "doc_id",
            "dropped",
        ),
        lambda: rows(line_dedup.remove_repeated_lines(docs_df.limit(0))),
    )
    return dict(
        zip(["usual", "short pairs", "long lines", "variants", "empty"], outputs)
    )


def test_keeps_first_line_of_each_component(results):
    mismatches = [
        (actual, expected)
        for actual, expected in zip(results["usual"], brute_force(RECORDS), strict=True)
        if actual != expected
    ]
    # Only variants with several replaced words may be missed, because the edits can alter or shift all their blocks.
    assert all(
        (actual[0] - 100) % 8 > 2 and (actual[2], expected[2]) == ([2], [1, 2])
        for actual, expected in mismatches
    )
    assert (
        len(mismatches)
        <= sum(1 in dropped for _, _, dropped, _ in results["usual"]) / 9
    )
    assert results["usual"][1:5] == [
        (1, 5, [4], "Accept all cookies!\n\nOwn words\n---"),
        (2, 4, [2], "\n---\n"),
        *((doc_id, 1, [], text) for doc_id, text in RECORDS if doc_id in (3, 4)),
    ]


def test_recall_is_at_least_90_percent_across_line_lengths_and_typo_counts():
    pairs = [
        *(make_typo_pair(*case, seed) for case in TYPO_CASES for seed in range(100)),
        *BOILERPLATE_PAIRS,
    ]
    docs_df = documents(
        [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    )
    detected_ids = {
        doc_id
        for doc_id, dropped in rows(
            line_dedup.remove_repeated_lines(docs_df), "doc_id", "dropped"
        )
        if dropped
    }
    similar_ids = {doc_id for doc_id, pair in enumerate(pairs) if are_similar(*pair)}
    assert detected_ids <= similar_ids
    for start in range(0, len(pairs), 100):
        case_ids = similar_ids.intersection(range(start, start + 100))
        assert len(detected_ids & case_ids) >= 0.9 * len(case_ids) > 0


def test_finds_all_variants_of_templated_lines_with_bounded_comparisons(monkeypatch):
    original_verified = line_dedup._verified
    candidate_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda pairs_df, threshold: candidate_dfs.append(pairs_df)
        or original_verified(pairs_df, threshold),
    )
    lines = make_shared_prefix_lines(4000)
    variants = [
        f"{line[: 39 + i]}x{line[40 + i :]}" for i, line in enumerate(lines[:32])
    ]
    result_df = line_dedup.remove_repeated_lines(
        documents(list(enumerate(lines + variants)))
    )
    assert rows(result_df.filter("size(dropped) > 0"), "doc_id") == [
        (len(lines) + n,) for n in range(len(variants))
    ]
    assert sum(
        pairs_df.count() for pairs_df in candidate_dfs
    ) < 3 * line_dedup.DEFAULT_SIMILARITY.crowd * len(lines)


def test_finds_similar_lines_sharing_only_a_high_frequency_block(monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE", 16)
    # Synthetic lines with a common prefix. Variants replace every ninth character after the prefix.
    rng = random.Random(4)
    lines = [
        "x" * 40 + "".join(rng.choices("abcdefghijklmnop", k=size))
        for size in (50, 260)
        for _ in range(40)
    ]
    variants = [
        line[:40] + "".join(c if i % 9 else "0" for i, c in enumerate(line[40:]))
        for line in lines[::4]
    ]
    records = list(enumerate(lines + variants))
    expected = list(brute_force(records))
    assert [doc_id for doc_id, _, dropped, _ in expected if dropped] == list(
        range(len(lines), len(records))
    )
    assert rows(line_dedup.remove_repeated_lines(documents(records))) == expected


def test_finds_all_single_word_variants(results):
    assert results["variants"] == [(doc_id, [1]) for doc_id, _ in LINE_VARIANT_RECORDS]


def test_short_single_word_variants_follow_edit_distance_threshold(results):
    assert results["short pairs"] == [
        (doc_id, [1] if 5 * edit_distance(*pair) <= max(map(len, pair)) else [])
        for doc_id, pair in enumerate(SHORT_PAIRS)
    ]


@pytest.mark.parametrize(
    "rule", [{"percent": 0}, {"percent": 101}, {"crowd": 1}], ids=str
)
def test_rejects_invalid_similarity_config(rule):
    with pytest.raises(ValueError):
        line_dedup.SimilarityConfig(**rule)


@pytest.mark.parametrize("short_line", [0, 15])
def test_verification_fast_paths_match_exact_edit_distance(monkeypatch, short_line):
    monkeypatch.setattr(line_dedup, "_SHORT_LINE", short_line)
    rng = random.Random(3)
    lines = ["".join(rng.choices("aabé  ", k=rng.randint(1, 30))) for _ in range(1500)]
    pairs = [
        (
            line,
            "".join(rng.choice([*[char] * 12, "", "b", f" {char}"]) for char in line)
            or "a",
        )
        for line in lines
    ]
    pairs_df = make_df(
        "number int, line string, other_line string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    assert rows(line_dedup._verified(pairs_df, 80), "number", "linked") == [
        (pair_id, 5 * edit_distance(*pair) <= max(map(len, pair)))
        for pair_id, pair in enumerate(pairs)
    ]


def get_dissimilarity_verdicts(cases):
    cases_df = make_df(
        "number int, one string, other string, edits int",
        [(n, *case) for n, case in enumerate(cases)],
    )
    exceeds_max_edits = line_dedup._lower_bound_exceeds(
        F.col("one"), F.col("other"), F.col("edits")
    )
    return [
        is_dissimilar
        for _, is_dissimilar in rows(cases_df.select("number", exceeds_max_edits))
    ]


def test_lower_bound_prunes_long_lines_sharing_only_a_prefix():
    # Synthetic lines of random letters after a common prefix.
    rng = random.Random(5)
    lines = [
        "x" * 60 + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=3000))
        for _ in range(6)
    ]
    assert all(
        get_dissimilarity_verdicts(
            [(left, right, len(left) // 5) for left, right in combinations(lines, 2)]
        )
    )


def test_lower_bound_never_exceeds_edit_distance():
    # Synthetic lines with few repeated characters, so the bound is tight. Trimming and padding shift the ends widely.
    rng, pairs = random.Random(6), []
    for _ in range(400):
        line = "".join(
            chr(rng.choice([0x4E00, 0x20000]) + rng.randrange(2000)) for _ in range(330)
        )
        left_trim, right_trim, left_pad, right_pad = (
            rng.choice([0, rng.randrange(30)]) for _ in range(4)
        )
        mutated = "".join(
            "x" if rng.random() < 0.05 else char
            for char in line[left_trim : len(line) - right_trim]
        )
        pairs += [
            (line, variant := "y" * left_pad + mutated + "z" * right_pad),
            (variant, line),
        ]
    assert not any(
        get_dissimilarity_verdicts([(*pair, edit_distance(*pair)) for pair in pairs])
    )


def test_deduplicates_very_long_lines(results):
    assert results["long lines"] == [(1, []), (2, [0]), (3, []), (4, [0]), (5, [])]


def test_empty_input(results):
    assert results["empty"] == []
