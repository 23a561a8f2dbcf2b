"""Tests for exact deduplication, checked against a brute-force grouping by text."""

from hashlib import sha256

from feedloom.llm import corpus, exact_dedup
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    get_texts_by_id,
    documents,
)
from tests.support import rows, values


def brute_force(records):
    texts = {
        doc_id: ascii_lower(text) for doc_id, text in get_texts_by_id(records).items()
    }
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    return [
        (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, group in groups.items()
    ]


def test_distinguishes_texts_with_shared_blocks():
    # With two-byte blocks, these texts are prefixes, permutations and halves of each other, covering all small widths.
    base_texts = [
        "a",
        "ab",
        "aba",
        "abab",
        "ababab",
        "abababab",
        "ababababab",
        "abba",
        "baab",
        "abé",
        "abÉ",
        "xabé",
    ]
    records = list(
        enumerate(
            [
                *base_texts,
                *(text.upper() for text in base_texts[::2]),
                "abcdab",
                "abcd",
                "cdab",
                "abzzab",
            ]
        )
    )
    assert rows(
        exact_dedup.find_exact_duplicates(documents(records), block_bytes=2)
    ) == brute_force(records)


def test_handles_edge_cases_and_large_duplicate_group():
    records = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT.upper()),
        (2, LONG_TEXT[:-1]),
        *((n, "Same") for n in range(10, 300)),
    ]
    assert rows(
        exact_dedup.find_exact_duplicates(documents(records), block_bytes=40_000)
    ) == brute_force(records)


def test_dedup_keeps_one_row_with_max_id_and_preserves_columns():
    deduped_df = exact_dedup.drop_exact_duplicates(
        documents([(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "b")])
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert rows(deduped_df, "doc_id", "text") == [(2, "A"), (4, "")]


def test_empty_input():
    assert rows(exact_dedup.find_exact_duplicates(documents([]))) == []


def test_lowercases_only_ascii_letters():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x1F000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [all_chars, "AΣ ΣA", "PLAIN", "", None]
    assert values(corpus.ascii_lower, "string", texts) == [
        ascii_lower(text) for text in texts
    ]
