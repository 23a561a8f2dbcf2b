"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re

import pytest

from feedloom.llm import decontamination
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    get_texts_by_id,
    documents,
    generate_text,
    words,
)
from tests.support import make_df, rows

BENCHMARK_SCHEMA = "item_id bigint, text string, words string"
QUESTION_WORDS = words(16, "question")
BENCHMARK = [
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[:12])),
    (10, " ".join(QUESTION_WORDS[:12])),
    (3, "Short, Élan item!"),
    (4, "single"),
    (5, LONG_TEXT[-200:]),
    (6, "?!"),
    (7, None),
    (8, "single file only"),
    (None, "the least id"),
]
RECORDS = [
    *EDGE_CASE_ROWS,
    (1, f"(Before) {'; '.join(QUESTION_WORDS).upper()}. After"),
    (2, " ".join(QUESTION_WORDS[6:])),
    (3, " ".join(QUESTION_WORDS[7:])),
    (4, f"short Élan item {generate_text(20, 4)} Single"),
    (5, "short élan item, short Élan"),
    (6, "- single_single -"),
]


def brute_force(records, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items = [
        (str(item_id), tokenize(text))
        for item_id, text in benchmark
        if item_id is not None and tokenize(text)
    ]
    ngrams = [
        (item_id, tokens[i : i + 10])
        for item_id, tokens in items
        for i in range(max(len(tokens) - 9, 1))
    ]
    for doc_id, text in get_texts_by_id(records).items():
        tokens = tokenize(text)
        matches = [
            (item_id, range(i, i + len(ngram)))
            for item_id, ngram in ngrams
            for i in range(len(tokens))
            if tokens[i : i + len(ngram)] == ngram
        ]
        matched_positions = {pos for _, positions in matches for pos in positions}
        yield doc_id, len(tokens), len(matched_positions), sorted(
            {item_id for item_id, _ in matches}
        ), bool(matches)


@pytest.mark.parametrize(
    "benchmark, max_bytes",
    [(BENCHMARK, 10**6), (BENCHMARK, 2000), (BENCHMARK[:3], 10**6), ([], 10**6)],
    ids=["whole", "in shards", "long items only", "empty"],
)
def test_overlap_matches_brute_force(benchmark, max_bytes):
    overlap_df = decontamination.find_overlap(
        documents(RECORDS),
        make_df(BENCHMARK_SCHEMA, benchmark),
        max_broadcast_bytes=max_bytes,
    )
    assert rows(overlap_df.drop("spans")) == list(brute_force(RECORDS, benchmark))


def test_removes_contaminated_spans_or_documents():
    docs_df = documents([*RECORDS[-6:], (7, None)])
    overlap_df = decontamination.find_overlap(
        docs_df, make_df(BENCHMARK_SCHEMA, BENCHMARK)
    )
    assert rows(decontamination.remove_spans(docs_df, overlap_df)) == [
        (1, "(Before) After"),
        (2, ""),
        RECORDS[-4],
        (4, f"{generate_text(20, 4)} "),
        RECORDS[-2],
        (6, "- "),
        (7, ""),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, overlap_df)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert rows(clean_df, "doc_id") == [(3,), (5,), (7,)]


def test_empty_input():
    assert (
        rows(
            decontamination.find_overlap(
                documents([]), make_df(BENCHMARK_SCHEMA, BENCHMARK)
            )
        )
        == []
    )
