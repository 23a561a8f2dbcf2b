"""Test content-defined chunking and the removal of injected duplicate passages."""

import random
import re
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import substring_dedup
from feedloom.llm.corpus import read_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
    together,
    words,
)
from tests.support import rows


@settings(deadline=None)
@given(st.binary(max_size=200), st.integers(1, 12))
def test_cut_points_are_local_minima_of_rolling_hash(text, radius):
    hashes, rolling_hash = [], 0
    for byte in text:
        rolling_hash = (
            2 * rolling_hash + int(substring_dedup._GEAR_TABLE[byte])
        ) % 2**16
        hashes.append(rolling_hash)
    cut_points = [0]
    for i in range(radius, len(text) - radius):
        if (
            hashes[i] == min(hashes[i - radius : i + radius + 1])
            and i + 1 - cut_points[-1] > radius
        ):
            cut_points.append(i + 1)
    assert substring_dedup.find_cut_points(text, radius) == (
        [*cut_points, len(text)] if text else []
    )


def test_insertion_affects_only_nearby_cut_points():
    text = generate_text(500, "shift").encode()
    shifted_cuts = {cut - 3 for cut in substring_dedup.find_cut_points(b"new" + text)}
    assert {
        cut for cut in substring_dedup.find_cut_points(text) if cut > 40
    } <= shifted_cuts


def test_repeated_word_is_chunked_identically_after_any_prefix():
    texts = [
        f"{generate_text(count, count)} {'again ' * 70}".encode()
        for count in range(1, 9)
    ]
    interior_chunks = {
        text[start:end]
        for text in texts
        for start, end in pairwise(substring_dedup.find_cut_points(text)[5:-2])
    }
    assert len(interior_chunks) == 1


def test_removes_duplicate_passages_from_all_but_first_document():
    records, expected = list(EDGE_CASE_ROWS), {
        doc_id: (0, text) for doc_id, text in get_texts_by_id(EDGE_CASE_ROWS).items()
    }

    def add_document(doc_id, passage, removed):
        prefix = f"{generate_text(doc_id % 40, doc_id)} <{doc_id}"
        suffix = f"{doc_id}> {generate_text(30, -doc_id)}"
        records.append((doc_id, f"{prefix} {passage} {suffix}"))
        expected[doc_id] = (
            (len(passage.split()), f"{prefix}  {suffix}")
            if removed
            else (0, records[-1][1])
        )

    for i in range(60):
        add_document(100 + i, generate_text(80, "in many documents"), removed=i > 0)
        for copy_index in (0, 1):
            add_document(
                200 + 2 * i + copy_index,
                " ".join(words(50, i, "abcdeéß漢")),
                removed=copy_index,
            )
            add_document(
                400 + 2 * i + copy_index,
                generate_text(49, f"too short {i}"),
                removed=False,
            )
    records += [
        (9500, LONG_TEXT),
        (9501, f"{generate_text(60, 'self')} {generate_text(60, 'self')}"),
    ]
    expected |= {9500: (20_000, ""), 9501: (0, records[-1][1])}

    docs_df = documents(records)
    actual, empty_result = together(
        lambda: substring_dedup.remove_duplicate_passages(docs_df).collect(),
        lambda: rows(substring_dedup.remove_duplicate_passages(docs_df.limit(0))),
    )
    assert sorted(
        (row.doc_id, (row.removed_words, row.text)) for row in actual
    ) == sorted(expected.items())
    [(start, end)] = next(row.spans for row in actual if row.doc_id == 201)
    assert dict(records)[201].encode()[start:end].decode() == " ".join(
        words(50, 0, "abcdeéß漢")
    )
    assert empty_result == []


def brute_force(records, width=substring_dedup.MIN_WORDS):
    """Yield each document's ID and the byte spans covered by word windows that also occur in an earlier document."""
    first_doc_by_window = {}
    for doc_id, text in get_texts_by_id(records).items():
        data, covered = text.encode(), set()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for i in range(len(word_spans) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    data[word_spans[i][0] : word_spans[i + width - 1][1]], doc_id
                )
                != doc_id
            ):
                covered.update(range(i, i + width))
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(word_spans)), covered.__contains__)
            if is_covered
        ]
        yield doc_id, [(word_spans[run[0]][0], word_spans[run[-1]][1]) for run in runs]


def test_duplicate_spans_match_brute_force():
    records = []
    for i in range(20):
        passage = words(51 + i % 4, f"passage {i}")
        # Earlier documents contain fragments from the start and end of the passage, each below the minimum length.
        records.append(
            (2 * i, f"{' '.join(passage[3:24])} {generate_text(20, f'start {i}')}")
        )
        records.append(
            (2 * i + 1, f"{generate_text(20, f'end {i}')} {' '.join(passage[-24:-3])}")
        )
        periodic_words, source_words = words(1 + i % 3, f"period {i}") * 60, words(
            51, f"tiny {i}"
        )
        for variant, duplicate_words in enumerate(
            [passage, periodic_words[:52], [word[0] for word in source_words]], 1
        ):
            for doc_id in (100 * variant + i, 100 * variant + 50 + i):
                records.append(
                    (
                        doc_id,
                        f"{generate_text(doc_id % 7, doc_id)} {' '.join(duplicate_words)} {generate_text(9, -doc_id)}",
                    )
                )
    actual = substring_dedup.remove_duplicate_passages(documents(records)).collect()
    assert sorted((row.doc_id, list(map(tuple, row.spans))) for row in actual) == list(
        brute_force(records)
    )
    assert sum(bool(row.spans) for row in actual) == 60


def collect_duplicate_spans(docs_df, **options):
    span_rows = (
        substring_dedup.remove_duplicate_passages(docs_df, **options)
        .select("doc_id", "spans")
        .collect()
    )
    return sorted((doc_id, list(map(tuple, spans))) for doc_id, spans in span_rows)


def get_removed_byte_offsets(doc_spans):
    return {
        (doc_id, offset)
        for doc_id, spans in doc_spans
        for start, end in spans
        for offset in range(start, end)
    }


def test_chunk_only_mode_finds_passage_despite_insertion():
    first_half = generate_text(70, "first half")
    second_half = generate_text(70, "second half")
    records = [
        (
            1,
            f"{generate_text(20, 1)} {first_half} {second_half} {generate_text(20, -1)}",
        ),
        (2, f"{generate_text(33, 2)} {first_half} {second_half}"),
        (3, f"{first_half} <inserted> {second_half} {generate_text(7, 3)}"),
    ]
    actual = sorted(
        substring_dedup.remove_duplicate_passages(
            documents(records), exact=False
        ).collect()
    )
    assert [row.text for row in actual] == [
        records[0][1],
        f"{generate_text(33, 2)} ",
        f" <inserted>  {generate_text(7, 3)}",
    ]

    seen_chunks = set()
    for row, (_, text) in zip(actual, records):
        chunks = [
            text[start:end]
            for start, end in pairwise(substring_dedup.find_cut_points(text.encode()))
        ]
        assert (row.n_chunks, row.n_repeated_chunks) == (
            len(chunks),
            sum(chunk in seen_chunks for chunk in chunks),
        )
        seen_chunks.update(chunks)


def test_chunk_only_mode_finds_most_duplicates_and_exact_mode_finds_all(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    exact_spans, chunk_only_spans, unchunked_spans = together(
        lambda: collect_duplicate_spans(docs_df),
        lambda: collect_duplicate_spans(docs_df, exact=False),
        lambda: collect_duplicate_spans(docs_df, exact=False, radius=2000),
    )
    assert exact_spans == list(brute_force(rows(docs_df, "doc_id", "text")))
    assert get_removed_byte_offsets(chunk_only_spans) <= get_removed_byte_offsets(
        exact_spans
    )
    assert (
        len(get_removed_byte_offsets(unchunked_spans))
        < 0.95 * len(get_removed_byte_offsets(exact_spans))
        < len(get_removed_byte_offsets(chunk_only_spans))
    )


@pytest.mark.parametrize("width, radius", [(3, 2), (12, 4)])
def test_texts_spliced_mid_word_match_brute_force(width, radius):
    rng = random.Random(width)
    texts = [" ".join(words(150, seed, "abé")) for seed in range(3)]
    for _ in range(300):
        splice_points = [
            (text, rng.randrange(len(text))) for text in rng.choices(texts, k=3)
        ]
        separator = rng.choice(["", " ", "\n", "x"])
        texts.append(
            separator.join(
                text[offset * rng.randrange(2) : offset + 150]
                for text, offset in splice_points
            )[:900]
        )
    rng.shuffle(texts)
    records = list(enumerate(texts))
    assert collect_duplicate_spans(
        documents(records), min_words=width, radius=radius
    ) == list(brute_force(records, width))
