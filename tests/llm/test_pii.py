"""Test PII patterns against reference regexes, belief propagation against enumeration, and the CRF on unseen text.

All names, addresses and numbers in this file are synthetic.
"""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import pii
from feedloom.llm.corpus import read_table
from feedloom.llm.pii_examples import find_email_owner_spans, with_mentions
from feedloom.llm.pii_patterns import passes_luhn, find_pattern_spans
from feedloom.llm.skip_chain import CHAIN, EDGE_KINDS, SKIP, Graph, SkipChainField
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows

REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda matched_text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda matched_text, digits: max(map(int, matched_text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda matched_text, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda matched_text, digits: 8 <= len(digits) <= 15,
    ),
}
FRAGMENTS = [
    *"a@._- +(é٣",
    "1",
    "25",
    "256",
    "0007",
    "1.2.",
    "b.c",
    "a@b.c",
    "4111 1111 1111 1111",
]


@pytest.fixture(scope="module")
def field(spark, sample_dir):
    return pii.fit(
        pii.build_distant_supervision_examples(
            read_table(spark, sample_dir, "documents")
        )
    )


def redacted(field, *texts):
    result_df = pii.detect_pii(
        documents(list(enumerate(texts))), field, with_redacted=True
    )
    return [text for _, text in rows(result_df, "doc_id", "redacted")]


def without_skip_edges(field):
    return replace(
        field,
        couplings=field.couplings * (np.array(EDGE_KINDS) == CHAIN)[:, None, None],
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_luhn_accepts_exactly_one_check_digit():
    assert [digit for digit in range(10) if passes_luhn(f"7992739871{digit}")] == [3]


@pytest.mark.parametrize(
    "closing_edges, tolerance",
    [([], 0.005), ([(2, 4, SKIP)], 0.03)],
    ids=["tree", "loop"],
)
def test_belief_propagation_approximates_exact_marginals(closing_edges, tolerance):
    rng = np.random.default_rng(2)
    field = SkipChainField(
        np.arange(5), rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3))
    )
    edges = [(0, 1, CHAIN), (1, 2, CHAIN), (3, 4, CHAIN), (0, 3, SKIP), *closing_edges]
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        pairwise_score = sum(
            field.couplings[kind, labels[src], labels[dst]] for src, dst, kind in edges
        )
        exact[labels, range(5)] += np.exp(
            field.weights[labels, range(5)].sum() + pairwise_score
        )
    beliefs = field.marginals(Graph(np.arange(5)[:, None], np.array(edges)))
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_mentions(field):
    filler = generate_text(200, "between")
    name_text = f"we met Dr. Okafor today {filler} and then Okafor left"
    phone_text = f"please call +1 (202) 555-0143 soon {filler} or just 555-0143 now"
    assert redacted(
        field, name_text, phone_text, "and then Okafor left", "or just 555-0143 now"
    ) == [
        f"we met Dr. <name> today {filler} and then <name> left",
        f"please call <phone> soon {filler} or just <phone> now",
        "and then Okafor left",
        "or just 555-0143 now",
    ]
    assert redacted(without_skip_edges(field), name_text)[0].endswith(
        "and then Okafor left"
    )


def test_skip_edges_improve_held_out_f1_score(spark, field, large_sample_dir):
    held_out_df = read_table(spark, large_sample_dir, "documents").filter(
        "doc_id > 9700"
    )
    examples = [with_mentions(row.text[:600]) for row in held_out_df.collect()]
    expected_spans = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }

    def compute_f1_score(field):
        tagged_df = pii.detect_pii(
            documents([(n, text) for n, (text, _) in enumerate(examples)]), field
        )
        predicted_spans = {
            (row.doc_id, *span) for row in tagged_df.collect() for span in row.spans
        }
        return (
            2
            * len(predicted_spans & expected_spans)
            / (len(predicted_spans) + len(expected_spans))
        )

    assert compute_f1_score(field) > max(
        0.9, compute_f1_score(without_skip_edges(field)) + 0.05
    )


def test_detects_name_matching_email_local_part(field):
    text = "Ines Varga left. The rest is with ines.varga@mail.example and the.team@mail.example, not Vargas."
    assert find_email_owner_spans(text, find_pattern_spans(text)) == [
        ("name", 0, 4),
        ("name", 5, 10),
    ]
    assert redacted(field, text, "Ines Varga left.", "Dear Customer, welcome") == [
        "<name> left. The rest is with <email> and <email>, not Vargas.",
        "Ines Varga left.",
        "Dear Customer, welcome",
    ]


def test_false_positive_rate_is_low_on_clean_text(spark, field, large_sample_dir):
    clean_df = read_table(spark, large_sample_dir, "documents").filter(
        "text NOT RLIKE '[0-9]{3}|@'"
    )
    assert (
        pii.detect_pii(clean_df, field).filter("size(spans) > size(proven)").count()
        <= 0.001 * clean_df.count()
    )


def test_handles_edge_case_rows(field):
    records = [
        *EDGE_CASE_ROWS,
        (1, "😀 ann@mail.example, 10.0.0.1"),
        (2, "1" * 50_000 + " " + "Word " * 20_000),
    ]
    actual = pii.detect_pii(documents(records), field).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in records]
    assert [(row.doc_id, *span) for row in actual for span in row.spans] == [
        (1, "email", 2, 18),
        (1, "ip", 20, 28),
    ]
    assert rows(pii.detect_pii(documents([]), field)) == []


def test_untrained_crf_redacts_only_pattern_matches():
    untrained_crf = pii.fit(pii.build_distant_supervision_examples(documents([])))
    assert redacted(untrained_crf, "Dr. Okafor 10.0.0.1", "") == ["Dr. Okafor <ip>", ""]
