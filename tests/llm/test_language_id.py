"""Tests for language identification: cross-parsing checked against substring search, and held-out accuracy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import language_id, queries
from feedloom.llm.corpus import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words
from tests.support import make_df, rows

LABELLED_SCHEMA = "lang string, text string"


def reference_phrases(sample, text):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.tuples(st.text("abcd", max_size=30), st.integers(1, 400))),
)
def test_phrase_counts_match_greedy_longest_match_parsing(sample, repeats):
    sample, texts = sample.encode(), [
        pattern.encode() * count for pattern, count in [("a", 1), *repeats]
    ]
    phrase_counts = language_id.count_phrases(
        [language_id.build_suffix_automaton(sample)], texts
    )
    assert phrase_counts.tolist() == [
        [reference_phrases(sample, text)] for text in texts
    ]


def test_predictions_match_full_text_reference_parsing():
    # Three synthetic languages with one passage each, so that passage is the language's entire sample.
    alphabets = {"one": "abcdef", "three": "cdefgh", "two": "efghij"}
    samples = {
        lang: " ".join(words(25 + len(lang), lang, alphabets[lang]))
        for lang in alphabets
    }
    texts = [
        " ".join(words(20 * n + 1, n, alphabet))
        for n, alphabet in enumerate(8 * [*alphabets.values(), "adgj"])
    ]
    model = language_id.fit(make_df(LABELLED_SCHEMA, list(samples.items())))
    for row in language_id.identify_language(
        documents(list(enumerate(texts))), model
    ).collect():
        text = texts[row.doc_id]
        bits = np.array(
            [
                reference_phrases(sample, text) * np.log2(len(sample) + 256)
                for sample in samples.values()
            ]
        )
        likelihoods = np.exp2(-bits / len(text))
        assert row.lang_pred == list(samples)[bits.argmin()]
        assert (row.score, row.bits_per_byte) == pytest.approx(
            (likelihoods.max() / likelihoods.sum(), bits.min() / len(text))
        )


def test_score_threshold_filters_mixed_language_texts_at_any_length():
    def make_text(count, alphabet):
        return " ".join(words(count, f"{count} {alphabet}", alphabet))

    model = language_id.fit(
        make_df(
            LABELLED_SCHEMA,
            [
                (alphabet, make_text(3000, alphabet))
                for alphabet in ("abcdef", "efghij")
            ],
        )
    )
    monolingual = [(1, make_text(2 * count, "abcdef")) for count in (20, 200, 2000)]
    mixed = [
        (0, f"{make_text(count, 'abcdef')} {make_text(count, 'efghij')}")
        for count in (20, 200, 2000)
    ]
    predictions_df = language_id.identify_language(
        documents(monolingual + mixed), model
    )
    assert rows(predictions_df, "doc_id", "score > 0.8") == 3 * [(0, False)] + 3 * [
        (1, True)
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    correct = [
        is_correct
        for (is_correct,) in rows(predictions_df.filter("held_out"), "lang_pred = lang")
    ]
    assert len(correct) > 250 and sum(correct) > 0.98 * len(correct)


def test_handles_edge_cases_and_low_resource_language():
    # Two synthetic languages that share half of their alphabets.
    training_rows = [("big", " ".join(words(200, n, "abcdefgh"))) for n in range(100)]
    training_rows += [
        ("small", " ".join(words(200, 0, "efghijkl"))),
        (None, "efgh"),
        ("none", None),
        ("none", "12 ?"),
    ]
    model = language_id.fit(make_df(LABELLED_SCHEMA, training_rows))
    assert [lang for lang, _, _ in model] == ["big", "small"]
    assert model == language_id.fit(
        make_df(
            LABELLED_SCHEMA, training_rows[::-1] + 50 * training_rows[:1]
        ).repartition(5)
    )

    records = [
        (1, "Ijk LKJ, fig hill"),
        (2, "a bad cab"),
        (3, "12 – 34 ½"),
        *EDGE_CASE_ROWS,
    ]
    predictions = language_id.identify_language(documents(records), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in records]
    assert [row.lang_pred for row in predictions[:6]] == [
        "small",
        "big",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert rows(language_id.identify_language(documents([]), model)) == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined():
    docs_df = documents([(1, "same")])
    tied_model = language_id.fit(
        make_df(LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert rows(
        language_id.identify_language(docs_df, tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert rows(
        language_id.identify_language(
            docs_df, language_id.fit(make_df(LABELLED_SCHEMA, []))
        )
    ) == [(1, "und", 0.0, None)]


def test_rejects_model_exceeding_size_limit():
    with pytest.raises(ValueError, match="automata take"):
        language_id.fit(
            make_df(LABELLED_SCHEMA, [("a", "some words")]), max_model_bytes=10
        )
