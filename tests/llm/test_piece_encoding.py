"""Test token IDs, offsets and decoding against the sentencepiece library."""

from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from feedloom.llm import piece_encoding
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import make_df, rows

RECORDS = [
    *EDGE_CASE_ROWS,
    (1, "  Two  spaces ▁mark <s> 𝔘 12.5\r\n"),
    (2, "ﬁne ½ ｶﾞ e\u0301\u200b ㍿ "),
]


@pytest.fixture(scope="module", params=["as published", "with a character map"])
def model_file(request, tmp_path_factory):
    """Return a model path. The published model has no character normalization, so an NFKC variant is also tested."""
    if request.param == "as published":
        return piece_encoding.resolve_model_path()
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path = tmp_path_factory.mktemp("model") / "nfkc.model"
    path.write_bytes(
        Path(piece_encoding.resolve_model_path()).read_bytes()
        + normalizer.serialized_model_proto()
    )
    return str(path)


def encode_with_library(processor, text):
    encoded = processor.encode(text, return_type="offset_mapping", return_bytes=True)
    return encoded["ids"], encoded["offsets"]


def test_ids_offsets_and_decoded_text_match_sentencepiece(model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    actual = piece_encoding.encode(
        documents(RECORDS), model_file, with_decoded=True
    ).collect()
    assert [
        (row.doc_id, (row.ids, list(pairwise(row.offsets))), row.decoded)
        for row in actual
    ] == [
        (
            doc_id,
            encode_with_library(processor, text or ""),
            processor.decode(processor.encode(text or "")),
        )
        for doc_id, text in RECORDS
    ]


def test_encoder_matches_sentencepiece_on_arbitrary_text(model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    encoder = piece_encoding._Encoder(Path(model_file).read_bytes())

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text() | st.text("the ▁\n\t\u0301\u3000¨ﬁ½ｶﾞ\u200b\x00é𝔘"),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        encoded = [encoder.encode(text.encode()) for text in texts]
        actual = [
            (ids.tolist(), list(pairwise(offsets.tolist()))) for ids, offsets in encoded
        ]
        assert actual == [encode_with_library(processor, text) for text in texts]

    assert_encodings_match()


def test_encode_decode_round_trip():
    model_path = piece_encoding.resolve_model_path()
    decoded_df = piece_encoding.decode(
        piece_encoding.encode(documents(EDGE_CASE_ROWS), model_path), model_path
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    null_ids_df = make_df("doc_id bigint, ids array<int>", [(1, None), (2, [None])])
    assert rows(piece_encoding.decode(null_ids_df, model_path)) == [(1, ""), (2, "")]


def test_empty_input_returns_no_rows():
    assert (
        rows(piece_encoding.encode(documents([]), piece_encoding.resolve_model_path()))
        == []
    )
