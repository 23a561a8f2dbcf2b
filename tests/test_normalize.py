"""Tests for payload normalization. All payloads are synthetic, and most are deliberately malformed."""

from feedloom.plans.ingest import normalize
from tests.support import (
    article_envelope,
    at,
    envelope,
    make_df,
    item_envelope,
    rows,
    make_user_envelope,
)


def check(normalize_fn, make_envelope, cases):
    envelopes = [make_envelope(fields) for fields, _ in cases]
    actual = (
        normalize_fn(make_df("story_payloads", envelopes))
        .orderBy("payload_key")
        .toArrow()
        .to_pylist()
    )
    for row, (fields, expected) in zip(actual, cases, strict=True):
        expected = {"validation_errors": [], **expected}
        assert {name: row[name] for name in expected} == expected, fields
        assert row["is_valid"] == (not expected["validation_errors"])


def test_story_items():
    cases = [
        (
            {},
            {
                "source_item_id": "7",
                "url": "https://stories.example/item?id=7",
                "score": 0,
            },
        ),
        (
            {"id": " x ", "parent": [1]},
            {"source_item_id": " x ", "parent_item_id": "[1]"},
        ),
        (
            {"type": 3, "by": 17, "text": " hi\n"},
            {"content_type": "story", "author_username": None, "text": "hi"},
        ),
        (
            {"type": " comment ", "title": None},
            {"content_type": "comment", "url": None},
        ),
        ({"type": "Story", "title": None}, {"content_type": "Story"}),
        ({"score": -3, "descendants": 2**31}, {"score": -3, "comments_count": 0}),
        ({"time": None}, {"posted_at": None}),
        ({"time": " 86400 "}, {"posted_at": at("1970-01-02")}),
        (
            {"time": 1768400000000},
            {"posted_at": None, "validation_errors": ["time:invalid"]},
        ),
        (
            {"id": None, "title": 5, "time": []},
            {
                "source_item_id": "None",
                "url": None,
                "validation_errors": ["time:invalid", "id:missing", "title:missing"],
            },
        ),
    ]
    check(normalize.story_items, lambda fields: item_envelope(7, fields), cases)


def test_user_profiles():
    cases = [
        (
            {"id": " Ada ", "about": 12, "karma": "-8"},
            {"username": "Ada", "about": None, "karma": -8},
        ),
        (
            {"karma": None, "created": True},
            {"karma": 0, "account_created_at": at("1970-01-01T00:00:01")},
        ),
        (
            {"id": 404, "created": "long ago"},
            {"username": None, "validation_errors": ["id:missing", "created:invalid"]},
        ),
    ]
    check(
        normalize.user_profiles, lambda fields: make_user_envelope("ada", fields), cases
    )


def test_articles():
    timestamp_errors = ["published_at:invalid_type", "published_at:null"]
    cases = [
        (
            {"title": " kept ", "description": 5},
            {"title": " kept ", "description": "5", "tags": [], "reading_time": 0},
        ),
        (
            {"comments_count": -3, "public_reactions_count": " 29"},
            {"comments_count": 0, "reactions_count": 29},
        ),
        ({"tag_list": "a, ,b "}, {"tags": ["a", "b"]}),
        ({"tag_list": " ", "tags": ["unused"]}, {"tags": []}),
        ({"tag_list": [], "tags": [" a", None, 1]}, {"tags": [" a", None, "1"]}),
        (
            {"tag_list": {"x": 1}},
            {"tags": [], "validation_errors": ["tags:invalid_type"]},
        ),
        ({"published_timestamp": 0}, {"published_at": at("2026-01-15T10:00")}),
        (
            {"published_timestamp": "nope"},
            {"published_at": None, "validation_errors": timestamp_errors},
        ),
        ({"published_at": ""}, {"validation_errors": timestamp_errors}),
        ({"published_at": None}, {"validation_errors": ["published_at:null"]}),
        (
            {"id": None, "title": 5, "url": "\t", "user": "someone"},
            {
                "source_item_id": "None",
                "validation_errors": [
                    "id:null",
                    "title:null_or_invalid",
                    "url:null_or_invalid",
                    "user.username:null_or_invalid",
                ],
            },
        ),
    ]
    check(normalize.articles, lambda fields: article_envelope(7, fields), cases)


def test_skips_non_object_payloads_and_unmatched_endpoints():
    skipped = [
        envelope(endpoint, {})
        for endpoint in (
            "articles/latest",
            "articles/",
            "articles/1x",
            "articles/1\n",
            None,
        )
    ]
    skipped += [
        article_envelope(1, payload=text)
        for text in ("null", "[]", '"text"', '{"id": 1', None)
    ]
    envelopes = make_df("article_payloads", [*skipped, article_envelope(2)])
    assert rows(normalize.articles(envelopes), "source_item_id") == [("2",)]


def test_long_text_is_not_truncated():
    long_text = "word " * 200_000 + "end"
    envelopes = make_df("story_payloads", [item_envelope(1, {"text": long_text})])
    assert rows(normalize.story_items(envelopes), "text") == [(long_text,)]


def test_trailing_content_makes_payload_unparsable():
    suffixes = [',"end of the JSON text"', ',"end of the JSON text"]', "]", " {}"]
    envelopes = [
        envelope("item/1.json", None, payload='{"id":1,"title":"t"}' + suffix)
        for suffix in suffixes
    ]
    assert rows(normalize.story_items(make_df("story_payloads", envelopes))) == []


def test_numeric_tag_preserves_decimal_point():
    envelopes = make_df(
        "article_payloads", [article_envelope(1, {"tag_list": [5.0, 5, None, "5.0"]})]
    )
    assert rows(normalize.articles(envelopes), "tags") == [(["5.0", "5", None, "5.0"],)]
