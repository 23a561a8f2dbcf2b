"""Compare single-pass JSON field extraction with VARIANT extraction. Payloads are synthetic and many are malformed."""

from pyspark.sql import functions as F

from feedloom.functions import json_members, json_values
from feedloom.plans.ingest import normalize
from tests.support import article_envelope, make_df, item_envelope, rows

READERS = {
    name: reader
    for name, reader in vars(json_members).items()
    if isinstance(reader, json_members.FieldReader)
}
VALUES = r"""
    null true false 0 -0 7 -7 5.0 5.50 0.0 -0.0 1e2 1E400 -1e400 999999999999999999 9223372036854775808
    123456789012345678901234567890123456789012 "" "7" "007" "-0" "+7" "\t7" "5.0" "1e2" "true" "false" "0" "null"
    "Infinity" "\"Infinity\"" "word" "2026-01-07T17:32:49Z" "a,\u00a0b\tc\n,,\t" "," "\ud83d" "\ud83d\ude00" "{}"
    "[]" "[\"a\"]" "[\u005d" "[\u0022a\"]" "\u005b]" "\u005B\"a\"]" "[new]" [] [""] ["a","b,c"] ["\u00e9","5"]
    ["a\"b"] ["\ud83d\ude00"] ["\ud83d"] [1,5.0] [null] ["a",null] [1e400] [["a"]] {} {"b":1,"a":2} NaN 'a' 01
""".split()
TEXTS = [
    *(f'{{"a": {value}}}' for value in VALUES),
    *(f'{{"in": {{"a": {value}}}}}' for value in VALUES),
    *(f'{{"in": {value}, "a": "word"}}' for value in VALUES),
    *(f'{{"a": "first", "other": {value}, "a": {value}}}' for value in VALUES),
    *(
        f'{{"a": "word"}}{suffix}'
        for suffix in (" ", " x", ",{}", "]", "]}", '],"x":[{}', ',{}],"x":[1', "{}")
    ),
    *VALUES,
    "",
    None,
    '{"a": "word"',
    '{"a": "word",}',
    '{"A": "word"}',
    '{"a": "tab\t"}',
    '{"unread": "x"}',
]


def test_field_readers_match_variant_extraction():
    text = F.col("text")
    parsed_df = json_values.with_parsed_json(
        make_df("text string", [(payload,) for payload in TEXTS]), "value", text
    )
    results = {}
    for name, reader in READERS.items():
        fields = {"outer": ("a", reader), "inner": ("in.a", reader)}
        expected = (
            reader.from_value(json_values.member(F.col("value"), path)).alias(f)
            for f, (path, _) in fields.items()
        )
        results[f"{name}_exact"] = F.when(
            F.col("value").isNotNull(), F.struct(*expected)
        )
        results[name] = json_members.read(text, json_members.scan(text, fields), fields)
    for row in parsed_df.withColumns(results).drop("value").collect():
        assert {name: row[name] for name in READERS} == {
            name: row[f"{name}_exact"] for name in READERS
        }, row.text


def test_typical_payloads_are_normalized_without_variant_parsing(monkeypatch):
    tags = [
        {"tag_list": ["a", "b"]},
        {"tag_list": "a, b"},
        {"tag_list": [], "tags": ["a", "b"]},
    ]
    monkeypatch.setattr(
        F, "try_parse_json", lambda text: F.raise_error(text).cast("variant")
    )
    monkeypatch.setattr(normalize, "_reading", normalize._reading.__wrapped__)
    articles = normalize.articles(
        make_df("article_payloads", [article_envelope(1, fields) for fields in tags])
    )
    assert rows(articles, "source_item_id", "tags", "is_valid") == [
        ("1", ["a", "b"], True)
    ] * len(tags)
    items = normalize.story_items(
        make_df("story_payloads", [item_envelope(7, {"score": 3})])
    )
    assert rows(items, "source_item_id", "score", "is_valid") == [("7", 3, True)]
