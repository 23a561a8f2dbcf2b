"""Unit tests for column expressions, using hand-picked inputs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.functions import json_values, numbers, text, times, urls
from tests.support import at, make_df, rows, values


def check(expression, data_type, cases):
    assert values(expression, data_type, [value for value, _ in cases]) == [
        expected for _, expected in cases
    ]


def assert_json_reads(reader, cases):
    parsed_df = json_values.with_parsed_json(
        make_df("text string", [(raw_json,) for raw_json in cases]),
        "value",
        F.col("text"),
    )
    assert (
        dict(rows(parsed_df.select("text", reader(F.col("value")).alias("read"))))
        == cases
    )


def test_domain_extraction_rules():
    cases = {
        "HTTPS://WWW.A.com:80/x": (
            "WWW.A.com:80",
            "www.a.com:80",
            "https:",
            "a.com:80",
        ),
        "https://www.A.com?q=/": ("www.A.com", "a.com", "www.a.com?q=", "a.com?q="),
        "a.com?x=1": ("stories.example", None, "a.com?x=1", "a.com?x=1"),
        "//user@b.com#top": ("user@b.com", "user@b.com", "unknown", ""),
        "": ("stories.example", None, "unknown", ""),
        None: ("stories.example", None, "unknown", None),
    }
    for index, extract_domain in enumerate(
        [urls.authority_domain, urls.clean_domain, urls.dim_domain, urls.report_domain]
    ):
        check(
            extract_domain,
            "string",
            [(url, domains[index]) for url, domains in cases.items()],
        )


def test_link_key():
    check(
        urls.link_key,
        "string",
        [
            ("HTTP://www.A.com/Page//?x#y", "a.com/page"),
            ("https:///", ""),
            ("a#b?c", "a"),
        ],
    )


def test_clean_text_trims_only_unicode_whitespace():
    whitespace = "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}\x85\t"
    non_whitespace = "\N{ZERO WIDTH SPACE}"
    check(
        text.clean_text,
        "string",
        [
            (f"{whitespace}a b{whitespace}", "a b"),
            (whitespace, None),
            (non_whitespace, non_whitespace),
        ],
    )


def test_words_are_ascii_tokens_of_at_least_three_characters():
    check(
        text.words,
        "string",
        [
            ("Héllo, World-42", ["llo", "world"]),
            ("\N{KELVIN SIGN}elvin", ["elvin"]),
            ("a b", []),
            (None, []),
        ],
    )
    check(
        text.distinct_keywords,
        "string",
        [("Using Rust and rust FOR 2026", ["rust", "2026"])],
    )


def test_tag_set():
    check(
        text.tag_set,
        "array<string>",
        [([" Go", "go", "", None, "\tc"], ["\tc", "go"]), ([], [])],
    )


def test_truncate_text_counts_code_points():
    check(
        lambda title: text.truncate_text(title, 5),
        "string",
        [("😀" * 5, "😀" * 5), ("😀" * 6, "😀😀..."), (None, "")],
    )


def test_array_literal_quotes_ambiguous_elements():
    tags = ["a", "", None, "Null", "b c", "x\n", 'q"\\', "{", "é"]
    check(
        text.array_literal,
        "array<string>",
        [(tags, '{a,"",NULL,"Null","b c","x\n","q\\"\\\\","{",é}'), ([], "{}")],
    )


def test_ratio_rounds_half_away_from_zero():
    cases = [
        ([201, 200], Decimal("1.01")),
        ([-201, 200], Decimal("-1.01")),
        ([1, 3], Decimal("0.33")),
        ([1, 0], None),
    ]
    check(
        lambda pair: numbers.two_decimal_ratio(pair[0], pair[1]), "array<bigint>", cases
    )


def test_iso_timestamp_parsing():
    valid_cases = {
        "2026-01-08": "2026-01-08T00:00",
        "2026-01-08 05:33:50": "2026-01-08T05:33:50",
        "2026-01-08T05:00Z": "2026-01-08T05:00",
        "2026-01-08T06:33:19,25-08:00": "2026-01-08T14:33:19.250",
        "2026-01-08T00:00:00.1234567+0630": "2026-01-07T17:30:00.123456",
        "20260108T05": "2026-01-08T05:00",
        "2026-W02-4": "2026-01-08T00:00",
        "2026W01": "2025-12-29T00:00",
        "2026-W53-7T05:30-01": "2027-01-03T06:30",
        "2026-01-08T05:00:00+19:00": "2026-01-07T10:00",
        "2026-01-08 00:00:00.5-2359": "2026-01-08T23:59:00.5",
    }
    invalid_inputs = [
        "2026",
        "2026-1-8",
        "2026-02-30",
        "2026-01-08T24:00",
        " 2026-01-08",
        "2026-01-08\n",
        "0000-01-01",
        "now",
        "",
    ]
    invalid_inputs += [
        "2025-W53-1",
        "2026-W00",
        "2026-W02-8",
        "2026-W024",
        "2026-01-08T05:00+24:00",
        "2026-01-08+19:00",
    ]
    cases = [
        *((value, at(expected)) for value, expected in valid_cases.items()),
        *((value, None) for value in invalid_inputs),
    ]
    check(times.from_iso_text, "string", cases)


def test_epoch_seconds_outside_years_1_to_9999_return_null():
    cases = [
        (253402300799, at("9999-12-31T23:59:59")),
        (253402300800, None),
        (-62135596801, None),
        (2**63 - 1, None),
    ]
    check(times.from_epoch_seconds, "bigint", cases)


def test_weeks_start_on_monday_across_year_boundary():
    cases = [
        (at("2026-01-04T23:59:59"), date(2025, 12, 29)),
        (at("2026-01-05T00:00"), date(2026, 1, 5)),
    ]
    check(times.week_start, "timestamp", cases)


def test_local_date_rolls_over_at_local_midnight():
    assert times.local_date(datetime(2026, 1, 15, 17, 29), "Asia/Yangon") == date(
        2026, 1, 15
    )
    assert times.local_date(at("2026-01-15T17:30"), "Asia/Yangon") == date(2026, 1, 16)


def test_reversed_date_range_is_rejected():
    with pytest.raises(ValueError, match="before it starts"):
        times.explode_date_range(date(2026, 1, 2), date(2026, 1, 1))


def test_json_parsing_requires_exactly_one_complete_value():
    valid_cases = {
        "null": "null",
        " true ": "boolean",
        "1e3": "number",
        '"5"': "string",
        "[]": "array",
        "{}\n": "object",
    }
    malformed_inputs = [
        "",
        "{} x",
        "{}}",
        "1,2",
        "[1]]",
        "[1",
        '"open',
        "{'a':1}",
        "NaN",
        "[1,]",
        None,
    ]
    assert_json_reads(
        json_values.json_type, {**valid_cases, **dict.fromkeys(malformed_inputs)}
    )


def test_duplicate_json_key_uses_last_value():
    assert_json_reads(
        lambda value: json_values.as_text(json_values.member(value, "a")),
        {'{"a":1,"a":"b"}': "b", "[]": None},
    )


def test_json_values_convert_to_text():
    unchanged = [
        "5",
        "5.0",
        "-50.0",
        "0.0",
        "5.5",
        str(10**30),
        "true",
        '[1,"a"]',
        '{"a":null}',
    ]
    assert_json_reads(
        json_values.as_text,
        {
            **{raw_json: raw_json for raw_json in unchanged},
            '" 5 "': " 5 ",
            "null": None,
        },
    )


def test_json_values_convert_to_integers_and_ids():
    integer_cases = {
        "-5.7": -5,
        "1e3": 1000,
        "true": 1,
        '" +12\\n"': 12,
        '"1e3"': None,
        '"4.5"': None,
        "1e30": None,
        "[]": None,
    }
    assert_json_reads(json_values.as_integer, integer_cases)
    assert_json_reads(
        json_values.as_id,
        {
            "-7": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "7.0": None,
            '"7"': None,
        },
    )


def test_empty_json_values_convert_to_null():
    empty = ["null", "false", "0", "0.00", "0e5", '""', "[ ]", "{}"]
    non_empty = ['"0"', '"[]"', '" "', "[0]", "true"]
    assert_json_reads(
        lambda value: json_values.null_if_empty(value).isNull(),
        {raw_json: raw_json in empty for raw_json in empty + non_empty},
    )
