"""Round-trip tests for landing files and CSV exports, using synthetic edge-case strings."""

import csv
import json
import random
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.plans.ingest import normalize
from feedloom.sources.exports import read_csv, write_csv
from feedloom.sources.landing import (
    parse_envelopes,
    summarize_landing,
    read_landing,
    scan_landing,
    write_landing,
)
from tests.support import at, envelope, make_df, rows

EDGE_CASE_STRINGS = [
    " outer ",
    'a "b", c',
    "line\nbreak",
    "crlf\r\nand cr\r",
    "\\",
    '\\"',
    '"',
    "#hash",
    "é😀",
    "NULL",
    "\t",
    None,
]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(min_size=1), min_size=20))
@example(texts=EDGE_CASE_STRINGS)
@example(
    texts=[
        '""',
        "\0",
        "a\0,b",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "long " * 50_000,
    ]
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("csv"))
    records = [
        (text, n, at("2026-01-15T01:02:03.000004")) for n, text in enumerate(texts)
    ]
    input_df = make_df("text string, n int, time timestamp", records)
    write_csv(input_df, folder, "out")
    assert rows(read_csv(spark, folder, "out", input_df.schema)) == rows(input_df)


def test_csv_part_files_preserve_order_and_parse_with_standard_reader(
    tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = list(enumerate(EDGE_CASE_STRINGS[:-1] * 9))
    write_csv(
        make_df("n int, text string", records[::-1]).orderBy("n"), str(tmp_path), "out"
    )
    part_files = sorted((tmp_path / "out").glob("*.csv"))
    actual_records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual_records += [
                (int(row["n"]), row["text"]) for row in csv.DictReader(csv_file)
            ]
    assert len(part_files) > 1
    assert actual_records == records


def test_empty_csv_overwrites_previous_output_and_includes_header(spark, tmp_path):
    for records in ([(1, "a")], []):
        write_csv(make_df("n int, text string", records), str(tmp_path), "out")
    actual_df = read_csv(spark, str(tmp_path), "out")
    assert (actual_df.columns, actual_df.count()) == (["n", "text"], 0)


def test_folder_with_unrelated_files_is_not_overwritten(tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.csv").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.csv"):
        write_csv(make_df("n int", [(1,)]), str(tmp_path), "out")
    assert (tmp_path / "out" / "notes.csv").read_text() == "kept"


def test_landing_files_preserve_every_payload(spark, tmp_path):
    bodies = [
        {"a": ["é😀", {"b": None}], "c": '"}\n'},
        [1, 2.5],
        "text",
        7,
        False,
        None,
    ]
    envelopes = [
        envelope(f"item/{n}}}", body, "a/b=c +%é") for n, body in enumerate(bodies)
    ]
    envelopes += [
        envelope(None, None, "007", payload=text, source_item_id="1")
        for text in ('{"cut', "{} {}", None)
    ]
    folder = str(tmp_path / "landing")
    write_landing(
        make_df("story_payloads", envelopes * 2).withColumn(
            "source_name", F.lit("stories")
        ),
        folder,
    )

    parsed_files = [
        json.loads(file.read_text(encoding="utf-8"))
        for file in sorted(Path(folder).glob("*/*/part-*"))
    ]
    assert parsed_files[0] == [
        {"endpoint": None, "source_item_id": "1", "payload_key": row["payload_key"]}
        for row in envelopes[-3:]
    ]
    assert [element["payload"] for element in parsed_files[1]] == bodies

    landing_df = read_landing(spark, folder)
    assert [
        json.loads(text)
        for _, text in rows(
            landing_df.filter("batch_id = 'a/b=c +%é'"), "payload_key", "payload"
        )
    ] == bodies
    assert rows(summarize_landing(landing_df).drop("source_name")) == [
        ("007", "none", 3, 0, 3),
        ("a/b=c +%é", "array", 1, 1, 0),
        ("a/b=c +%é", "none", 1, 1, 0),
        ("a/b=c +%é", "object", 1, 1, 0),
        ("a/b=c +%é", "scalar", 3, 3, 0),
    ]


VERBATIM_PAYLOADS = [
    '{"title": "t",  "id":5.0, "payload": 1}',
    "[1, 5.0, 7.00, 1e3]",
    "-0.0",
    r'"a \"]}\\"',
    r'{"id": "\u00e9"}',
]


def test_payloads_round_trip_verbatim_and_normalize_identically(spark, tmp_path):
    envelopes_df = make_df(
        "story_payloads",
        [envelope("item/5.json", None, payload=text) for text in VERBATIM_PAYLOADS],
    )
    write_landing(
        envelopes_df.withColumn("source_name", F.lit("stories")), str(tmp_path)
    )
    landing_df = read_landing(spark, str(tmp_path))
    assert rows(landing_df, "payload_key", "payload") == rows(
        envelopes_df, "payload_key", "payload"
    )
    actual_rows, expected_rows = (
        rows(normalize.story_items(df).drop("processed_at"))
        for df in (landing_df, envelopes_df)
    )
    assert actual_rows == expected_rows


DEEPLY_NESTED_PAYLOADS = [
    "12345678901234567.25",
    '{"a": [1e3,' * 100 + "0" + "]}" * 100,
    "[" * 5000 + "]" * 5000,
    '{"id": 1e3}',
]


@pytest.mark.parametrize(
    "payloads",
    [VERBATIM_PAYLOADS, DEEPLY_NESTED_PAYLOADS],
    ids=["usual", "deeply nested"],
)
def test_collector_file_payloads_are_preserved_regardless_of_formatting(
    spark, tmp_path, payloads
):
    batch_dir = tmp_path / "source_name=stories" / "batch_id=b1"
    batch_dir.mkdir(parents=True)
    elements = [
        f'{{\n "note": {{"payload": [0]}}, "payload" :\n {text} , "endpoint": "e"\n}}'
        for text in payloads
    ]
    (batch_dir / "batch.json").write_text(f" [ {' , '.join(elements)} ]\n")
    actual_rows = rows(
        read_landing(spark, str(tmp_path)), "payload_key", "endpoint", "payload"
    )
    assert [row[1:] for row in actual_rows] == [("e", text) for text in payloads]


def test_large_batch_is_read_by_multiple_tasks(spark, tmp_path, set_conf):
    envelopes_df = make_df(
        "story_payloads", [envelope(f"item/{n}.json", "text " * 50) for n in range(400)]
    )
    write_landing(
        envelopes_df.withColumn("source_name", F.lit("stories")), str(tmp_path)
    )
    set_conf("spark.sql.files.maxPartitionBytes", "16k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert scan_landing(spark, str(tmp_path)).select("split").distinct().count() > 5
    partition_sizes = [
        count
        for _, count in rows(
            read_landing(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def generate_random_json(rng, depth):
    """Generate a random JSON value whose strings contain JSON delimiters and escape characters."""
    text = "".join(
        rng.choices([*',,"\\[]{}: é', "payload"], k=rng.choice([0, 3, 9, 150]))
    )
    if depth and rng.random() < 0.7:
        children = [
            generate_random_json(rng, depth - 1) for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [children, dict(zip(["payload", text, "endpoint"], children))]
        )
    return rng.choice([text, text, 1.5, None])


def test_envelopes_and_keys_are_independent_of_file_split_boundaries(
    spark, tmp_path, set_conf
):
    rng = random.Random(4)
    batch_dir = tmp_path / "source_name=stories" / "batch_id=b1"
    payloads = [
        *(
            json.dumps(generate_random_json(rng, 3), indent=rng.choice([None, 1]))
            for _ in range(60)
        ),
        *DEEPLY_NESTED_PAYLOADS,
    ]
    elements = [
        f'{{"payload":{text},"endpoint":"item/{n},]"}}'
        for n, text in enumerate(payloads)
    ]
    batch_dir.mkdir(parents=True)
    (batch_dir / "batch.json").write_text(f"[{','.join(elements)}]")
    unsplit_rows = rows(
        read_landing(spark, str(tmp_path)), "payload_key", "endpoint", "payload"
    )
    assert unsplit_rows == [
        (unsplit_rows[0][0] + n, f"item/{n},]", text) for n, text in enumerate(payloads)
    ]
    set_conf("spark.sql.files.maxPartitionNum", "4")
    for split_bytes in ("61", "4000"):
        set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
        assert (
            rows(
                read_landing(spark, str(tmp_path)), "payload_key", "endpoint", "payload"
            )
            == unsplit_rows
        )


def test_comma_delimited_fragments_are_concatenated_before_any_shuffle(
    spark, tmp_path, set_conf, writes
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    batch_dir = tmp_path / "source_name=stories" / "batch_id=b1"
    payloads = [json.dumps([n, "a,\\"] * n) for n in range(20)]
    batch_dir.mkdir(parents=True)
    (batch_dir / "batch.json").write_text(
        "[" + ",".join(f'{{"payload":{text}}}' for text in payloads) + "]"
    )
    assert [
        text
        for _, text in rows(
            read_landing(spark, str(tmp_path)), "payload_key", "payload"
        )
    ] == payloads
    first_write_plan, _ = writes[0]
    assert "FileScan text" in first_write_plan and "Exchange" not in first_write_plan


def test_content_other_than_array_of_objects_yields_malformed_envelopes(
    spark, tmp_path
):
    envelope_json = '{"endpoint": "e", "payload": 1}'
    content_by_batch = {
        "a": "<html>",
        "b": envelope_json,
        "c": f"[{envelope_json}][{envelope_json}]",
        "d": "[]",
        "e": f"[7, {envelope_json}, [{envelope_json}]]",
        "skipped": "[{}]",
    }
    for batch_id, content in content_by_batch.items():
        (tmp_path / "source_name=stories" / f"batch_id={batch_id}").mkdir(parents=True)
        (
            tmp_path / "source_name=stories" / f"batch_id={batch_id}" / "batch.json"
        ).write_text(content)
    landing_df = parse_envelopes(
        scan_landing(spark, str(tmp_path)).filter("batch_id != 'skipped'")
    )
    malformed_rows = [(batch_id, None, None) for batch_id in "abbcdee"]
    assert rows(landing_df, "batch_id", "endpoint", "payload") == [
        *malformed_rows,
        ("e", "e", "1"),
    ]


def test_truncated_landing_file_yields_malformed_envelope(spark, tmp_path):
    batch_dir = tmp_path / "source_name=articles" / "batch_id=b1"
    batch_dir.mkdir(parents=True)
    (batch_dir / "batch.json").write_text(
        '[{"endpoint": "articles/1", "payload": {}}, {"endpoint": "artic'
    )
    assert rows(
        read_landing(spark, str(tmp_path)), "batch_id", "endpoint", "payload"
    ) == [("b1", None, None)]


def test_empty_landing_folder_has_no_envelopes(spark, tmp_path):
    assert rows(summarize_landing(read_landing(spark, str(tmp_path)))) == []
