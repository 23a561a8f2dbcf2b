"""Tests for table storage and keyed merge operations."""

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.operators import dimensions, lookups, merge
from feedloom.operators.lookups import stored_rows
from feedloom.sources.files import Folder
from feedloom.sources.partitioning import IDS_PER_BLOCK, by_hour_range, by_id_block
from feedloom.sources.table import ConcurrentWriteError, TableSpec
from feedloom.tables import DIM_AUTHOR, DIM_TAG, STORY_CONTENT, USER_PROFILES
from tests.support import (
    Stopped,
    before_as_of,
    at,
    make_df,
    after_as_of,
    get_executed_plan,
    make_profile,
    rows,
    count_scanned_rows,
    story,
    unreadable,
)

SPEC = TableSpec(
    "test.things",
    "id string, version int, value string",
    ("id",),
    by_id_block("id"),
    buckets=4,
)
SECOND_BLOCK_ID = str(IDS_PER_BLOCK + 1)


def things(*records):
    return make_df(SPEC.ddl, records)


@pytest.fixture
def table(warehouse):
    table = warehouse.table(SPEC)
    table.append(things(("1", 5, "one"), (SECOND_BLOCK_ID, 5, "far")))
    return table


def test_missing_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.read(SPEC).dtypes == [
        ("id", "string"),
        ("version", "int"),
        ("value", "string"),
    ]
    assert warehouse.table(SPEC).append(things()) == 0
    assert rows(warehouse.read(SPEC)) == []


def test_insert_absent_counts_only_new_rows(table):
    incoming_df = things(("1", 9, "ignored"), ("text id", 1, "new"))
    assert [merge.insert_absent(table, incoming_df) for _ in range(2)] == [1, 0]
    assert rows(table.read(), "value") == [("far",), ("new",), ("one",)]


def test_upsert_replaces_entire_rows(table):
    merge.upsert(table, things(("1", 1, None), ("2", 1, "two")))
    assert rows(table.read()) == [
        ("1", 1, None),
        (SECOND_BLOCK_ID, 5, "far"),
        ("2", 1, "two"),
    ]


def test_upsert_latest_prefers_incoming_row_on_version_tie(table):
    merge.upsert_latest(
        table,
        things(("1", 5, "corrected"), (SECOND_BLOCK_ID, 5, "mended")),
        ["version"],
    )
    assert rows(table.read(), "value") == [("corrected",), ("mended",)]


def test_upsert_latest_ignores_older_versions(table):
    merge.upsert_latest(
        table,
        things(
            ("1", 4, "older"),
            (SECOND_BLOCK_ID, 7, None),
            (SECOND_BLOCK_ID, 6, "between"),
        ),
        ["version"],
    )
    assert rows(table.read()) == [("1", 5, "one"), (SECOND_BLOCK_ID, 7, None)]


def test_update_columns_preserves_other_columns_and_does_not_insert(table):
    updates_df = make_df(
        "id string, version int", [("1", 6), (SECOND_BLOCK_ID, 5), ("3", 9)]
    )
    merge.update_columns(
        table, updates_df, only_if=F.col("new.version") > F.col("version")
    )
    assert rows(table.read()) == [("1", 6, "one"), (SECOND_BLOCK_ID, 5, "far")]


def test_replace_where_with_empty_input_deletes_matching_rows(table):
    merge.replace_where(table, F.col("value") == "far", things())
    assert rows(table.read()) == [("1", 5, "one")]


def test_merge_rewrites_only_affected_partitions(table):
    affected_folder, unaffected_folder = table.live_folders()
    merge.upsert_latest(table, things(("2", 1, "two")), ["version"])
    assert unaffected_folder in table.live_folders()
    assert table.unused_folders() == [affected_folder]


def test_interrupted_merge_leaves_table_unchanged(warehouse, table, stop_once_at):
    rows_before = rows(table.read())
    stop_once_at(SPEC)
    with pytest.raises(Stopped):
        merge.upsert(table, things(("1", 6, "lost")))
    assert rows(warehouse.read(SPEC)) == rows_before


def test_reads_are_snapshot_isolated(table):
    snapshot_df = table.read()
    merge.upsert(table, things(("1", 6, "changed")))
    assert rows(snapshot_df, "value") == [("far",), ("one",)]


def test_append_from_stale_version_raises_concurrent_write_error(warehouse, table):
    merge.upsert(warehouse.table(SPEC), things(("2", 1, "first")))
    with pytest.raises(ConcurrentWriteError):
        table.append(things(("3", 1, "second")))
    assert rows(warehouse.read(SPEC), "value") == [("far",), ("first",), ("one",)]


def test_merge_retries_after_concurrent_write(warehouse, table):
    merge.upsert(warehouse.table(SPEC), things(("2", 1, "first")))
    merge.upsert(table, things(("3", 1, "second")))
    assert rows(warehouse.read(SPEC), "value") == [
        ("far",),
        ("first",),
        ("one",),
        ("second",),
    ]


def test_table_opens_at_latest_version(warehouse, table):
    for batch_id in range(12):
        table._publish({}, {"stream": batch_id})
        assert warehouse.table(SPEC).progress == {"stream": batch_id}


def test_only_one_concurrent_writer_commits_each_version(warehouse, monkeypatch):
    num_writers, original_claim = 4, Folder._claim
    barrier = threading.Barrier(num_writers)

    def claim_after_barrier(*args):
        barrier.wait(timeout=60)
        return original_claim(*args)

    monkeypatch.setattr(Folder, "_claim", claim_after_barrier)
    with ThreadPoolExecutor(num_writers) as pool:
        for trial in range(10):
            tables = [warehouse.table(SPEC) for _ in range(num_writers)]
            futures = [
                pool.submit(table._publish, {}, {f"turn {trial}": n})
                for n, table in enumerate(tables)
            ]
            conflicted = [
                isinstance(future.exception(), ConcurrentWriteError)
                for future in futures
            ]
            assert conflicted == [
                n != warehouse.table(SPEC).progress[f"turn {trial}"]
                for n in range(num_writers)
            ]


def test_upsert_latest_only_appends_to_merge_on_read_table(warehouse):
    spec = replace(
        SPEC,
        ddl=f"{SPEC.ddl}, revision bigint",
        latest_by=lambda: ["version", "revision"],
    )
    table = warehouse.table(spec)
    for record in [("1", 5, "first"), ("1", 5, "corrected"), ("1", 4, "older")]:
        merge.upsert_latest(table, things(record), ["version"])
    assert (rows(table.read()), table.unused_folders()) == (
        [("1", 5, "corrected", 2)],
        [],
    )
    table.compact(max_writes=1)
    assert rows(table.scan(), "id", "version", "value") == [("1", 5, "corrected")]


def test_compaction_preserves_rows(table):
    table.append(things(("2", 1, "two")))
    rows_before = rows(table.read())
    assert table.compact(max_writes=1) == ["0"]
    assert len(table.live_folders()) == 2
    assert rows(table.read()) == rows_before


def test_new_id_blocks_create_partitions_and_invalid_ids_use_fallback_partition(table):
    table.append(
        things(
            *(
                (str(item_id), 1, None)
                for item_id in (5000 * IDS_PER_BLOCK, "None", -3, 2**50, 2**60)
            )
        )
    )
    assert table.partitions == ["0", "1", "5000", "other"]


def test_add_to_totals_is_idempotent_per_micro_batch(warehouse):
    spec = TableSpec(
        "test.totals", "name string, count bigint, total bigint", ("name",)
    )
    for batch_id, deltas in [
        (0, [("a", 1, 5), ("b", 1, 2)]),
        (0, [("a", 1, 5)]),
        (1, [("a", 1, -5), ("b", -1, -2)]),
    ]:
        merge.add_to_totals(
            warehouse.table(spec),
            make_df(spec.ddl, deltas),
            ["count", "total"],
            "stream",
            batch_id,
        )
    assert rows(warehouse.read(spec)) == [("a", 2, 0)]


def test_surrogate_keys_stay_unique_and_stable_despite_hash_collisions(
    warehouse, monkeypatch
):
    original_hash = dimensions._hashed_key

    def colliding_hash(key_columns, attempt):
        return (
            F.pmod(original_hash(key_columns, attempt), F.lit(4))
            if attempt < 2
            else original_hash(key_columns, attempt)
        )

    def load_tags(tag_numbers):
        tags_df = make_df(
            "tag_name string", [(f"tag {number}",) for number in tag_numbers]
        )
        add_key = dimensions.load_dimension(
            warehouse.table(DIM_TAG), tags_df, ["tag_name"]
        )
        return dict(rows(add_key(tags_df), "tag_name", "tag_key"))

    monkeypatch.setattr(dimensions, "_hashed_key", colliding_hash)
    first_keys = load_tags(range(10))
    second_keys = load_tags(range(5, 20))
    assert all(
        second_keys[name] == key
        for name, key in first_keys.items()
        if name in second_keys
    )
    stored_tags = rows(warehouse.read(DIM_TAG), "tag_name", "tag_key")
    assert dict(stored_tags) == {**first_keys, **second_keys}
    assert len(stored_tags) == len({key for _, key in stored_tags}) == 20


def authors(spark, start, end):
    names_df = spark.range(start, end).selectExpr(
        "'stories' AS source_name", "concat('author ', id) AS username"
    )
    timestamp_exprs = (
        f"timestamp(NULL) AS {name}"
        for name in ("first_seen_at", "valid_from", "valid_to")
    )
    return names_df.selectExpr("*", *timestamp_exprs, "true AS is_current")


def test_author_lookup_scan_stays_bounded_as_dimension_grows(spark, warehouse):
    table = warehouse.table(DIM_AUTHOR)
    natural_key = ["source_name", "username"]

    def look_up_authors(start, end):
        return stored_rows(
            table,
            authors(spark, start, end).withColumn(
                "author_key", dimensions._hashed_key(natural_key, 0)
            ),
        )

    for size in (3_000, 300_000):
        dimensions.load_dimension(table, authors(spark, 0, size), natural_key)
        assert [
            count_scanned_rows(look_up_authors(-num_new, 0)) for num_new in (10, 500)
        ] == [0, 0]
        assert rows(look_up_authors(2998, 3000), "username") == [
            ("author 2998",),
            ("author 2999",),
        ]
        assert count_scanned_rows(look_up_authors(size - 2, size)) <= 3_000


@pytest.mark.parametrize("most_keys", [2, 100], ids=["joined", "probed"])
def test_lookup_matches_keys_with_special_characters(warehouse, monkeypatch, most_keys):
    monkeypatch.setattr(lookups, "MAX_PROBED_KEYS", most_keys)
    # Synthetic keys containing characters with special meaning in SQL.
    keys = ["", "it's", "back\\slash\\", "${env:HOME}", "100%", "é\n😀"]
    table = warehouse.table(replace(SPEC, buckets=0, looked_up=True))
    table.append(things(*((key, 1, None) for key in [*keys, "other"])))
    lookup_keys_df = make_df(
        "id string", [(key,) for key in [*keys, *keys, "absent", None]]
    )
    assert rows(stored_rows(table, lookup_keys_df), "id") == sorted(
        (key,) for key in keys
    )
    assert rows(stored_rows(table, lookup_keys_df.limit(0))) == []


def get_operators_between_scan_and_join(plan):
    """Yield the set of operator names between each bucketed scan in a plan and its join."""
    lines = [line.lstrip(" :+-*()0123456789") for line in plan.splitlines()]
    for scan_index in (
        index for index, line in enumerate(lines) if "Bucketed: true" in line
    ):
        operators = [line.split()[0] for line in reversed(lines[:scan_index])]
        yield set(operators[: operators.index("SortMergeJoin")])


@pytest.mark.parametrize(
    "change",
    [
        merge.upsert,
        lambda table, incoming_df: merge.upsert_latest(table, incoming_df, ["version"]),
        lambda table, incoming_df: merge.update_columns(
            table, incoming_df.drop("value"), F.lit(True)
        ),
    ],
    ids=["upsert", "upsert_latest", "update_columns"],
)
def test_merge_scans_target_buckets_once_without_shuffle_or_sort(
    warehouse, writes, change
):
    table = warehouse.table(SPEC)
    ids = [str(block * IDS_PER_BLOCK + n) for block in range(3) for n in range(40)]
    table.append(things(*((item_id, 1, "stored") for item_id in ids)))
    # The second merge relies on the bucketing and sort order written by the first.
    for version in (2, 3):
        with unreadable(table.live_folders(["2"])):
            change(
                table,
                things(*((item_id, version, "stored") for item_id in ids[:80:version])),
            )
        merge_plan, _ = writes[-1]
        assert [
            operators - {"Project"}
            for operators in get_operators_between_scan_and_join(merge_plan)
        ] == [set(), set()]
        assert merge_plan.count("Exchange") == 2
        assert len(table.read().inputFiles()) == 3 * SPEC.buckets
    expected_versions = {
        item_id: 3 if item_id in ids[:80:3] else 2 if item_id in ids[:80:2] else 1
        for item_id in ids
    }
    assert rows(table.read(), "id", "version") == sorted(expected_versions.items())


def test_merge_disables_dictionary_encoding_for_high_cardinality_columns(warehouse):
    table = warehouse.table(STORY_CONTENT)
    for score in (1, 2):
        merge.upsert(
            table,
            make_df(
                STORY_CONTENT.ddl, [story(n, score=score) for n in range(0, 400, score)]
            ),
        )
    for file in table.read().inputFiles():
        columns = (
            pq.read_metadata(file.removeprefix("file://"))
            .row_group(0)
            .to_dict()["columns"]
        )
        has_dictionary = {
            column["path_in_schema"]: column["has_dictionary_page"]
            for column in columns
        }
        assert [has_dictionary[name] for name in ("title", "url", "content_type")] == [
            False,
            False,
            True,
        ]
    assert rows(table.read().groupBy("title", "score").count()) == [
        ("A title", 1, 200),
        ("A title", 2, 200),
    ]


def test_merge_uses_single_join_when_partition_count_exceeds_limit(
    table, writes, monkeypatch
):
    monkeypatch.setattr(merge, "_MAX_JOINS", 1)
    merge.upsert_latest(
        table,
        things(("1", 4, "older"), (SECOND_BLOCK_ID, 7, None), ("new", 1, "new")),
        ["version"],
    )
    assert writes[-1][0].count("SortMergeJoin") == 1
    assert rows(table.read()) == [
        ("1", 5, "one"),
        (SECOND_BLOCK_ID, 7, None),
        ("new", 1, "new"),
    ]


def test_reading_latest_profiles_does_not_shuffle(warehouse):
    table = warehouse.table(USER_PROFILES)
    for karma in (1, 2):
        table.append(
            make_df(
                USER_PROFILES.ddl,
                [make_profile(f"user {n}", karma=karma) for n in range(0, 9, karma)],
            )
        )
    assert "Exchange" not in get_executed_plan(table.read())
    assert rows(table.read(), "username", "karma") == [
        (f"user {n}", 2 - n % 2) for n in range(9)
    ]


def test_hours_in_same_batch_share_partition_not_rewritten_by_new_hours(warehouse):
    table = warehouse.table(
        TableSpec(
            "test.hours",
            "hour timestamp, version int",
            ("hour",),
            by_hour_range("hour"),
        )
    )

    def upsert_hours(version, *hours):
        merge.upsert_latest(
            table,
            make_df(table.spec.ddl, [(hour, version) for hour in hours]),
            ["version"],
        )

    upsert_hours(1, *(before_as_of(hours=hours) for hours in (20, 18, 12, 10, 1)))
    with unreadable(table.live_folders()):
        upsert_hours(1, after_as_of(), at("1700-01-01T00:00"))
        upsert_hours(
            1, after_as_of(hours=1), before_as_of(hours=14), before_as_of(hours=16)
        )
    with unreadable(table.live_folders({*table.partitions} - {"2026-01-15T05-16"})):
        upsert_hours(2, before_as_of(hours=12), before_as_of(hours=11))
    assert table.partitions == [
        "1700-01-01T00-00",
        "2026-01-14T21-23",
        *(
            f"2026-01-15T{hour_range}"
            for hour_range in ("01-03", "05-16", "17-17", "18-18")
        ),
    ]
    assert rows(table.read().groupBy("version").count()) == [(1, 9), (2, 2)]
