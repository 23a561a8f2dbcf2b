"""Tests for warehouse loads: incremental loading, idempotency and failure recovery. All envelopes are synthetic."""

import json
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.plans import cycle
from feedloom.plans.ingest import bronze, history, lineage, loads, silver
from feedloom.plans.quality.integrity import count_star_schema_violations
from feedloom.plans.star import facts, seeds, snapshots
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, STORIES
from feedloom.sources import partitioning
from feedloom.sources.dataset import Dataset
from feedloom.warehouse import Warehouse
from tests.support import (
    Stopped,
    before_as_of,
    article,
    article_batch,
    article_envelope,
    at,
    envelope,
    make_df,
    item_envelope,
    after_as_of,
    get_executed_plan,
    make_profile,
    reading,
    rows,
    story,
    story_batch,
    unreadable,
    make_user_envelope,
    write_dataset,
)

EARLY_BATCH = story_batch(
    "early",
    [
        item_envelope(1, {"score": 5}),
        item_envelope(2, {"type": "poll"}),
        make_user_envelope("ada"),
        make_user_envelope("x", {"id": 4}),
    ],
)
LATE_BATCH = story_batch(
    "late",
    [
        item_envelope(1, {"score": 9, "by": "eve"}),
        item_envelope(70_000),
        item_envelope(3, {"time": 0}),
    ],
    ingested_at=after_as_of(days=2),
)
INVALID_BATCH = story_batch(
    "spoiled", [item_envelope(1, {"title": None})], ingested_at=after_as_of(days=3)
)
INCOMPLETE_BATCH = [item_envelope(4, batch_id="incomplete")]
STORY_ENVELOPES = EARLY_BATCH + LATE_BATCH + INVALID_BATCH + INCOMPLETE_BATCH


def load_stories(warehouse, envelopes):
    return loads.run_load(
        warehouse, loads.STORY_LOAD, make_df("story_payloads", envelopes)
    )


def snapshot_warehouse(warehouse):
    """Return the rows of every non-empty table, excluding write timestamps and revision numbers."""

    def read_without_write_metadata(spec):
        table_df = warehouse.read(spec).drop("started_at", "finished_at", "revision")
        is_index = spec in tables.BATCH_INDEX.values()
        return (
            table_df.groupBy("batch_id", "day").sum("envelope_count")
            if is_index
            else table_df
        )

    return {
        spec.name: rows(read_without_write_metadata(spec))
        for spec in tables.ALL_TABLES
        if warehouse.table(spec).partitions
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    load_stories(warehouse, STORY_ENVELOPES)
    return warehouse


@pytest.fixture(scope="module")
def loaded_contents(loaded):
    return snapshot_warehouse(loaded)


def test_load_populates_every_layer(loaded):
    audit = rows(
        loaded.read(tables.LOAD_RUNS[STORIES]),
        "batch_id",
        "status",
        "failure",
        *loads.COUNT_COLUMNS,
    )
    assert audit == [
        ("early", "success", None, 6, 4, 1),
        ("incomplete", "rejected", "feeds", 0, 0, 0),
        ("late", "success", None, 5, 3, 2),
        ("spoiled", "success", None, 3, 1, 0),
    ]
    assert rows(loaded.read(tables.STORY_CONTENT), "source_item_id", "is_valid") == [
        ("1", False),
        ("3", True),
        ("70000", True),
    ]
    assert rows(loaded.read(tables.USER_PROFILES), "username") == [("ada",)]
    posts = rows(
        facts.read_posts(loaded), "source_item_id", "author", "score", "snapshot_count"
    )
    assert posts == [("1", "eve", 9, 2), ("70000", "ada", 0, 1)]


def test_rejected_rows_are_quarantined_with_reason(loaded):
    records = dict(rows(loaded.read(tables.QUARANTINE[STORIES]), "reason", "record"))
    assert sorted(records) == [
        "content_type_allowed",
        "date_in_calendar",
        "username_not_null",
    ]
    assert json.loads(records["content_type_allowed"])["content_type"] == "poll"


def test_read_batches_scans_only_matching_partitions(loaded):
    batch_df = bronze.read_batches(
        loaded, STORIES, make_df("batch_id string", [("late",)])
    )
    assert rows(batch_df, "payload_key") == sorted(
        (row["payload_key"],) for row in LATE_BATCH
    )
    assert sum("/bronze/" in file for file in batch_df.inputFiles()) == 1
    assert len(loaded.read(tables.ENVELOPES[STORIES]).inputFiles()) > 1


def test_read_batches_prunes_bronze_partitions_by_revision(warehouse):
    for item_id, batch_id in enumerate(["before", "wanted", "between", "wanted"]):
        bronze.append(
            warehouse,
            STORIES,
            make_df("story_payloads", [item_envelope(item_id, batch_id=batch_id)]),
        )
    before_dir, _, between_dir, _ = warehouse.table(
        tables.ENVELOPES[STORIES]
    ).live_folders()
    with unreadable([before_dir, between_dir]):
        batch_df = bronze.read_batches(
            warehouse, STORIES, make_df("batch_id string", [("wanted",)])
        )
        assert rows(batch_df, "item_key", "revision") == [("1", 2), ("3", 4)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*revision#\d+L >= 2.*dynamicpruning",
        get_executed_plan(batch_df),
    )


def test_new_batch_does_not_read_existing_bronze_index_or_audit_files(warehouse):
    load_stories(warehouse, EARLY_BATCH)
    specs = (
        by_source[STORIES]
        for by_source in (tables.ENVELOPES, tables.BATCH_INDEX, tables.LOAD_RUNS)
    )
    # The new batch is ingested on the same day but maps to a different index shard.
    with unreadable(
        folder for spec in specs for folder in warehouse.table(spec).live_folders()
    ):
        load_stories(
            warehouse,
            story_batch("next", [item_envelope(7)], ingested_at=after_as_of(hours=2)),
        )
    audit = rows(
        warehouse.read(tables.LOAD_RUNS[STORIES]), "batch_id", "status", "bronze_count"
    )
    assert audit == [("early", "success", 6), ("next", "success", 3)]


def test_files_read_by_bronze_append_do_not_grow_with_history(
    warehouse, writes, monkeypatch
):
    monkeypatch.setattr(partitioning, "SHARDS", 1)

    def append_batch(batch_number):
        return bronze.append(
            warehouse,
            STORIES,
            make_df("story_payloads", [item_envelope(1, batch_id=f"b{batch_number}")]),
        )

    index_file_counts = []
    append_batch(0)
    for batch_number in range(1, 9):
        writes.clear()
        with unreadable(warehouse.table(tables.ENVELOPES[STORIES]).live_folders()):
            append_batch(batch_number)
        index_file_counts.append(
            len(
                {file for _, files in writes for file in files if "batch_index" in file}
            )
        )
    assert max(index_file_counts[4:]) <= max(index_file_counts[:4])
    assert append_batch(0) == (0, 0)


def test_load_processes_batch_previously_streamed_into_bronze(warehouse):
    bronze.append(warehouse, STORIES, make_df("story_payloads", EARLY_BATCH))
    assert [
        load_stories(warehouse, envelopes).inserted
        for envelopes in (INVALID_BATCH, EARLY_BATCH)
    ] == [3, 0]
    audit = rows(
        warehouse.read(tables.LOAD_RUNS[STORIES]), "batch_id", "status", "bronze_count"
    )
    assert audit == [("early", "success", 6), ("spoiled", "success", 3)]


def test_lineage_matches_payload_keys_stored_by_load(loaded):
    lineage_df = lineage.trace_items(
        loads.STORY_LOAD, make_df("story_payloads", STORY_ENVELOPES)
    )
    for spec, column in (
        (tables.STORY_CONTENT, "silver_payload_key"),
        (tables.FACT_POST, "fact_payload_key"),
    ):
        stored_keys = rows(loaded.read(spec), "source_item_id", "payload_key")
        assert (
            rows(lineage_df.filter(f"{column} IS NOT NULL"), "source_item_id", column)
            == stored_keys
        )


def test_out_of_order_and_replayed_batches_produce_same_tables(
    warehouse, loaded_contents
):
    assert load_stories(warehouse, LATE_BATCH + INVALID_BATCH).inserted == 8
    assert load_stories(warehouse, STORY_ENVELOPES).inserted == 6
    assert load_stories(warehouse, STORY_ENVELOPES).inserted == 0
    actual = snapshot_warehouse(warehouse)
    # Author timestamps come from the load that first inserted the author, so they depend on load order.
    assert [row[:3] for row in actual["gold.dim_author"]] == [
        row[:3] for row in loaded_contents["gold.dim_author"]
    ]
    assert {**actual, "gold.dim_author": None} == {
        **loaded_contents,
        "gold.dim_author": None,
    }


def test_repeatedly_interrupted_load_matches_uninterrupted_load(
    warehouse, loaded_contents, stop_once_at
):
    for spec in (
        tables.ENVELOPES[STORIES],
        tables.BATCH_INDEX[STORIES],
        tables.DIM_AUTHOR,
    ):
        stop_once_at(spec)
        with pytest.raises(Stopped):
            load_stories(warehouse, STORY_ENVELOPES)
        assert rows(warehouse.read(tables.FACT_POST)) == []
    for spec in (tables.FACT_POST, tables.LOAD_RUNS[STORIES]):
        stop_once_at(spec)
        with pytest.raises(Stopped):
            loads.process_open_batches(warehouse, loads.STORY_LOAD)
    loads.process_open_batches(warehouse, loads.STORY_LOAD)
    assert snapshot_warehouse(warehouse) == loaded_contents


@pytest.mark.parametrize(
    "load, batch, detail",
    [
        (loads.STORY_LOAD, story_batch, item_envelope),
        (loads.ARTICLE_LOAD, article_batch, article_envelope),
    ],
    ids=[STORIES, ARTICLES],
)
def test_batch_delivered_in_parts_matches_single_delivery(
    spark, warehouse, load, batch, detail
):
    complete_batch = batch("b1", [detail(1)])
    reference_warehouse = Warehouse.scratch(spark)
    # An incomplete part that fails validation, the remainder, then late parts smaller and larger than all prior data.
    parts = [
        complete_batch[:1],
        complete_batch[1:],
        [detail(2)],
        [detail(n) for n in range(3, len(complete_batch) + 9)],
    ]

    def load_deliveries(target, deliveries):
        inserted = [
            loads.run_load(target, load, make_df("story_payloads", part)).inserted
            for part in deliveries
        ]
        return inserted, snapshot_warehouse(target)

    (inserted, actual), (_, expected) = run_concurrently(
        spark,
        lambda: load_deliveries(warehouse, parts),
        lambda: load_deliveries(reference_warehouse, [sum(parts, [])]),
    )
    assert inserted == [0, len(complete_batch), 1, len(parts[-1])]
    assert actual == expected


def test_malformed_late_envelope_is_quarantined_without_rejecting_batch(warehouse):
    for part in (
        article_batch("b1", [article_envelope(1)]),
        [envelope(None, {}), article_envelope(2)],
    ):
        append_result = loads.land_batches(
            warehouse, loads.ARTICLE_LOAD, make_df("article_payloads", part)
        )
    assert append_result == (1, 1)
    assert rows(warehouse.read(tables.LOAD_RUNS[ARTICLES]), "status") == [("running",)]


def test_load_scans_input_twice_and_parses_each_payload_once(
    spark, warehouse, tmp_path, writes
):
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, article_payloads=article_batch("b1", [article_envelope(1)])
        ),
    )
    loads.run_load(warehouse, loads.ARTICLE_LOAD, dataset.article_payloads)
    assert (
        sum(
            any(file.endswith("article_payloads.parquet") for file in files)
            for _, files in writes
        )
        == 2
    )
    assert sum(plan.count("parseJson") for plan, _ in writes) == 1


@pytest.mark.parametrize(("days", "shuffles"), [(0, 1), (30, 2)])
def test_payloads_are_reshuffled_only_when_spanning_many_days(
    spark, warehouse, tmp_path, writes, days, shuffles
):
    items = [item_envelope(1), item_envelope(2, ingested_at=after_as_of(days=days))]
    dataset = Dataset(
        spark, write_dataset(tmp_path, story_payloads=story_batch("b1", items) * 2)
    )
    assert (
        loads.land_batches(warehouse, loads.STORY_LOAD, dataset.story_payloads).inserted
        == 4
    )
    assert [
        plan.count("Exchange hashpartitioning")
        for plan, _ in writes
        if "item_key" in plan
    ] == [shuffles]


def test_payloads_are_hash_partitioned_by_item_when_batch_already_exists(
    warehouse, writes
):
    loads.land_batches(
        warehouse, loads.STORY_LOAD, make_df("story_payloads", EARLY_BATCH)
    )
    duplicate = item_envelope(1, {"score": 6}, batch_id="early", payload_key=-1)
    incoming_df = make_df(
        "story_payloads", [duplicate, item_envelope(5, batch_id="early"), *LATE_BATCH]
    )
    assert loads.land_batches(
        warehouse, loads.STORY_LOAD, incoming_df
    ).inserted == 1 + len(LATE_BATCH)
    insert_plan = [plan for plan, _ in writes if "item_key" in plan][-1]
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)[^)]*item_key", insert_plan
    ) == ["endpoint"]
    assert (
        rows(warehouse.read(tables.ENVELOPES[STORIES]).filter("payload_key = -1")) == []
    )


def test_only_previously_rejected_batches_are_revalidated(warehouse):
    validation_calls = []

    def validation_spy(envelopes_df):
        validation_calls.append(rows(envelopes_df.groupBy("batch_id").count()))
        return loads.STORY_LOAD.verdicts(envelopes_df)

    load = replace(loads.STORY_LOAD, verdicts=validation_spy)
    loads.land_batches(warehouse, load, make_df("story_payloads", INCOMPLETE_BATCH))
    incoming_df = make_df(
        "story_payloads",
        [
            *story_batch("incomplete", []),
            *EARLY_BATCH,
            item_envelope(9, batch_id="short"),
        ],
    )
    assert loads.land_batches(warehouse, load, incoming_df).inserted == 3 + len(
        EARLY_BATCH
    )
    assert validation_calls[2:] == [[("incomplete", 3)]]
    assert rows(warehouse.read(tables.REJECTED_ENVELOPES[STORIES]), "batch_id") == [
        ("short",)
    ]


def test_upsert_prunes_incoming_rows_per_id_block(warehouse, writes):
    ids = [str(block * partitioning.IDS_PER_BLOCK) for block in range(4)]
    silver.ITEMS.adopt(
        warehouse,
        make_df(
            "story_content", [story(item_id, score=1) for item_id in [*ids[:3], "odd"]]
        ),
    )
    versions_df = silver.ITEMS.versions(
        make_df(
            "story_payloads", [item_envelope(int(n), {"score": 2}) for n in ids[1:]]
        )
    )
    silver.ITEMS.upsert(warehouse, versions_df)
    assert re.findall(
        r"PartitionFilters: [^\]]*incoming_unit#\d+ = (\d+)", writes[-1][0]
    ) == ["1", "2"]
    assert dict(
        rows(warehouse.read(tables.STORY_CONTENT), "source_item_id", "score")
    ) == {ids[0]: 1, "odd": 1, **dict.fromkeys(ids[1:], 2)}


def test_reprocess_corrects_only_rows_from_requested_batches(warehouse):
    faulty_table = replace(
        silver.ITEMS,
        versions=lambda df: silver.ITEMS.versions(df).withColumn("score", F.lit(-1)),
    )
    envelopes = [
        *EARLY_BATCH,
        item_envelope(8, {"score": 8}, batch_id="early"),
        *LATE_BATCH,
        *INCOMPLETE_BATCH,
    ]
    loads.run_load(
        warehouse,
        replace(loads.STORY_LOAD, silver_tables=(faulty_table,)),
        make_df("story_payloads", envelopes),
    )
    bronze_version = warehouse.table(tables.ENVELOPES[STORIES]).version

    batch_ids_df = make_df(
        "batch_id string", [("early",), ("incomplete",), ("unknown",)]
    )
    assert loads.reprocess(warehouse, loads.STORY_LOAD, batch_ids_df) == 1
    assert rows(
        warehouse.read(tables.STORY_CONTENT).filter("score != -1"),
        "source_item_id",
        "score",
    ) == [("8", 8)]
    assert rows(warehouse.read(tables.FACT_POST), "source_item_id", "score") == [
        ("1", -1),
        ("70000", -1),
        ("8", 8),
    ]
    assert rows(
        warehouse.read(tables.FACT_SNAPSHOT).filter("source_item_id = '1'"), "score"
    ) == [(-1,), (5,)]
    assert warehouse.table(tables.ENVELOPES[STORIES]).version == bronze_version


def test_cycle_is_idempotent_and_builds_report_despite_failed_checks(warehouse):
    states = []
    for _ in range(2):
        cycle.run_cycle(
            warehouse,
            {STORIES: make_df("story_payloads", EARLY_BATCH + INCOMPLETE_BATCH)},
            after_as_of(hours=3),
        )
        states.append(snapshot_warehouse(warehouse))
    assert states[0] == states[1]
    assert warehouse.read(tables.QUALITY_RESULTS).filter("NOT passed").count() == 3
    assert rows(warehouse.read(tables.REPORT_STORIES), "source_item_id", "score") == [
        ("1", 5)
    ]


def test_rejected_batch_is_accepted_once_complete(warehouse):
    deliveries = [
        (EARLY_BATCH[1:2], "rejected", "feeds"),
        (EARLY_BATCH[:1], "rejected", "items"),
        (EARLY_BATCH[1:], "running", None),
    ]
    for envelopes, *expected in deliveries:
        loads.land_batches(
            warehouse, loads.STORY_LOAD, make_df("story_payloads", envelopes)
        )
        assert rows(warehouse.read(tables.LOAD_RUNS[STORIES]), "status", "failure") == [
            tuple(expected)
        ]
    assert warehouse.read(tables.ENVELOPES[STORIES]).count() == len(EARLY_BATCH)


def test_resume_does_not_close_batch_with_late_envelopes_missing_from_bronze(
    warehouse, stop_once_at
):
    loads.land_batches(
        warehouse, loads.STORY_LOAD, make_df("story_payloads", EARLY_BATCH[:-1])
    )
    stop_once_at(tables.ENVELOPES[STORIES])
    with pytest.raises(Stopped):
        load_stories(warehouse, EARLY_BATCH)
    loads.process_open_batches(warehouse, *loads.LOADS.values())
    assert (
        loads.land_batches(
            warehouse, loads.STORY_LOAD, make_df("story_payloads", EARLY_BATCH)
        ).inserted
        == 1
    )


def test_article_tags_accumulate_and_batch_without_articles_fails(warehouse):
    envelopes = [
        *article_batch("b1", [article_envelope(1, {"tag_list": ["go", None, "go"]})]),
        *article_batch(
            "b2",
            [article_envelope(1, {"tag_list": "Go", "public_reactions_count": 4})],
            ingested_at=after_as_of(days=1),
        ),
        *article_batch("b3", []),
    ]
    loads.run_load(
        warehouse, loads.ARTICLE_LOAD, make_df("article_payloads", envelopes)
    )
    assert rows(facts.read_posts(warehouse), "tags", "score", "reactions_count") == [
        (["Go", "go"], 0, 4)
    ]
    statuses = rows(warehouse.read(tables.LOAD_RUNS[ARTICLES]), "batch_id", "status")
    assert statuses == [("b1", "success"), ("b2", "success"), ("b3", "failed")]


def test_story_and_article_loads_can_run_concurrently(spark, warehouse):
    articles_df = make_df(
        "article_payloads",
        article_batch("b1", [article_envelope(1, {"url": "https://stories.example"})]),
    )
    run_concurrently(
        spark,
        lambda: load_stories(warehouse, EARLY_BATCH),
        lambda: loads.run_load(warehouse, loads.ARTICLE_LOAD, articles_df),
    )
    assert rows(
        facts.read_posts(warehouse), "source_name", "author", "snapshot_count"
    ) == [
        ("articles", "bo", 1),
        ("stories", "ada", 1),
    ]
    [shared_key] = rows(warehouse.read(tables.DIM_DOMAIN), "domain_key")
    assert rows(warehouse.read(tables.FACT_POST), "domain_key") == [
        shared_key,
        shared_key,
    ]


def test_bronze_ignores_late_arriving_duplicate(warehouse):
    duplicate = envelope(
        "articles?tag=a", "second", source_item_id="", ingested_at=after_as_of(hours=6)
    )
    originals = [
        envelope("articles?tag=a", "first"),
        envelope(None, {}),
        envelope("articles/1", None, payload=None),
    ]
    assert bronze.append(
        warehouse, ARTICLES, make_df("article_payloads", originals * 2)
    ) == (1, 2)
    assert bronze.append(
        warehouse, ARTICLES, make_df("article_payloads", [duplicate])
    ) == (0, 0)
    assert bronze.append(
        warehouse, ARTICLES, make_df("article_payloads", originals)
    ) == (0, 0)
    assert rows(warehouse.read(tables.ENVELOPES[ARTICLES]), "payload") == [('"first"',)]


def test_ingested_version_replaces_imported_row_regardless_of_timestamp(warehouse):
    silver.ITEMS.adopt(
        warehouse,
        make_df(
            "story_content", [story(1, text="old", processed_at=after_as_of(days=9))]
        ),
    )
    silver.merge_envelopes(
        warehouse, silver.ITEMS, make_df("story_payloads", [item_envelope(1)])
    )
    assert rows(warehouse.read(tables.STORY_CONTENT), "text", "batch_id") == [
        (None, "b1")
    ]


def test_profile_history_adds_version_for_reverted_value_and_is_idempotent(warehouse):
    karma_by_hour = [(1, 1), (2, 5), (3, 5), (4, 1)]
    envelopes = [
        make_user_envelope(
            "ada", {"karma": karma}, ingested_at=after_as_of(hours=hours)
        )
        for hours, karma in karma_by_hour
    ]
    for _ in range(2):
        history.rebuild_profile_versions(
            warehouse,
            make_df("user_profiles", [make_profile("ada")]),
            make_df("story_payloads", envelopes),
        )
    assert rows(
        warehouse.read(tables.PROFILE_VERSIONS),
        "valid_from",
        "valid_to",
        "is_current",
        "karma",
    ) == [
        (after_as_of(), after_as_of(hours=2), False, 1),
        (after_as_of(hours=2), after_as_of(hours=4), False, 5),
        (after_as_of(hours=4), None, True, 1),
    ]


def test_backfill_and_initialization_are_idempotent(warehouse):
    stories_df = make_df(
        "story_content", [story(1), story(2, posted_at=at("2019-12-31T23:59"))]
    )
    articles_df = make_df(
        "article_content", [article(1, author_username="ada", tags=["go", "Go"])]
    )
    states = []
    for _ in range(2):
        seeds.initialize_warehouse(warehouse)
        facts.backfill(warehouse, stories_df, articles_df)
        states.append(snapshot_warehouse(warehouse))
    assert states[0] == states[1]
    assert all(warehouse.table(spec).version for spec in tables.ALL_TABLES)
    row_counts = {name: len(table_rows) for name, table_rows in states[0].items()}
    assert [
        row_counts[f"gold.dim_{name}"]
        for name in ("source", "hour", "date", "author", "tag")
    ] == [2, 24, 5844, 2, 2]
    assert (row_counts["gold.fact_post"], row_counts["audit.story_quarantine"]) == (
        2,
        1,
    )


def test_integrity_check_detects_missing_dimension_rows(warehouse):
    facts.backfill(
        warehouse,
        make_df("story_content", [story(1), story(2)]),
        make_df("article_content", [article(1, tags=["go"])]),
    )
    domain_table = warehouse.table(tables.DIM_DOMAIN)
    domain_table.drop(domain_table.partitions)
    assert rows(count_star_schema_violations(warehouse).filter("NOT passed")) == [
        ("fact_domain_key_exists", 3, False)
    ]


def test_every_integrity_constraint_detects_violations(warehouse):
    facts.backfill(
        warehouse,
        make_df("story_content", []),
        make_df("article_content", [article(1, tags=["go"])]),
    )
    snapshots.upsert_readings(
        warehouse,
        make_df(
            "metric_readings", [reading(1, before_as_of(), 0, source_name=ARTICLES)]
        ),
    )
    check_results = dict(
        rows(count_star_schema_violations(warehouse), "constraint_name", "passed")
    )
    assert len(check_results) == 17 and all(check_results.values())

    dimensions = (tables.DIM_AUTHOR, tables.DIM_DOMAIN, tables.DIM_TAG)
    for table in map(
        warehouse.table,
        (tables.FACT_POST, tables.FACT_SNAPSHOT, tables.BRIDGE_POST_TAG, *dimensions),
    ):
        unmatched_keys = {
            name: F.hash(F.lit(table.spec.name))
            for name in table.spec.schema.names
            if name.endswith("_key")
        }
        orphans_df = table.read().withColumns(
            {**unmatched_keys, "source_item_id": F.lit(table.spec.name)}
        )
        table.append(table.read().union(table.conform(orphans_df)))
    assert rows(count_star_schema_violations(warehouse).filter("passed")) == []


def test_late_arriving_older_post_does_not_update_author(warehouse):
    for post in (
        story(1, posted_at=before_as_of(days=1)),
        story(2, posted_at=before_as_of(days=9), processed_at=after_as_of(hours=1)),
    ):
        facts.load_authors(
            warehouse, facts.story_candidates(make_df("story_content", [post]))
        )
    assert rows(warehouse.read(tables.DIM_AUTHOR), "username", "first_seen_at") == [
        ("ada", before_as_of(days=1))
    ]
