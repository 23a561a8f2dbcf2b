"""Quality checks and reports on stored silver tables match a full scan without reading old partitions."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.plans.ingest import loads, silver
from feedloom.plans.posts import posts_by_source
from feedloom.plans.quality import checks, gate
from feedloom.plans.quality.profiles import ProfiledSilver
from feedloom.plans.reports import sheets
from feedloom.settings import SOURCE_NAMES
from feedloom.sources.partitioning import IDS_PER_BLOCK
from tests.support import (
    AS_OF,
    before_as_of,
    article,
    comment,
    make_df,
    item_envelope,
    rows,
    story,
    story_batch,
    unreadable,
)

CONTENT_TABLES = (tables.STORY_CONTENT, tables.ARTICLE_CONTENT)
SUCCESSFUL_LOAD_STATUSES = dict.fromkeys(SOURCE_NAMES, "success")


def make_id_in_block(block, offset=0):
    return block * IDS_PER_BLOCK + offset


@pytest.fixture
def warehouse(warehouse):
    """Seed silver with old stories in ID blocks 0 to 2, only a comment in block 3, and recent stories in block 4."""
    stories = [
        story(
            make_id_in_block(0), posted_at=before_as_of(days=400), title=None, url=None
        ),
        story(make_id_in_block(0, 1), posted_at=None),
        story(make_id_in_block(1), posted_at=before_as_of(days=30), url=None),
        story(make_id_in_block(2), posted_at=before_as_of(days=2)),
        comment(make_id_in_block(3), 1),
        *(
            story(make_id_in_block(4, n), posted_at=before_as_of(days=n, hours=1))
            for n in range(4)
        ),
    ]
    silver.ITEMS.adopt(warehouse, make_df("story_content", stories))
    silver.ARTICLE_DETAILS.adopt(
        warehouse,
        make_df("article_content", [article(1, published_at=before_as_of(days=3))]),
    )
    return warehouse


def forbid_partition_reads(warehouse, *blocks):
    story_table, article_table = map(warehouse.table, CONTENT_TABLES)
    return unreadable(
        [*story_table.live_folders(map(str, blocks)), *article_table.live_folders()]
    )


def test_merged_profiles_match_full_scan_after_load_reprocess_and_partition_drop(
    warehouse,
):
    def assert_matches_full_scan(*unchanged_blocks):
        expected = rows(
            checks.measure(posts_by_source(*map(warehouse.read, CONTENT_TABLES)), AS_OF)
        )
        with forbid_partition_reads(warehouse, *unchanged_blocks):
            metrics_df = ProfiledSilver(warehouse).measure(AS_OF)
            assert rows(metrics_df) == expected
        return rows(
            metrics_df.filter("source_name = 'stories'"), "row_count", "null_rows"
        )[0]

    ProfiledSilver(warehouse)
    assert assert_matches_full_scan(0, 1, 2, 3, 4) == (8, 2)

    # Load with a faulty transform, overwriting the newest story with an earlier post time and inserting another story.
    faulty_items = replace(
        silver.ITEMS,
        versions=lambda df: silver.ITEMS.versions(df).withColumn("url", F.col("text")),
    )
    backdated_item = item_envelope(
        make_id_in_block(4), {"time": int(before_as_of(days=5).timestamp())}
    )
    payloads_df = make_df(
        "story_payloads",
        story_batch(
            "b1", [backdated_item, item_envelope(make_id_in_block(5), {"time": 9})]
        ),
    )
    loads.run_load(
        warehouse, replace(loads.STORY_LOAD, silver_tables=(faulty_items,)), payloads_df
    )
    assert assert_matches_full_scan(0, 1, 2, 3) == (9, 4)

    loads.reprocess(warehouse, loads.STORY_LOAD, payloads_df)
    assert assert_matches_full_scan(0, 1, 2, 3) == (9, 2)

    warehouse.table(tables.STORY_CONTENT).drop(["0"])
    assert assert_matches_full_scan(1, 2, 3, 4, 5) == (7, 1)


def test_gate_reads_only_partitions_that_changed_or_have_posts_from_last_day(warehouse):
    def assert_report_matches_full_scan(expected_count):
        report_rows = rows(warehouse.read(tables.REPORT_STORIES))
        assert report_rows == rows(
            sheets.top_stories(warehouse.read(tables.STORY_CONTENT), AS_OF)
        )
        assert len(report_rows) == expected_count

    ProfiledSilver(warehouse)
    with forbid_partition_reads(warehouse, 0, 1, 2, 3):
        gate_result = gate.run_stored_gate(warehouse, SUCCESSFUL_LOAD_STATUSES, AS_OF)
    assert_report_matches_full_scan(1)
    assert (
        gate_result.alert_due
        and "stories null_rate_check, articles freshness_check" in gate_result.message
    )

    # A post from exactly one day ago has an old ID, and a very old post arrives late with a new ID.
    posted_at_by_id = {
        make_id_in_block(1, 1): before_as_of(days=1),
        make_id_in_block(6): before_as_of(days=90),
    }
    items = [
        item_envelope(item_id, {"time": int(posted_at.timestamp())})
        for item_id, posted_at in posted_at_by_id.items()
    ]
    silver.merge_envelopes(warehouse, silver.ITEMS, make_df("story_payloads", items))
    with forbid_partition_reads(warehouse, 0, 2, 3, 4):
        profiled_silver = ProfiledSilver(warehouse)
    with forbid_partition_reads(warehouse, 0, 2, 3, 6):
        gate.run_stored_gate(warehouse, SUCCESSFUL_LOAD_STATUSES, AS_OF)
    assert_report_matches_full_scan(2)
    stories_df, articles_df = profiled_silver.content_posted(
        before_as_of(days=100), before_as_of(days=90)
    )
    assert (rows(stories_df, "source_item_id"), rows(articles_df)) == (
        [(str(make_id_in_block(6)),)],
        [],
    )
