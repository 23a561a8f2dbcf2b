"""Tests of three daily runs on a small synthetic warehouse, checked against hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from feedloom import tables
from feedloom.plans import cycle
from feedloom.plans.ingest import queries
from feedloom.plans.reports.export import ReportNotReady, export_report, read_export
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, STORIES
from tests.support import (
    Stopped,
    article,
    article_batch,
    article_envelope,
    make_df,
    item_envelope,
    after_as_of,
    rows,
    story,
    story_batch,
    write_dataset,
)

TITLE = ' A "quoted", é '
FIRST, SECOND, THIRD = (date(2026, 1, day) for day in (16, 17, 18))


def make_posted_item_envelope(item_id, hours, **fields):
    return item_envelope(
        item_id, {"time": int(after_as_of(hours=hours).timestamp()), **fields}
    )


# The runs are 24, 48 and 72 hours after AS_OF. This batch is ingested exactly at the time of the first run.
FIRST_STORY_BATCH = story_batch(
    "s1",
    [make_posted_item_envelope(2, 23, score=10, descendants=3, title=TITLE)],
    ingested_at=after_as_of(hours=24),
)
FIRST_ARTICLE_BATCH = article_batch(
    "a1",
    [
        article_envelope(
            2, {"published_at": "2026-01-16T16:00:00Z", "public_reactions_count": 4}
        )
    ],
)
STORY_ENVELOPES = [
    *FIRST_STORY_BATCH,
    *story_batch(
        "s2",
        [make_posted_item_envelope(3, 24, score=5)],
        ingested_at=after_as_of(hours=24, microseconds=1),
    ),
    # These two batches share an ingestion time after the last run; the incomplete one has the higher batch ID.
    *story_batch(
        "s3",
        [
            make_posted_item_envelope(4, 71, score=7, by="eve"),
            make_posted_item_envelope(2, 23, score=20),
        ],
        ingested_at=after_as_of(hours=80),
    ),
    item_envelope(5, batch_id="s4", ingested_at=after_as_of(hours=80)),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("days"),
        story_content=[story(1)],
        article_content=[article(1)],
        story_payloads=STORY_ENVELOPES,
        article_payloads=FIRST_ARTICLE_BATCH,
    )
    query_fns = queries.warehouse_daily_cycle, queries.daily_run_to_export
    return run_concurrently(
        spark, *(partial(query_fn, spark, data_dir) for query_fn in query_fns)
    )


def test_warehouse_state_after_each_cycle(results):
    assert rows(results[0]) == [
        (FIRST, ARTICLES, 1, 0, 2, 2, 5, 0, 1, 4),
        (FIRST, STORIES, 1, 0, 2, 2, 17, 0, 1, 10),
        (SECOND, ARTICLES, 0, 0, 2, 2, 5, 2, 0, 0),
        (SECOND, STORIES, 1, 0, 3, 3, 22, 2, 1, 5),
        (THIRD, ARTICLES, 0, 0, 2, 2, 5, 2, 0, 0),
        (THIRD, STORIES, 1, 1, 4, 4, 33, 0, 1, 7),
    ]


def test_daily_status_uses_latest_batches_and_report_is_exported_regardless_of_status(
    results,
):
    exported_df = results[1]
    assert rows(exported_df.drop("sheet", "position", "label", "value").distinct()) == [
        (FIRST, "success", "success", "", "success", None),
        (
            SECOND,
            "success",
            "missing",
            "stories freshness_check, stories row_count_anomaly_check",
            "failed",
            "WARNING",
        ),
        (THIRD, "failed", "missing", "", "failed", "CRITICAL"),
    ]
    assert rows(
        exported_df.filter("sheet != 'summary'"),
        "report_date",
        "sheet",
        "position",
        "label",
        "value",
    ) == [
        (FIRST, "top_articles", 1, "A title", 4),
        (FIRST, "top_stories", 1, TITLE.strip(), 10),
        (FIRST, "trending_domains", 1, "stories.example", 1),
        (SECOND, "top_stories", 1, "A title", 5),
        (SECOND, "trending_domains", 1, "stories.example", 1),
        (THIRD, "top_stories", 1, "A title", 7),
        (THIRD, "trending_domains", 1, "stories.example", 1),
    ]
    assert exported_df.filter("sheet = 'summary'").count() == 15


def test_run_interrupted_before_report_can_be_retried(
    spark, warehouse, tmp_path, stop_once_at
):
    envelopes_by_source = {
        STORIES: make_df("story_payloads", FIRST_STORY_BATCH),
        ARTICLES: make_df("article_payloads", FIRST_ARTICLE_BATCH),
    }
    output_dir = str(tmp_path / "out")
    as_of = after_as_of(hours=24)
    stop_once_at(tables.REPORT_STORIES)
    with pytest.raises(Stopped):
        cycle.run_cycle_and_export(warehouse, envelopes_by_source, output_dir, as_of)
    status_before_retry = rows(warehouse.read(tables.DAILY_STATUS))
    with pytest.raises(ReportNotReady, match="report_summary"):
        export_report(warehouse, output_dir, as_of)

    gate_result, export_path = cycle.run_cycle_and_export(
        warehouse, envelopes_by_source, output_dir, as_of
    )
    assert (gate_result.quality_status, gate_result.alert_due, export_path) == (
        "success",
        False,
        f"{output_dir}/{FIRST}",
    )
    assert rows(warehouse.read(tables.DAILY_STATUS)) == status_before_retry
    assert read_export(spark, export_path).count() == 8
