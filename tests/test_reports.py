"""Tests for storing and exporting the daily report."""

from datetime import date
from pathlib import Path

import pytest

from feedloom import tables
from feedloom.plans.reports import daily, export, sheets
from tests.support import (
    AS_OF,
    Stopped,
    before_as_of,
    article,
    make_df,
    after_as_of,
    rows,
    story,
)


def build(warehouse, stories, as_of=AS_OF):
    return daily.build_report(
        warehouse,
        make_df("story_content", stories),
        make_df("article_content", [article(1)]),
        as_of,
    )


def write_daily_status(warehouse):
    warehouse.table(tables.DAILY_STATUS).append(
        make_df(tables.DAILY_STATUS.ddl, [{"status_date": AS_OF.date()}])
    )


def test_empty_result_overwrites_only_its_own_date(warehouse):
    yesterday = build(warehouse, [story(1)], before_as_of(days=1))
    build(warehouse, [story(1), story(2)])
    today = build(warehouse, [])
    assert rows(warehouse.read(tables.REPORT_STORIES), "report_date") == [(yesterday,)]
    assert rows(daily.read_overview(warehouse, today)) == [
        (today, 0, None, None, 0, 0, 0, 0, 1)
    ]


def test_export_requires_complete_report_and_daily_status(
    warehouse, stop_once_at, tmp_path
):
    build(warehouse, [story(1)])
    with pytest.raises(export.ReportNotReady, match="daily_status"):
        export.export_report(warehouse, str(tmp_path), AS_OF)

    write_daily_status(warehouse)
    stop_once_at(tables.REPORT_DOMAINS)
    with pytest.raises(Stopped):
        build(warehouse, [story(2)])
    with pytest.raises(export.ReportNotReady, match="report_summary"):
        export.export_report(warehouse, str(tmp_path), AS_OF)


def test_export_rejects_report_with_only_backfilled_summary(warehouse, tmp_path):
    write_daily_status(warehouse)
    daily.backfill_summaries(
        warehouse,
        make_df("story_content", [story(1, posted_at=before_as_of(days=1))]),
        AS_OF.date(),
        AS_OF.date(),
    )
    with pytest.raises(export.ReportNotReady, match="backfilled"):
        export.export_report(warehouse, str(tmp_path), AS_OF)


def test_export_writes_four_sheets_and_digest(warehouse, tmp_path):
    after_local_midnight = after_as_of(minutes=30)
    build(
        warehouse,
        [story(n, score=n, title=None if n == 11 else f"Story {n}") for n in range(12)],
        after_local_midnight,
    )
    write_daily_status(warehouse)
    export_dir = Path(
        export.export_report(warehouse, str(tmp_path / "out"), after_local_midnight)
    )

    def read_lines(name):
        return [
            line
            for part_file in sorted((export_dir / name).glob("part-*"))
            for line in part_file.read_text().splitlines()
        ]

    assert export_dir.name == "2026-01-16"
    assert {name: read_lines(name)[0].split(",") for name in export.RANKED_SHEETS} == {
        name: spec.schema.names for name, (spec, _, _) in export.RANKED_SHEETS.items()
    }
    assert read_lines("summary")[:3] == [
        "metric,value",
        "story_count,12",
        "avg_score,5.50",
    ]
    digest = read_lines("digest")
    assert digest[1] == "1. Untitled (by ada; score 11; 0 comments) https://a.example/x"
    assert digest[10].startswith("10. Story 2 ")
    assert digest[11:13] == ["story_count: 12", "avg_score: 5.50"]


def test_overwriting_one_summary_does_not_rewrite_other_partitions(warehouse):
    start_date = date(2026, 1, 13)
    end_date = date(2026, 1, 15)
    daily.backfill_summaries(
        warehouse,
        make_df("story_content", [story(1, posted_at=before_as_of(days=2))]),
        start_date,
        end_date,
    )
    original_dirs = warehouse.table(tables.REPORT_SUMMARY).live_folders()
    daily.backfill_summaries(
        warehouse,
        make_df("story_content", [story(2, posted_at=before_as_of(days=1))]),
        end_date,
        end_date,
    )
    assert (
        warehouse.table(tables.REPORT_SUMMARY).live_folders()[:2] == original_dirs[:2]
    )
    assert [
        count
        for _, count in rows(
            warehouse.read(tables.REPORT_SUMMARY), "report_date", "story_count"
        )
    ] == [0, 1, 1]


def test_top_stories_accepts_alternate_schema_without_content_type():
    schema = "id bigint, title string, by string, score bigint, descendants int, url string, time bigint"
    report_df = sheets.top_stories(
        make_df(schema, [(7, "T", "ada", None, 2, "", int(AS_OF.timestamp()))]), AS_OF
    )
    assert rows(report_df) == [
        (
            AS_OF.date(),
            "7",
            1,
            "T",
            "ada",
            0,
            2,
            "https://stories.example/item?id=7",
            AS_OF,
        )
    ]


def test_top_articles_fills_defaults_for_minimal_schema():
    minimal_df = make_df(
        "id int, title string, created_at timestamp, tag_list string",
        [(7, "T", AS_OF, "a, b")],
    )
    assert rows(
        sheets.top_articles(minimal_df, AS_OF), "article_id", "tags", "reactions", "url"
    ) == [("7", "a, b", 0, None)]


def test_missing_required_column_error_lists_candidate_names():
    with pytest.raises(
        ValueError, match="published_at, published_timestamp, created_at"
    ):
        sheets.top_articles(make_df("id int, title string", []), AS_OF)
