"""Tests for data quality check thresholds and quality gate results."""

import json

import pytest

from feedloom import tables
from feedloom.plans.posts import posts_by_source
from feedloom.plans.quality import checks, gate, queries
from tests import odd_rows
from tests.support import (
    AS_OF,
    before_as_of,
    article,
    make_df,
    rows,
    run,
    story,
    write_dataset,
)

JOBS = [("story_load", "hourly"), ("article_load", "daily")]


def posts(stories=(), articles=()):
    return posts_by_source(
        make_df("story_content", stories), make_df("article_content", articles)
    )


def make_gate_input(runs):
    content_dfs = make_df("story_content", [story(1)]), make_df(
        "article_content", [article(1, url=None)]
    )
    return gate.GateInput(
        *content_dfs, make_df("scheduler_runs", runs), make_df("scheduler_jobs", JOBS)
    )


def test_freshness_check_passes_at_exactly_two_hours():
    source_posts = posts(
        [story(1, posted_at=before_as_of(hours=2))],
        [article(1, published_at=before_as_of(hours=2, microseconds=1))],
    )
    assert rows(
        checks.check_freshness(source_posts, AS_OF), "source_name", "passed"
    ) == [("articles", False), ("stories", True)]


def test_freshness_threshold_is_configurable_per_source():
    source_posts = posts(
        [story(1, posted_at=before_as_of(hours=20))],
        [article(1, published_at=before_as_of(hours=20))],
    )
    thresholds = checks.Limits(max_age_hours={"stories": 2, "articles": 26})
    assert rows(
        checks.check_freshness(source_posts, AS_OF, thresholds), "source_name", "passed"
    ) == [("articles", True), ("stories", False)]


def test_row_count_baseline_averages_only_days_with_posts():
    days_ago = [0, 1, 7, 7, 7, 8, 8]
    source_posts = posts(
        [story(n, posted_at=before_as_of(days=days)) for n, days in enumerate(days_ago)]
    )
    assert rows(checks.check_row_counts(source_posts, AS_OF)) == [
        ("articles", 0, 0.0, 0.0, False),
        ("stories", 1, 2.0, 1.0, True),
    ]


def test_empty_source_fails_freshness_check_but_passes_null_check():
    assert rows(checks.check_freshness(posts(), AS_OF))[0] == (
        "articles",
        None,
        None,
        False,
    )
    assert rows(checks.check_required_nulls(posts(), AS_OF))[0] == (
        "articles",
        0,
        0,
        0,
        0,
        0,
        None,
        True,
    )


@pytest.mark.parametrize(
    ("statuses", "passed", "expected"),
    [
        (("success", "success"), True, ("", "success", None)),
        (
            ("success", "success"),
            False,
            ("stories freshness_check", "failed", "WARNING"),
        ),
        (("running", "success"), False, ("", "failed", "WARNING")),
        (("missing", "not_configured"), True, ("", "failed", "CRITICAL")),
    ],
)
def test_gate_status_and_severity(statuses, passed, expected):
    check_date = AS_OF.date()
    result_df = gate.verdicts(
        make_df(
            "status_date date, story_status string, article_status string",
            [(check_date, *statuses)],
        ),
        make_df(
            "check_date date, source_name string, check_name string, passed boolean",
            [(check_date, "stories", "freshness_check", passed)],
        ),
    )
    assert rows(result_df, "failed_checks", "quality_status", "severity") == [expected]


def test_gate_rerun_overwrites_only_its_own_date(warehouse):
    yesterday = before_as_of(days=1)
    successful_runs = [run(job, "success", AS_OF, yesterday) for job, _ in JOBS]
    gate.run_gate(warehouse, make_gate_input(successful_runs), yesterday)
    gate.run_gate(warehouse, make_gate_input(successful_runs), AS_OF)
    assert (
        "articles null_rate_check"
        in gate.read_gate_result(warehouse, AS_OF.date()).first().message
    )

    gate.run_gate(
        warehouse,
        make_gate_input(
            [*successful_runs, run("article_load", "failed", AS_OF, AS_OF)]
        ),
        AS_OF,
    )
    check_results_df = warehouse.read(tables.QUALITY_RESULTS)
    assert rows(check_results_df.groupBy("check_date").count()) == [
        (yesterday.date(), 6),
        (AS_OF.date(), 3),
    ]
    assert all(
        expectation and json.loads(details)
        for expectation, details in rows(check_results_df, "expectation", "details")
    )
    assert warehouse.read(tables.DAILY_STATUS).count() == 2

    gate_result_df = gate.read_gate_result(warehouse, AS_OF.date())
    assert (
        rows(gate_result_df, "source_name", "passed")
        == [("articles", None)] * 3 + [("stories", True)] * 3
    )
    assert gate_result_df.first().message == "The load of articles has status failed."


def test_report_is_built_even_if_no_load_ran(warehouse):
    gate.run_gate(warehouse, make_gate_input([]), AS_OF)
    assert (
        rows(gate.read_gate_result(warehouse, AS_OF.date()), "passed", "severity")
        == [(None, "CRITICAL")] * 6
    )
    assert rows(warehouse.read(tables.REPORT_SUMMARY), "story_count") == [(1,)]


def test_backfill_is_idempotent(warehouse):
    for _ in range(2):
        gate.backfill_results(
            warehouse, make_gate_input([]), before_as_of(days=2).date(), AS_OF
        )
    assert warehouse.read(tables.QUALITY_RESULTS).count() == 3 * 2 * 3


def test_star_schema_built_from_edge_case_rows_has_no_integrity_violations(
    spark, tmp_path
):
    violations_df = queries.star_integrity_check(
        spark, write_dataset(tmp_path, **odd_rows.tables())
    )
    assert rows(violations_df, "violation_count") == [(0,)] * 17
