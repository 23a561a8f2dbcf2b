"""Tests for named queries on small synthetic tables, with hand-calculated expected results.

AS_OF is Thursday 2026-01-15 17:00 UTC; its week starts on the 12th.
"""

from datetime import date
from decimal import Decimal

import pytest

from feedloom import catalog
from tests.support import (
    before_as_of,
    article,
    article_envelope,
    at,
    comment,
    envelope,
    item_envelope,
    after_as_of,
    collect_ordered_rows,
    make_profile,
    reading,
    rows,
    run,
    story,
    story_batch,
    make_user_envelope,
    write_dataset,
)

THIS_WEEK = date(2026, 1, 12)
LAST_WEEK = date(2026, 1, 5)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: catalog.get_named_queries()[name](
        spark, write_dataset(tmp_path / name, **tables)
    )


def test_top_stories(query):
    stories = [
        story("edge", score=9, posted_at=before_as_of(hours=24)),
        story(
            "ahead",
            score=9,
            comments_count=1,
            posted_at=after_as_of(seconds=18),
            title=None,
            author_username=None,
        ),
        story("too old", score=99, posted_at=before_as_of(hours=24, microseconds=1)),
        story("undated", score=99, posted_at=None),
        story("invalid", score=99, is_valid=False),
        story("job", score=99, content_type="job"),
        *(story(n) for n in range(1, 21)),
    ]
    result_rows = collect_ordered_rows(query("top_stories_24h", story_content=stories))
    assert result_rows[:2] == [
        ("ahead", None, None, 9, 1, Decimal("-0.01")),
        ("edge", "A title", "ada", 9, 0, Decimal(24)),
    ]
    assert [
        row[0] for row in result_rows[2:]
    ] == "1 10 11 12 13 14 15 16 17 18 19 2 20 3 4 5 6 7".split()


def test_trending_domains(query):
    stories = [
        story(
            "edge",
            url="HTTP://WWW.Top.example/a",
            score=-1,
            posted_at=before_as_of(days=7),
        ),
        *(
            story(
                f"top {n}", url="top.example/a", score=0, posted_at=after_as_of(days=n)
            )
            for n in range(7)
        ),
        story(
            "too old", url="top.example", posted_at=before_as_of(days=7, microseconds=1)
        ),
        story("port", url="https://top.example:80", score=2),
        *(
            story(f"none {n}", url=url, score=9)
            for n, url in enumerate([None, "", "https:///x"])
        ),
        *(story(n, url=f"https://d{n:02}.example") for n in range(19)),
    ]
    assert collect_ordered_rows(
        query("trending_domains_7d", story_content=stories)
    ) == [
        ("top.example", 8, -1, Decimal("-0.13")),
        ("top.example:80", 1, 2, Decimal(2)),
        *((f"d{n:02}.example", 1, 1, Decimal(1)) for n in range(18)),
    ]


def test_score_velocity(query):
    stories = [
        *(story(n, posted_at=before_as_of(hours=3)) for n in range(12)),
        story("mid-hour", posted_at=before_as_of(minutes=179)),
    ]
    readings = [
        *(
            reading(n, before_as_of(hours=hours), 5)
            for n in range(1, 12)
            for hours in (3, 2)
        ),
        # The latest reading in each hour is used; timestamp ties go to the later arrival.
        *(
            reading(0, before_as_of(minutes=minutes), score)
            for minutes, score in [(121, 7), (121, 10), (180, 1), (61, 40)]
        ),
        *(reading(0, before_as_of(minutes=minutes), 999) for minutes in (181, 60)),
        reading(0, before_as_of(seconds=3601), 999, source_name="articles"),
        *(
            reading("mid-hour", before_as_of(minutes=minutes), score)
            for minutes, score in [(170, 0), (110, 50)]
        ),
    ]
    result_rows = collect_ordered_rows(
        query("score_velocity", story_content=stories, metric_readings=readings * 2)
    )
    assert result_rows[0] == (
        "0",
        "A title",
        "ada",
        2,
        10,
        40,
        30,
        Decimal(30),
        before_as_of(hours=3),
        before_as_of(hours=2),
    )
    assert [row[0] for row in result_rows[1:]] == "1 10 11 2 3 4 5 6 7".split()


def test_growth_curve(query):
    stories = [story(n, posted_at=before_as_of(hours=6)) for n in (1, 2, 3)]
    scores = [(1, 7, 99), (1, 6, 4), (1, 1, 14), (1, 0, 99), (2, 6, 4), (3, 6, 1)]
    readings = [
        reading(item_id, before_as_of(hours=hours), score)
        for item_id, hours, score in scores
    ]
    assert rows(
        query("story_growth_curve", story_content=stories, metric_readings=readings)
    ) == [
        ("1", 0, before_as_of(hours=6), 4, None, 1 / 3),
        ("1", 5, before_as_of(hours=1), 14, 2.0, 0.0),
        ("2", 0, before_as_of(hours=6), 4, None, 1 / 3),
        ("3", 0, before_as_of(hours=6), 1, None, 0.0),
    ]


def test_tag_popularity(query):
    articles = [
        article(
            1,
            tags=["Go", " go ", None],
            reactions_count=10,
            published_at=at("2026-01-12"),
        ),
        article(
            2,
            tags=["go", ""],
            reactions_count=3,
            published_at=at("2026-01-11T23:59:59"),
        ),
        article(
            3, tags=["go"], reactions_count=100, published_at=before_as_of(days=30)
        ),
        article(4, tags=["go"], reactions_count=1000, published_at=at("2026-01-19")),
        article(
            5,
            tags=["go"],
            reactions_count=7,
            published_at=before_as_of(days=30, microseconds=1),
        ),
        article(6, tags=list("abcdefghi"), published_at=before_as_of(weeks=2)),
    ]
    assert collect_ordered_rows(
        query("tag_popularity_weekly", article_content=articles)
    ) == [
        ("go", 1123, 20, 3, 0, 0, 100),
        ("", 3, 0, 3, 0, 0, 0),
        *((tag, 1, 0, 0, 1, 0, 0) for tag in "abcdefgh"),
    ]


def test_author_leaderboard(query):
    stories = [
        story("a", author_username="zoe", score=-2, comments_count=3, posted_at=None),
        story("b", author_username="Zoe", score=9),
        story("c", author_username=None, score=99),
        comment("d", "a", author_username="zoe", score=99),
        *(story(n, author_username=f"u{n:02}") for n in range(19)),
    ]
    articles = [article(1, author_username="zoe", reactions_count=5)]
    assert collect_ordered_rows(
        query("author_leaderboard", story_content=stories, article_content=articles)
    ) == [
        ("zoe", 2, 3, 3, 9, 1, 1, "articles, stories"),
        ("Zoe", 1, 9, 0, 9, 1, 0, "stories"),
        *((f"u{n:02}", 1, 1, 0, 1, 1, 0, "stories") for n in range(18)),
    ]


def test_heatmap_and_grid(query):
    tables = {
        "story_content": [
            story(1, posted_at=at("2026-01-11T23:59:59"), score=2, comments_count=2),
            story(2, posted_at=before_as_of(days=30)),
            story(3, posted_at=before_as_of(days=30, microseconds=1)),
            story(4, posted_at=None),
        ],
        "article_content": [
            article(1, published_at=at("2026-01-18T23:00")),
            article(2, is_valid=False),
        ],
    }
    assert rows(query("activity_heatmap", **tables)) == [
        (0, "Sun", 23, 2, 7, Decimal("3.5"), 1, 1),
        (2, "Tue", 17, 1, 1, Decimal(1), 1, 0),
    ]
    expected_counts = {(0, 23): 2, (2, 17): 1}
    assert rows(query("activity_grid_dense", **tables)) == [
        (day, day_name, *(expected_counts.get((day, hour), 0) for hour in range(24)))
        for day, day_name in enumerate("Sun Mon Tue Wed Thu Fri Sat".split())
    ]


def test_keyword_overlap(query):
    long_title = " ".join(f"word{n:03}" for n in range(100))
    stories = [
        story(1, title="The Rust, rust: go cafés only"),
        story(2, title=long_title, posted_at=before_as_of(days=30)),
    ]
    articles = [
        article(1, title="the RUST go caf"),
        article(2, title=long_title, published_at=before_as_of(days=30)),
        article(3, title="word099", published_at=before_as_of(days=30, microseconds=1)),
        article(4, title="only", published_at=at("2026-01-11T23:59")),
        article(5, title=None),
    ]
    assert collect_ordered_rows(
        query("keyword_overlap_weekly", story_content=stories, article_content=articles)
    ) == [
        (THIS_WEEK, "rust", 2, 1, 3),
        (THIS_WEEK, "caf", 1, 1, 2),
        *((date(2025, 12, 15), f"word{n:03}", 1, 1, 2) for n in range(98)),
    ]


def test_rising_keywords(query):
    titles = ["zig zig flat", "Zig", " ".join(f"word{n:02}" for n in range(20))]
    stories = [story(n, title=title) for n, title in enumerate(titles)]
    stories.append(story(9, title="word00", posted_at=before_as_of(weeks=2)))
    articles = [article(1, title="zig flat", published_at=before_as_of(weeks=1))]
    result_df = query(
        "rising_keywords", story_content=stories, article_content=articles
    )
    assert collect_ordered_rows(result_df.orderBy("week_start", "rank")) == [
        (date(2025, 12, 29), "word00", 1, 1, 0, 1),
        (LAST_WEEK, "flat", 1, 1, 0, 1),
        (LAST_WEEK, "zig", 2, 1, 0, 1),
        (THIS_WEEK, "zig", 1, 2, 1, 1),
        *((THIS_WEEK, f"word{n:02}", n + 2, 1, 0, 1) for n in range(19)),
    ]


def test_tag_pairs(query):
    tag_lists = [["B", " a", "b"], ["a", "b", None], ["a"], ["c"], ["", " "]]
    articles = [
        article(n, tags=tags, reactions_count=n + 1) for n, tags in enumerate(tag_lists)
    ]
    articles.append(article(9, tags=["a", "c"], is_valid=False))
    assert rows(query("tag_pair_affinity", article_content=articles)) == [
        ("a", "b", 2, 3, pytest.approx(4 / 3))
    ]


def test_cross_source_links(query):
    articles = [
        article(1, url="https://A.example/p/"),
        article(2, url="a.example/p", published_at=None),
        article(3, url="/"),
    ]
    stories = [
        story(1, url="www.a.example/p#top", posted_at=None),
        story(
            9, url="http://a.example/p?x", posted_at=before_as_of(minutes=90), score=2
        ),
        story(10, url="a.example/p//", posted_at=before_as_of(minutes=90), score=4),
        story(11, url="https://"),
    ]
    assert rows(
        query("cross_source_links", story_content=stories, article_content=articles)
    ) == [
        ("1", "a.example/p", 3, 7, "10", -0.5),
        ("2", "a.example/p", 3, 7, "10", None),
    ]


def test_cohort_retention(query):
    posts = [
        ("ada", "2026-01-04T23:59"),
        ("Ada", "2025-12-29"),
        ("ada", "2026-01-12"),
        ("ada", "2026-01-13"),
    ]
    stories = [
        story(n, author_username=username, posted_at=at(timestamp))
        for n, (username, timestamp) in enumerate(posts)
    ]
    articles = [article(1, author_username="ada"), article(2, author_username=None)]
    assert rows(
        query(
            "author_cohort_retention", story_content=stories, article_content=articles
        )
    ) == [
        ("articles", THIS_WEEK, 0, 1, 1, 1.0),
        ("stories", date(2025, 12, 29), 0, 2, 2, 1.0),
        ("stories", date(2025, 12, 29), 2, 1, 2, 0.5),
    ]


def test_local_day_top_posts(query):
    # The report's local day ends at 17:30 UTC.
    stories = [
        story(
            n,
            title="😀" * 45,
            comments_count=n // 11,
            posted_at=after_as_of(minutes=29),
        )
        for n in range(1, 12)
    ]
    stories.append(story("next", title="x" * 46, posted_at=after_as_of(minutes=30)))
    result_df = query(
        "local_day_top_posts",
        story_content=stories,
        article_content=[article(1, title=None)],
    )
    assert rows(
        result_df, "source_name", "day(local_date)", "rank", "source_item_id", "label"
    ) == [
        ("articles", 15, 1, "1", ""),
        *(
            ("stories", 15, rank, item_id, "😀" * 45)
            for rank, item_id in enumerate("11 1 10 2 3 4 5 6 7 8".split(), 1)
        ),
        ("stories", 16, 1, "next", "x" * 42 + "..."),
    ]


def test_engagement_rollup(query):
    stories = [
        story(1, posted_at=at("2026-01-10T04:59")),
        story(2, posted_at=at("2026-01-11T05:00"), comments_count=2),
    ]
    articles = [
        article(1, author_username="ada", reactions_count=10),
        article(2, published_at=at("2019-12-31")),
    ]
    assert rows(
        query("star_engagement_rollup", story_content=stories, article_content=articles)
    ) == [
        (0, None, None, None, None, 3, 16, 2),
        (1, "articles", None, None, None, 1, 10, 1),
        (1, "stories", None, None, None, 2, 6, 1),
        (2, "articles", 202601, None, None, 1, 10, 1),
        (2, "stories", 202601, None, None, 2, 6, 1),
        (3, "articles", 202601, False, None, 1, 10, 1),
        (3, "stories", 202601, True, None, 2, 6, 1),
        (4, "articles", 202601, False, "afternoon", 1, 10, 1),
        (4, "stories", 202601, True, "morning", 1, 5, 1),
        (4, "stories", 202601, True, "night", 1, 1, 1),
    ]


def test_feed_worklist_and_ranks(query):
    envelopes = [
        envelope("beststories.json", [3, 1]),
        envelope(
            "topstories.json",
            ["9", 2, 5.0, True, 1, 2],
            ingested_at=after_as_of(minutes=70),
        ),
        envelope("topstories.json", [1], "b2"),
        envelope("item/1.json", None),
        envelope("item/2.json", {}, "b2"),
    ] * 2
    assert rows(query("feed_item_worklist", story_payloads=envelopes)) == [
        ("b1", 1, 2, True),
        ("b1", 2, 1, False),
        ("b1", 3, 3, False),
        ("b2", 1, 1, False),
    ]
    assert rows(
        query("feed_rank_history", story_payloads=envelopes).filter(
            "feed = 'topstories.json'"
        )
    ) == [
        (
            "topstories.json",
            1,
            2,
            1,
            after_as_of(hours=1),
            after_as_of(minutes=70),
            1,
            5,
        ),
        (
            "topstories.json",
            2,
            1,
            1,
            after_as_of(minutes=70),
            after_as_of(minutes=70),
            2,
            2,
        ),
    ]


def test_article_worklist(query):
    envelopes = [
        envelope("articles?tag=a", [{"id": 1}, {"id": 1}, {"id": "4"}, 5, {"id": 2}]),
        envelope("articles?tag=a", [{"id": 2}]),
        envelope("articles/latest?page=1", [{"id": 1}, {"id": 3}]),
        envelope("articles/1", None, payload=None),
        article_envelope(2, batch_id="b2"),
    ]
    assert rows(query("article_detail_worklist", article_payloads=envelopes)) == [
        ("b1", 1, 2, True, True),
        ("b1", 2, 1, False, True),
        ("b1", 3, 1, False, False),
    ]


def test_profile_worklist(query):
    items = [
        item_envelope(n, {"by": username})
        for n, username in enumerate(["ada", "Ada", "Ada", "bo", "", 7])
    ]
    envelopes = [
        *items,
        item_envelope(1, {"by": "Ada"}, ingested_at=after_as_of()),
        make_user_envelope("bo", batch_id="b2"),
    ]
    result_df = query(
        "profile_worklist",
        story_payloads=envelopes,
        user_profiles=[make_profile("ada", is_valid=False)],
    )
    assert rows(result_df) == [("Ada", 2, after_as_of())]


def test_thread_statistics(query):
    items = [
        story(1, comments_count=3),
        story(2, is_valid=False),
        comment(10, 1),
        comment(11, 10, author_username="Ada", is_valid=False),
        comment(12, 11, author_username=None, posted_at=after_as_of()),
        comment(13, 1, posted_at=None),
        *(
            comment(item_id, parent_id)
            for item_id, parent_id in [(20, 21), (21, 20), (22, 99)]
        ),
    ]
    assert rows(query("thread_stats", story_content=items)) == [
        ("1", 4, 2, 3, 3, 2, after_as_of(), -1),
        ("2", 0, 0, 0, 0, 0, None, 0),
    ]


def test_edit_log(query):
    titles = [(4, "One"), (1, "One"), (1, " One "), (2, None), (3, "one")]
    envelopes = [
        item_envelope(
            1, {"title": title}, payload_key=key, ingested_at=after_as_of(hours=hours)
        )
        for key, (hours, title) in enumerate(titles)
    ]
    assert rows(query("story_edit_log", story_payloads=envelopes * 2)) == [
        (0, "title", "1", after_as_of(hours=4), "one", "One"),
        (4, "title", "1", after_as_of(hours=3), "One", "one"),
    ]


def test_snapshot_gaps(query):
    scores = [(301, 1), (241, 9), (300, 2), (60, 4), (0, 5)]
    readings = [
        reading(1, before_as_of(minutes=minutes), score) for minutes, score in scores
    ]
    readings.append(reading(1, before_as_of(hours=3), 0, source_name="articles"))
    assert rows(query("snapshot_gaps", metric_readings=readings * 2)) == [
        ("1", before_as_of(hours=4), before_as_of(hours=1), 3, -5)
    ]


def test_latest_run_status(query):
    runs = [
        *(run("dated", "SUCCESS", before_as_of(days=9)), run("dated", "failed", None)),
        *(
            run("logical", "queued", logical_date=before_as_of()),
            run("logical", "failed"),
        ),
        *(run("tied", "success"), run("tied", " success")),
        *(run("stateless", None), run("unknown", "success")),
    ]
    jobs = [
        (dag_id, None) for dag_id in ("dated", "logical", "tied", "stateless", "idle")
    ]
    assert dict(
        rows(
            query("latest_run_status", scheduler_runs=runs, scheduler_jobs=jobs),
            "dag_id",
            "status",
        )
    ) == {
        "dated": "success",
        "logical": "running",
        "tied": "failed",
        "stateless": "missing",
        "idle": "missing",
        "unknown": "not_configured",
    }


def test_rejections_and_schema_drift(query):
    payloads = [
        '{"id": 1, "title": "t"}',
        '{"title": "t", "title": null}',
        "[]",
        '{"cut',
    ]
    envelopes = [envelope("item/1.json", None, payload=payload) for payload in payloads]
    envelopes += [
        envelope("item/2.json", {}, "b2"),
        envelope("topstories.json", None, payload="{"),
    ]
    assert rows(
        query("rejected_payload_summary", story_payloads=envelopes * 2).drop(
            "route", "ingest_date"
        )
    ) == [
        ("id:missing", 2, 2, 5),
        ("not_object", 1, 1, 5),
        ("title:missing", 2, 2, 5),
        ("unparsable", 1, 1, 5),
    ]
    assert rows(query("payload_schema_drift", story_payloads=envelopes * 2)) == [
        (
            "item",
            field_name,
            json_type,
            1,
            1 / 3,
            after_as_of(hours=1),
            after_as_of(hours=1),
        )
        for field_name, json_type in [
            ("id", "number"),
            ("title", "null"),
            ("title", "string"),
        ]
    ]


def test_item_lineage(query):
    first_batch_items = [
        item_envelope(n, fields)
        for n, fields in enumerate([{}, {}, {"type": "poll"}, {"type": "comment"}])
    ]
    second_batch_items = [item_envelope(1, {"title": None}), item_envelope(1)]
    envelopes = [
        *story_batch("b1", first_batch_items),
        *story_batch("b2", second_batch_items),
        item_envelope(4, batch_id="incomplete"),
    ]
    result_df = query("item_lineage", story_payloads=envelopes * 2)
    assert rows(
        result_df.drop("source_name", "silver_payload_key", "fact_payload_key")
    ) == [
        ("0", 1, 1, "b1", "b1", "current"),
        ("1", 3, 2, "b2", "b1", "stale_fact"),
        ("2", 1, 1, None, None, "quarantined"),
        ("3", 1, 1, "b1", None, "silver_only"),
        ("4", 1, 0, None, None, "not_loaded"),
    ]
