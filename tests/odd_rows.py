"""A small synthetic dataset of edge cases. Many rows are intentionally invalid."""

from tests.support import (
    AS_OF,
    before_as_of,
    article,
    article_batch,
    article_envelope,
    at,
    comment,
    envelope,
    item_envelope,
    after_as_of,
    make_profile,
    reading,
    run,
    story,
    story_batch,
    make_user_envelope,
)

MAX_INT32 = 2**31 - 1
URLS = [
    None,
    "",
    "/relative",
    "//host.example/x",
    "HTTPS://WWW.A.example:80/x",
    "a.example?x=1",
    "http://www./x",
    "ftp://user@Files.example#top",
    "https://www.www.b.example",
    " https://padded.example/\n",
    "https://articles.example/Shared/?from=feed",
    "http://www.articles.example/shared//",
]
TITLES = [
    None,
    "",
    ' Outer, "quoted"\r\nand broken ',
    "Héllo, World-42 world THE rust",
    "😀" * 46,
    "x" * 45,
    "\\",
]
TAGS = [
    ["Rust", " rust ", "rust", "go"],
    ["", None, "a b", 'q"\\', "NULL"],
    [],
    ["go", "{x,y}", "\ttab"],
    [None],
]
TIMES = [
    before_as_of(hours=24),
    before_as_of(hours=24, microseconds=1),
    before_as_of(days=7),
    before_as_of(days=30),
    before_as_of(seconds=18),
    after_as_of(seconds=18),
    after_as_of(days=9),
    None,
    at("2019-12-31T23:59:59.999999"),
    at("2020-01-01T00:00:00"),
    at("2025-12-28T23:59:59"),
    at("2026-01-01T17:30:00"),
    at("2036-01-01T00:00:00"),
]
AUTHORS = ["ada", "Ada", " ada", None, "unknown", "", "ｚ", "😀"]
COUNTS = [0, 1, -3, MAX_INT32, 7]
NUMBERS = [
    5,
    -5.7,
    True,
    " +12 ",
    "1e3",
    "4.5",
    2**31,
    10**30,
    None,
    [],
    {"up": 4},
    "",
    "007",
]
TEXTS = [
    "  padded\N{IDEOGRAPHIC SPACE}",
    "\N{NO-BREAK SPACE}\n",
    5,
    None,
    "plain",
    ["x"],
    "",
]


def _pick(choices, index):
    return choices[index % len(choices)]


def _make_post_columns(index):
    return {
        "url": _pick(URLS, index),
        "title": _pick(TITLES, index),
        "author_username": _pick(AUTHORS, index),
        "comments_count": _pick(COUNTS, index // 3),
        "is_valid": index % 11 > 0,
        "processed_at": before_as_of(days=index % 3),
    }


def _make_story_content():
    posts = [
        story(
            n,
            posted_at=_pick(TIMES, n),
            score=_pick(COUNTS, n),
            **_make_post_columns(n),
        )
        for n in range(150)
    ]
    reply_chain = [
        comment(1001 + n, 1000 + n, author_username=_pick(AUTHORS, n % 5 + n // 9))
        for n in range(70)
    ]
    return [
        *posts,
        *(
            story(item_id, posted_at=before_as_of(hours=9))
            for item_id in (1000, "None")
        ),
        story(2000, content_type="job", parent_item_id="1000"),
        *reply_chain,
        comment(2001, 2000),
        comment(2002, None),
        comment(2003, "gone"),
        comment(2004, 2003),
        comment(2005, 2005),
        comment(2006, 2007, author_username="ｚ"),
        comment(2007, 2006, author_username="😀"),
        comment(2008, 2007, posted_at=None),
    ]


def _make_metric_readings():
    hourly_readings = [
        reading(1000, before_as_of(hours=hours), score)
        for hours, score in [(9, -3), (8, MAX_INT32), (7, 50), (3, 2)]
    ]
    return [
        *hourly_readings,
        *hourly_readings,
        *(
            reading("None", before_as_of(hours=8, minutes=1), score)
            for score in (70, 60)
        ),
        reading("None", before_as_of(hours=7, microseconds=1), 49),
        reading("None", before_as_of(hours=9, microseconds=1), 90),
        reading(3, AS_OF, 99),
        reading(6, after_as_of(microseconds=1), -1),
        reading(1000, before_as_of(hours=8), 80, source_name="articles"),
        reading(1000, before_as_of(hours=8), 80, source_name="elsewhere"),
        reading("never stored", before_as_of(hours=8), 80),
    ]


def _make_story_payloads():
    items = [
        item_envelope(
            n % 20,
            {
                "type": _pick(
                    ["story", " story ", "comment", None, "poll", "Story", "job", 3], n
                ),
                "title": _pick(TEXTS, n),
                "by": _pick(TEXTS, n // 2),
                "url": _pick(URLS, n),
                "score": _pick(NUMBERS, n),
                "descendants": _pick(NUMBERS, n // 2),
                "time": _pick(
                    [
                        1768400000,
                        "1768400001",
                        1768400000000,
                        None,
                        "soon",
                        -1,
                        1768400002.5,
                    ],
                    n // 3,
                ),
                "kids": [(n + 1) % 25, str(n), None, 1.5, 2**40],
            },
            ingested_at=after_as_of(minutes=n * 37 % 200),
        )
        for n in range(90)
    ]
    users = [
        make_user_envelope(
            "ada", {"karma": karma}, ingested_at=after_as_of(hours=hours)
        )
        for hours, karma in [(3, 1), (0, 2), (1, 2), (2, 3), (2, "4"), (-5, 1)]
    ]
    edge_cases = [
        envelope(
            "topstories.json",
            [3, "4", 3, 2**40, 2.0, None, 2**63, 1],
            source_item_id="",
        ),
        envelope("beststories.json", [24, 1]),
        envelope("beststories.json", {"error": "slow down"}),
        item_envelope(30, {"id": None}),
        item_envelope(31, payload='{"id": 31, "title": "cut of'),
        item_envelope(32, payload='{"id": 32, "title": "two values"} {}'),
        item_envelope(33, payload=" {}\n"),
        item_envelope(34, payload="[1]"),
        item_envelope("035", {"kids": [36]}),
        make_user_envelope("nameless", {"id": 404, "created": "long ago"}),
        make_user_envelope("plain", payload="null"),
    ]
    first_batch = story_batch("b1", items[:30] + edge_cases + users[:2])
    incomplete_batch = [{**row, "batch_id": "no feeds"} for row in items[80:]]
    return [
        *first_batch,
        *first_batch[::3],
        *story_batch("b2", items[30:80] + users[2:]),
        *incomplete_batch,
        *story_batch("no items", []),
    ]


def _make_article_payloads():
    timestamps = [
        "2026-01-08",
        "",
        None,
        "2026-01-08 05:33:50",
        "2026-01-08T06:33:19.250-08:00",
        "2026-02-30",
        5,
        "2019-01-01",
    ]
    details = [
        article_envelope(
            n % 15,
            {
                "title": _pick(["Fine", "Also fine", *TEXTS], n // 8),
                "published_timestamp": _pick(timestamps, n),
                "tag_list": _pick([*TAGS, "a, ,b ", "", {"x": 1}, 0], n),
                "tags": _pick([["fallback"], None, 7], n // 2),
                "public_reactions_count": _pick(NUMBERS, n),
                "reading_time_minutes": _pick(NUMBERS, n // 2),
            },
            ingested_at=after_as_of(hours=1, seconds=599 + n * 1201 % 7200),
        )
        for n in range(75)
    ]
    edge_cases = [
        envelope(
            "articles/latest?page=9",
            [{"id": 0}, {"id": 1}, {"id": 1}, {"id": "2"}, 3, None, {"id": 99}, {}],
        ),
        article_envelope(20, {"id": None, "user": "someone"}),
        article_envelope(21, payload='{"id": 21'),
        article_envelope("22\n"),
    ]
    malformed_batch_envelopes = [
        envelope(None, {}),
        article_envelope(99, payload=None),
        *details[60:],
    ]
    first_batch = article_batch("b1", details[:30] + edge_cases)
    return [
        *first_batch,
        *first_batch[::3],
        *article_batch("b2", details[30:60]),
        *article_batch("malformed", malformed_batch_envelopes),
        *article_batch("nothing usable", []),
    ]


def tables():
    """Return the rows of every input table, keyed by table name."""
    return {
        "story_content": _make_story_content(),
        "article_content": [
            article(
                n,
                published_at=_pick(TIMES, n),
                reactions_count=_pick(COUNTS, n // 2),
                tags=_pick(TAGS, n),
                **_make_post_columns(n),
            )
            for n in range(80)
        ],
        "user_profiles": [
            make_profile("ada"),
            make_profile("Ada", karma=None),
            make_profile("padded", is_valid=False),
        ],
        "metric_readings": _make_metric_readings(),
        "story_payloads": _make_story_payloads(),
        "article_payloads": _make_article_payloads(),
        "scheduler_jobs": [("story_load", "hourly"), ("never_ran", None)],
        "scheduler_runs": [
            run("story_load", "failed"),
            run("story_load", "SUCCESS"),
            run("story_load", "Queued", None, before_as_of(days=1)),
            run("story_load", " success", before_as_of(days=2), before_as_of(days=3)),
            run("story_load", None, before_as_of(days=4)),
            run("story_load", "success", None, None),
            run("article_load", "success"),
        ],
    }
