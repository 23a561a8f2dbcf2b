"""Tests for streaming jobs: late data corrects earlier results, and restarts neither lose nor duplicate rows."""

import itertools
import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feedloom import tables
from feedloom.plans.ingest import silver
from feedloom.plans.posts import story_posts
from feedloom.plans.star import snapshots
from feedloom.settings import ARTICLES, STORIES
from feedloom.sources.dataset import SCHEMAS, Dataset
from feedloom.streaming import ingest, monitors, queries, totals
from feedloom.streaming.runner import foreach_batch_writer, replay, run_to_completion
from tests import odd_rows
from tests.support import (
    before_as_of,
    article_batch,
    article_envelope,
    at,
    envelope,
    make_df,
    item_envelope,
    after_as_of,
    reading,
    rows,
    story,
    unreadable,
    write_dataset,
    write_parquet_file,
)


class LandingDirectory:
    """A streaming file source for one table. Each call to `land` adds one Parquet file."""

    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.table = table
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def land(self, *records):
        write_parquet_file(
            self.folder / f"{next(self.numbers)}.parquet", self.table, records
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: LandingDirectory(spark, tmp_path, table)


@pytest.fixture
def run_with_a_stop(stop_once_at):
    """Return a function that runs a job with a failure injected at one table's write, then restarts it."""

    def fail_and_restart(writer, spec, published):
        stop_once_at(spec, published)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_to_completion(writer)
        run_to_completion(writer)

    return fail_and_restart


def test_replay_delivers_all_rows_across_micro_batches(spark, warehouse, sample_dir):
    dataset = Dataset(spark, sample_dir)
    batch_sizes = []
    stream = replay(dataset, "metric_readings", 4)
    run_to_completion(
        foreach_batch_writer(
            stream,
            warehouse,
            "count",
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (4, dataset.metric_readings.count())


def test_bronze_stream_deduplicates_to_one_intact_envelope_per_key(spark, tmp_path):
    input_tables = odd_rows.tables()
    candidates_by_key = {}
    for source_name, table in [
        ("stories", "story_payloads"),
        ("articles", "article_payloads"),
    ]:
        for row in input_tables[table]:
            if row["endpoint"] is not None and row["payload"] is not None:
                dedup_key = (
                    source_name,
                    row["batch_id"],
                    row["endpoint"],
                    row.get("source_item_id", ""),
                )
                candidates_by_key.setdefault(dedup_key, []).append(
                    (row["payload_key"], row["payload"], row["ingested_at"])
                )
    bronze_rows = rows(
        queries.stream_bronze_ingest(spark, write_dataset(tmp_path, **input_tables))
    )
    assert sorted(row[:4] for row in bronze_rows) == sorted(candidates_by_key)
    assert all(row[4:] in candidates_by_key[row[:4]] for row in bronze_rows)


def test_bronze_has_no_duplicates_after_post_commit_failure(
    warehouse, inbox, run_with_a_stop
):
    landing_dir = inbox("story_payloads")
    landing_dir.land(item_envelope(1), item_envelope(1), item_envelope(2))
    run_with_a_stop(
        ingest.to_bronze(warehouse, STORIES, landing_dir.stream),
        tables.ENVELOPES[STORIES],
        published=True,
    )
    assert rows(warehouse.read(tables.ENVELOPES[STORIES]), "item_key") == [
        ("1",),
        ("2",),
    ]


def test_batch_is_buffered_until_complete_and_then_stays_accepted(
    warehouse, inbox, run_with_a_stop
):
    landing_dir = inbox("article_payloads")
    writer = ingest.to_star(warehouse, ARTICLES, landing_dir.stream)
    invalid_batch = [
        envelope(None, {}, "spoiled"),
        *article_batch("spoiled", [article_envelope(9)]),
    ]
    valid_batch = sorted(
        article_batch("b1", [article_envelope(1)]), key=lambda row: row["payload_key"]
    )
    landing_dir.land(*valid_batch[:100], *invalid_batch[:100])
    run_to_completion(writer)
    assert warehouse.table(tables.ENVELOPES[ARTICLES]).partitions == []

    landing_dir.land(
        *valid_batch[100:],
        *invalid_batch[100:],
        envelope("articles?tag=ninth", []),
        envelope(None, {}),
    )
    run_with_a_stop(writer, tables.ENVELOPES[ARTICLES], published=False)
    landing_dir.land(article_envelope(2))
    run_to_completion(writer)
    assert rows(warehouse.read(tables.FACT_SNAPSHOT), "source_item_id") == [
        ("1",),
        ("2",),
    ]
    audit_rows = rows(
        warehouse.read(tables.LOAD_RUNS[ARTICLES]), "batch_id", "status", "bronze_count"
    )
    assert audit_rows == [
        ("b1", "success", len(valid_batch) + 2),
        ("spoiled", "rejected", 0),
    ]
    assert rows(warehouse.read(tables.QUARANTINE[ARTICLES]), "batch_id") == [("b1",)]


@pytest.mark.parametrize(
    "source, row, job, spec",
    [
        (
            "metric_readings",
            lambda ts: reading(1, ts, 1),
            ingest.to_snapshots,
            tables.FACT_SNAPSHOT,
        ),
        (
            "story_content",
            lambda ts: story(ts, posted_at=ts),
            totals.rolling_domains,
            tables.ROLLING_DOMAINS,
        ),
        (
            "story_payloads",
            lambda ts: item_envelope(ts.hour, batch_id=str(ts.date()), ingested_at=ts),
            lambda warehouse, stream: ingest.to_bronze(warehouse, STORIES, stream),
            tables.ENVELOPES[STORIES],
        ),
    ],
    ids=["snapshots", "rolling domains", "bronze"],
)
def test_incremental_run_does_not_read_or_rewrite_old_partitions(
    warehouse, inbox, writes, source, row, job, spec
):
    landing_dir = inbox(source)
    landing_dir.land(*(row(before_as_of(days=days)) for days in range(40)))
    run_to_completion(job(warehouse, landing_dir.stream))
    # The 24-hour window overlaps 2026-01-14, so that date may still be read.
    old_partition_dirs = {
        path
        for path in warehouse.table(spec).live_folders()
        if path.rpartition("=")[2] < "2026-01-14"
    }
    initial_count = warehouse.read(spec).count()
    writes.clear()

    landing_dir.land(row(after_as_of(hours=1)))
    with unreadable(old_partition_dirs):
        run_to_completion(job(warehouse, landing_dir.stream))
    days_read = {
        file.partition("/part=")[2][:10]
        for _, files in writes
        for file in files
        if "/part=20" in file
    }
    assert len(old_partition_dirs) >= 38 and old_partition_dirs < set(
        warehouse.table(spec).live_folders()
    )
    assert (
        days_read <= {"2026-01-14", "2026-01-15"}
        and warehouse.read(spec).count() > initial_count
    )


def test_late_stale_version_does_not_overwrite_newer_record(
    warehouse, inbox, run_with_a_stop
):
    landing_dir = inbox("story_payloads")
    writer = ingest.to_silver(warehouse, silver.ITEMS, landing_dir.stream)
    landing_dir.land(item_envelope(1, {"score": 9}, ingested_at=after_as_of(days=3)))
    run_to_completion(writer)
    landing_dir.land(
        item_envelope(1, {"score": 2}),
        item_envelope(2),
        item_envelope(3, {"type": "poll"}),
    )
    run_with_a_stop(writer, tables.STORY_CONTENT, published=False)
    assert rows(warehouse.read(tables.STORY_CONTENT), "source_item_id", "score") == [
        ("1", 9),
        ("2", 0),
    ]
    assert warehouse.read(tables.QUARANTINE[STORIES]).count() == 1


def test_late_reading_is_assigned_to_its_event_time_hour(warehouse, inbox):
    landing_dir = inbox("metric_readings")
    for readings in (
        [reading(1, before_as_of(minutes=5), 9)],
        [
            reading(1, before_as_of(minutes=6), 99),
            reading(1, before_as_of(days=400), 1),
        ],
    ):
        landing_dir.land(*readings)
        run_to_completion(ingest.to_snapshots(warehouse, landing_dir.stream))
    assert rows(warehouse.read(tables.FACT_SNAPSHOT), "snapshot_at", "score") == [
        (before_as_of(days=400), 1),
        (before_as_of(hours=1), 9),
    ]


@pytest.mark.parametrize(
    "stopped_at",
    [tables.TAG_TOTALS, tables.CURRENT_ARTICLE_TAGS],
    ids=lambda spec: spec.name,
)
def test_superseded_article_version_is_retracted_from_tag_totals(
    warehouse, inbox, run_with_a_stop, stopped_at
):
    def make_article_version(item_id, tags, reactions, hours):
        fields = {"tag_list": tags, "public_reactions_count": reactions}
        return article_envelope(item_id, fields, ingested_at=after_as_of(hours=hours))

    landing_dir = inbox("article_payloads")
    writer = totals.tag_totals(warehouse, landing_dir.stream)
    unchanged_article = make_article_version(2, "go", 1, hours=2)
    landing_dir.land(make_article_version(1, "Go, old", 10, hours=2), unchanged_article)
    run_to_completion(writer)
    landing_dir.land(
        make_article_version(1, "go, new", 20, hours=3),
        make_article_version(2, "stale", 5, hours=1),
        unchanged_article,
    )
    run_with_a_stop(writer, stopped_at, published=True)
    assert rows(warehouse.read(tables.TAG_TOTALS)) == [
        ("go", 2, 21, 0),
        ("new", 1, 20, 0),
    ]


def test_restart_does_not_double_count_window_totals(warehouse, inbox, run_with_a_stop):
    landing_dir = inbox("story_content")
    writer = totals.rolling_domains(warehouse, landing_dir.stream, hours=2)
    landing_dir.land(story(1, posted_at=before_as_of(hours=1), score=5))
    run_to_completion(writer)
    landing_dir.land(story(2, posted_at=before_as_of(minutes=61), score=2))
    run_with_a_stop(writer, tables.ROLLING_DOMAINS, published=True)
    windows = rows(
        warehouse.read(tables.ROLLING_DOMAINS),
        "window_start",
        "share_count",
        "total_score",
    )
    assert windows == [
        (before_as_of(hours=3), 1, 2),
        (before_as_of(hours=2), 2, 7),
        (before_as_of(hours=1), 1, 5),
    ]


def test_single_file_input_is_repartitioned_before_window_expansion(
    warehouse, inbox, writes, set_conf
):
    set_conf("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    landing_dir = inbox("story_content")
    landing_dir.land(
        *(
            story(n, posted_at=before_as_of(hours=n), url=f"{n}.example")
            for n in range(10)
        )
    )
    writer = totals.rolling_domains(warehouse, landing_dir.stream)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    writer.store_open_windows()
    expand_input_plan = query._jsq.explainInternal(False).partition("Expand")[2]
    assert "Exchange hashpartitioning" in expand_input_plan
    merge_plans = [
        plan for plan, _ in writes if "Exchange hashpartitioning(window_start" in plan
    ]
    assert merge_plans and not any(
        "partial_sum" in plan.partition("hashpartitioning(window_start")[2]
        for plan in merge_plans
    )


def test_open_windows_stay_in_state_store_and_closed_windows_are_written_once(
    warehouse, inbox
):
    landing_dir = inbox("metric_readings")
    writer = ingest.to_snapshots(
        warehouse, landing_dir.stream, delay=timedelta(minutes=30)
    )
    for minutes in ([10, 20], [70], [50], [100], [140, 160]):
        landing_dir.land(
            *(reading(1, after_as_of(minutes=minute), minute) for minute in minutes)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    table = warehouse.table(tables.FACT_SNAPSHOT)
    assert rows(table.read(), "snapshot_at", "score") == [
        (after_as_of(), 50),
        (after_as_of(hours=1), 100),
    ]
    assert (table.partitions, table.unused_folders()) == (
        ["2026-01-15T17-17", "2026-01-15T18-18"],
        [],
    )
    assert rows(writer.open_windows(), "snapshot_at", "score") == [
        (after_as_of(hours=2), 160)
    ]
    with unreadable(table.live_folders()):
        writer.store_open_windows()
    assert rows(warehouse.read(tables.FACT_SNAPSHOT), "score") == [
        (50,),
        (100,),
        (160,),
    ]


def generate_out_of_order_batches(seed):
    """Yield batches of event times that advance irregularly, with many late events and many at hour boundaries."""
    rng = random.Random(seed)
    offsets = [timedelta(), timedelta(microseconds=-1), timedelta(minutes=30)]
    for current_hour in (0, 1, 1, 5, 6, 6, 7):
        event_times = [
            after_as_of(hours=current_hour - rng.choice([0, 0, 1, 1, 2, 3, 5, 70]))
            + rng.choice(offsets)
            for _ in range(25)
        ]
        yield [*event_times, at("1969-12-31T23:30"), at("1970-01-01T00:00")]


def run_stream_with_restarts(spark, landing_dir, batches, job, spec, stop_once_at):
    """Process micro-batches across restarts, injecting failures before and after a commit and flushing open windows."""
    stream = (
        spark.readStream.schema(SCHEMAS[landing_dir.table])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(landing_dir.folder))
    )
    for run_batches, fail_after_commit in (
        (batches[:3], None),
        (batches[3:5], True),
        (batches[5:], False),
    ):
        for records in run_batches:
            landing_dir.land(*records)
        if fail_after_commit is not None:
            stop_once_at(spec, fail_after_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_to_completion(job(stream))
        run_to_completion(job(stream))


def test_streaming_snapshots_match_batch_result_across_restarts(
    spark, warehouse, inbox, stop_once_at
):
    batches = [
        [reading(n % 3, ts, n) for n, ts in enumerate(event_times)]
        for event_times in generate_out_of_order_batches(1)
    ]
    job = partial(ingest.to_snapshots, warehouse)
    spec = tables.FACT_SNAPSHOT
    run_stream_with_restarts(
        spark, inbox("metric_readings"), batches, job, spec, stop_once_at
    )
    expected_df = snapshots.hourly(make_df("metric_readings", sum(batches, [])))
    assert rows(warehouse.read(spec)) == rows(expected_df, *spec.schema.names)


def test_window_totals_count_each_story_exactly_once_across_restarts(
    spark, warehouse, inbox, stop_once_at
):
    batches = [
        [
            story(n, posted_at=ts, score=n, url=f"{n % 2}.example")
            for n, ts in enumerate(event_times)
        ]
        for event_times in generate_out_of_order_batches(2)
    ]
    job = partial(totals.rolling_domains, warehouse, hours=3)
    spec = tables.ROLLING_DOMAINS
    run_stream_with_restarts(
        spark, inbox("story_content"), batches, job, spec, stop_once_at
    )
    scores_by_window = {}
    for row, hours in itertools.product(sum(batches, []), range(3)):
        window_start = row["posted_at"].replace(
            minute=0, second=0, microsecond=0
        ) - timedelta(hours=hours)
        scores_by_window.setdefault(
            (window_start, row["url"], window_start + timedelta(hours=3)), []
        ).append(row["score"])
    assert rows(warehouse.read(spec)) == sorted(
        (*window, len(scores), sum(scores))
        for window, scores in scores_by_window.items()
    )


def test_late_reading_with_earlier_threshold_crossing_updates_alert(warehouse, inbox):
    landing_dir = inbox("metric_readings")
    stories_df = story_posts(
        make_df("story_content", [story(1, posted_at=before_as_of(hours=2))])
    )
    for readings in (
        [reading(1, before_as_of(minutes=1), 80)],
        [
            reading(1, before_as_of(seconds=3601), 50),
            reading(1, before_as_of(hours=2), 49),
        ],
    ):
        landing_dir.land(*readings)
        run_to_completion(
            monitors.velocity_alerts(warehouse, landing_dir.stream, lambda: stories_df)
        )
    assert rows(
        warehouse.read(tables.VELOCITY_ALERTS), "score", "minutes_after_posting"
    ) == [(50, 59)]


def test_details_and_list_pages_may_arrive_in_any_order(warehouse, inbox):
    landing_dir = inbox("article_payloads")
    list_page = envelope(
        "articles?tag=a", [{"id": n} for n in (1, 2, 3)], ingested_at=after_as_of()
    )
    on_time_detail, late_detail = (
        article_envelope(n, ingested_at=after_as_of(seconds=599 + n)) for n in (1, 2)
    )
    for record in (late_detail, list_page, on_time_detail):
        landing_dir.land(record)
        run_to_completion(monitors.missing_details(warehouse, landing_dir.stream))
    outcomes = rows(warehouse.read(tables.DETAIL_ARRIVALS), "article_id", "outcome")
    assert outcomes == [(1, "on_time"), (2, "late"), (3, "missing")]


def test_late_posts_split_and_remove_outage(warehouse, inbox):
    story_landing_dir = inbox("story_content")
    article_landing_dir = inbox("article_content")
    for hours_ago, expected_stale_hours in [
        ([6, 0], [(4.0,)]),
        ([4], [(2.0,)]),
        ([2], []),
    ]:
        story_landing_dir.land(
            *(story(hours, posted_at=before_as_of(hours=hours)) for hours in hours_ago)
        )
        run_to_completion(
            monitors.outages(
                warehouse, story_landing_dir.stream, article_landing_dir.stream
            )
        )
        assert (
            rows(warehouse.read(tables.OUTAGES), "stale_hours") == expected_stale_hours
        )
