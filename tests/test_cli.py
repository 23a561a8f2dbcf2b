"""End-to-end tests of warehouse operations through the CLI, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.cli import main
from feedloom.plans.ingest import silver
from feedloom.sources.dataset import Dataset
from feedloom.sources.landing import write_landing
from tests.support import (
    AS_OF,
    before_as_of,
    article,
    article_envelope,
    make_df,
    item_envelope,
    reading,
    rows,
    run,
    story,
    story_batch,
    write_dataset,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_dataset(
        tmp_path / "data",
        story_content=[story(1)],
        article_content=[article(1, tags=["go"])],
        article_payloads=[article_envelope(1)],
        metric_readings=[
            reading(1, before_as_of(hours=1), 1),
            reading(1, AS_OF, 8),
            reading("unknown", AS_OF, 1),
        ],
        scheduler_jobs=[("story_load", None), ("article_load", None)],
        scheduler_runs=[run("story_load", "success"), run("article_load", "success")],
    )


def land(folder, source_name, envelopes):
    write_landing(
        make_df("story_payloads", envelopes).withColumn(
            "source_name", F.lit(source_name)
        ),
        str(folder),
    )
    return str(folder)


def test_end_to_end_from_adopt_to_export(warehouse, data_dir, tmp_path, capsys):
    def run_cli(*args):
        return main([*map(str, args), "--warehouse", warehouse.root])

    as_of_args = ("--as-of", AS_OF.isoformat())
    output_dir = tmp_path / "out"
    landing_dir = land(
        tmp_path / "landing",
        "stories",
        story_batch("b1", [item_envelope(2, {"score": 40})]),
    )
    assert run_cli("init") == 0
    assert run_cli("adopt", "--data", data_dir) == 0
    assert run_cli("load", "stories", "--landing", landing_dir) == 0
    assert run_cli("load", "articles", "--data", data_dir) == 1
    assert run_cli("reprocess", "stories", "--batch", "b1") == 0
    assert run_cli("reprocess", "articles", "--batch", "b1") == 1
    assert run_cli("check-star") == 0

    assert run_cli("export-report", *as_of_args, "--out", output_dir) == 1
    assert run_cli("quality-gate", *as_of_args, "--data", data_dir) == 0
    assert run_cli("export-report", *as_of_args, "--out", output_dir) == 0
    assert (
        run_cli(
            "analyses", *as_of_args, "--only", "score_velocity", "--out", output_dir
        )
        == 0
    )
    assert run_cli("backfill-report", "2026-01-13", "2026-01-14") == 0
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "2026-01-15",
        "score_velocity",
    ]
    assert rows(warehouse.read(tables.REPORT_STORIES), "rank", "source_item_id") == [
        (1, "2"),
        (2, "1"),
    ]

    assert run_cli("export-tables", "--out", tmp_path / "tables") == 0
    exported_dataset = Dataset(warehouse.spark, str(tmp_path / "tables"))
    assert rows(exported_dataset.story_content, "source_item_id", "score") == [
        ("1", 1),
        ("2", 40),
    ]
    assert rows(exported_dataset.story_payloads, "source_item_id") == [
        (None,),
        (None,),
        ("2",),
    ]

    capsys.readouterr()
    assert run_cli("sql", "SELECT sum(score) AS total FROM gold_fact_post") == 0
    assert "|41" in capsys.readouterr().out
    assert run_cli("maintain") == 0
    assert "silver/story_content/data/" in capsys.readouterr().out


def test_sql_writes_large_result_without_truncation(spark, warehouse, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "sql",
                "SELECT * FROM range(250)",
                "--warehouse",
                warehouse.root,
                "--out",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 250


def test_cycle_writes_load_audit_quality_results_and_exportable_report(
    warehouse, data_dir, tmp_path, capsys
):
    options = ["--warehouse", warehouse.root, "--as-of", AS_OF.isoformat()]
    assert main(["cycle", "--data", data_dir, *options]) == 1
    assert capsys.readouterr().out.startswith(
        "[CRITICAL] The load of stories has status missing."
    )
    output_tables = (
        tables.LOAD_RUNS["articles"],
        tables.QUALITY_RESULTS,
        tables.REPORT_SUMMARY,
    )
    assert [warehouse.read(spec).count() for spec in output_tables] == [1, 6, 1]
    assert main(["export-report", "--out", str(tmp_path / "out"), *options]) == 0


def test_sql_resolves_published_names_in_new_catalog(
    spark, warehouse, data_dir, tmp_path, capsys
):
    options = ["--warehouse", warehouse.root]
    assert main(["publish", "--schema", "reading_room", *options]) == 0
    spark.sql("DROP SCHEMA reading_room CASCADE")
    assert (
        main(
            [
                "daily",
                "--data",
                data_dir,
                "--as-of",
                "2026-01-15",
                "--out",
                str(tmp_path / "out"),
                *options,
            ]
        )
        == 1
    )
    assert str(tmp_path / "out" / "2026-01-15") in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                "SELECT report_date FROM reading_room.daily_report_summary_metrics",
                *options,
            ]
        )
        == 0
    )
    assert "|2026-01-15" in capsys.readouterr().out


def test_stream_processes_landing_folder(warehouse, tmp_path):
    landing_dir = land(
        tmp_path / "landing", "articles", [article_envelope(1, {"tag_list": "go"})]
    )
    assert (
        main(
            [
                "stream",
                "tag-totals",
                "--landing",
                landing_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert rows(warehouse.read(tables.TAG_TOTALS), "tag_name", "article_count") == [
        ("go", 1)
    ]


def test_named_query_writes_parquet(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "trending_domains_7d",
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "domain") == [("a.example",)]


def test_named_query_uses_custom_as_of_timestamp(data_dir, capsys):
    assert (
        main(
            [
                "query",
                "top_stories_24h",
                "--data",
                data_dir,
                "--as-of",
                "2026-01-16T00:30+01:00",
            ]
        )
        == 0
    )
    assert "|7.50" in capsys.readouterr().out


def test_report_reads_from_catalog_table(warehouse):
    make_df(
        "id int, title string, created_at timestamp", [(7, "T", AS_OF)]
    ).createOrReplaceTempView("old_articles")
    assert (
        main(
            [
                "report",
                "--warehouse",
                warehouse.root,
                "--articles",
                "old_articles",
                "--as-of",
                "2026-01-15",
            ]
        )
        == 0
    )
    assert rows(warehouse.read(tables.REPORT_ARTICLES), "article_id") == [("7",)]


def test_quality_backfill_uses_custom_thresholds(warehouse, data_dir):
    silver.ITEMS.adopt(warehouse, make_df("story_content", [story(1)]))
    silver.ARTICLE_DETAILS.adopt(warehouse, make_df("article_content", [article(1)]))
    options = [
        "--warehouse",
        warehouse.root,
        "--data",
        data_dir,
        "--as-of",
        AS_OF.isoformat(),
    ]
    assert (
        main(["backfill-quality", "2026-01-15", "--max-article-age", "0.5", *options])
        == 0
    )
    assert rows(warehouse.read(tables.DAILY_STATUS), "failed_checks") == [
        ("articles freshness_check",)
    ]
    assert warehouse.read(tables.QUALITY_RESULTS).count() == 6
