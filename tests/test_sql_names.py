"""Tests for tables published to the catalog, as seen by a SQL-only consumer."""

import pytest

from feedloom import tables
from feedloom.plans.ingest import loads
from feedloom.plans.reports import daily
from feedloom.plans.star import facts
from feedloom.warehouse import Warehouse
from tests.support import (
    AS_OF,
    before_as_of,
    article,
    make_df,
    item_envelope,
    get_executed_plan,
    rows,
    story,
    story_batch,
    unreadable,
)


@pytest.fixture
def schema(spark):
    yield "shared"
    spark.sql("DROP SCHEMA shared CASCADE")


def report(warehouse, stories, as_of=AS_OF):
    daily.build_report(
        warehouse,
        make_df("story_content", stories),
        make_df("article_content", []),
        as_of,
    )


def test_report_tables_are_partitioned_by_date_and_show_only_current_rows(
    spark, warehouse, schema
):
    report(warehouse, [story(1)], before_as_of(days=1))
    warehouse.publish(schema)
    reader_session = spark.newSession()
    table_name = f"{schema}.daily_report_top_stories"
    columns = {
        column.name: (column.dataType, column.isPartition)
        for column in reader_session.catalog.listColumns(table_name)
    }
    expected_types = dict(warehouse.read(tables.REPORT_STORIES).dtypes)
    assert columns == {
        column: (data_type, column == "report_date")
        for column, data_type in expected_types.items()
    }

    for item_ids in (["2", "3"], ["4"], []):
        report(warehouse, [*map(story, item_ids)])
        with unreadable(
            warehouse.table(tables.REPORT_STORIES).live_folders(["2026-01-14"])
        ):
            today_df = reader_session.sql(
                f"SELECT source_item_id FROM {table_name} WHERE report_date = '2026-01-15'"
            )
            assert rows(today_df) == [(item_id,) for item_id in item_ids]
        assert "PartitionFilters: [isnotnull(report_date" in get_executed_plan(today_df)
    summaries_df = reader_session.table(f"{schema}.daily_report_summary_metrics")
    assert rows(summaries_df, "string(report_date)", "story_count") == [
        ("2026-01-14", 1),
        ("2026-01-15", 0),
    ]


def test_catalog_reflects_loads_and_compaction_and_publish_is_idempotent(
    spark, warehouse, schema
):
    def assert_catalog_matches_warehouse():
        for spec, sql_name in tables.SQL_NAMES.items():
            assert rows(
                spark.table(f"{schema}.{sql_name.name}"), *spec.schema.names
            ) == rows(warehouse.read(spec))

    warehouse.publish(schema)
    catalog_tables_df = spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary")
    assert rows(catalog_tables_df, "tableName") == sorted(
        (sql_name.name,) for sql_name in tables.SQL_NAMES.values()
    )
    facts.backfill(
        warehouse,
        make_df("story_content", [story(1)]),
        make_df("article_content", [article(1, tags=["go"])]),
    )
    payloads = story_batch(
        "b1", [item_envelope(1, {"score": 9, "by": "eve"}), item_envelope(2**30)]
    )
    other_job_warehouse = Warehouse(spark, warehouse.root)
    loads.run_load(
        other_job_warehouse, loads.STORY_LOAD, make_df("story_payloads", payloads)
    )
    assert spark.table(f"{schema}.dim_author").count() == 3
    assert other_job_warehouse.table(tables.DIM_AUTHOR).compact(max_writes=1)
    assert_catalog_matches_warehouse()

    versions = [warehouse.table(spec).version for spec in tables.SQL_NAMES]
    warehouse.publish(schema)
    assert_catalog_matches_warehouse()
    assert [warehouse.table(spec).version for spec in tables.SQL_NAMES] == versions


def test_republish_recovers_from_job_failure_before_catalog_update(
    spark, warehouse, schema, monkeypatch
):
    warehouse.publish(schema)
    report(warehouse, [story(1)])
    monkeypatch.setattr(Warehouse, "_update_names", lambda *_: None)
    report(warehouse, [story(2)])
    warehouse.publish(schema)
    assert rows(
        spark.table(f"{schema}.daily_report_top_stories"), "source_item_id"
    ) == [("2",)]


def test_catalog_tables_point_to_last_published_warehouse(spark, warehouse, schema):
    report(warehouse, [story(1)], before_as_of(days=1))
    for publisher in (warehouse, Warehouse.scratch(spark)):
        publisher.publish(schema)
    report(warehouse, [story(2)])
    assert rows(spark.table(f"{schema}.daily_report_top_stories")) == []
    assert warehouse.read(tables.REPORT_STORIES).count() == 2


def test_publish_does_not_replace_unrelated_table_with_same_name(
    spark, warehouse, schema
):
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.range(3).write.saveAsTable(f"{schema}.dim_tag")
    with pytest.raises(ValueError, match="dim_tag"):
        warehouse.publish(schema)
    assert spark.table(f"{schema}.dim_tag").count() == 3
