"""The command line: one command per job that a scheduler or a person would start."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import catalog, tables
from feedloom.functions.times import day_start, to_utc
from feedloom.operators.columns import read_catalog_table
from feedloom.operators.frames import create_literal_df, materialize
from feedloom.plans import cycle, transfer
from feedloom.plans.analytics.export import ANALYSES, AnalysisInput, export_analyses
from feedloom.plans.ingest import loads, silver
from feedloom.plans.quality import checks, gate, integrity
from feedloom.plans.quality.profiles import ProfiledSilver
from feedloom.plans.reports import daily, sheets
from feedloom.plans.reports.export import ReportNotReady, export_report
from feedloom.plans.star import seeds
from feedloom.session import build_session
from feedloom.settings import ARTICLES, REPORT_TIMEZONE, SOURCE_NAMES, STORIES
from feedloom.sources.dataset import LANDING_TABLES, Dataset
from feedloom.sources.landing import parse_envelopes, scan_landing
from feedloom.streaming import ingest, monitors, totals
from feedloom.streaming.runner import Assembled, run_to_completion
from feedloom.warehouse import Warehouse

Arguments = argparse.Namespace

# The streaming jobs that a landing folder can feed, each with the source whose envelopes it takes.
LANDING_STREAMS = {
    "story-load": (
        STORIES,
        lambda warehouse, rows: ingest.to_star(warehouse, STORIES, rows),
    ),
    "article-load": (
        ARTICLES,
        lambda warehouse, rows: ingest.to_star(warehouse, ARTICLES, rows),
    ),
    "story-bronze": (
        STORIES,
        lambda warehouse, rows: ingest.to_bronze(warehouse, STORIES, rows),
    ),
    "article-bronze": (
        ARTICLES,
        lambda warehouse, rows: ingest.to_bronze(warehouse, ARTICLES, rows),
    ),
    "story-silver": (
        STORIES,
        lambda warehouse, rows: ingest.to_silver(warehouse, silver.ITEMS, rows),
    ),
    "profile-silver": (
        STORIES,
        lambda warehouse, rows: ingest.to_silver(warehouse, silver.PROFILES, rows),
    ),
    "article-silver": (
        ARTICLES,
        lambda warehouse, rows: ingest.to_silver(
            warehouse, silver.ARTICLE_DETAILS, rows
        ),
    ),
    "tag-totals": (ARTICLES, totals.tag_totals),
    "missing-details": (ARTICLES, monitors.missing_details),
}


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _show(rows: DataFrame) -> None:
    rows.show(100, truncate=False)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        _show(rows)


def _source_envelopes(files: DataFrame) -> DataFrame:
    return parse_envelopes(files).drop("source_name")


def _read_landing_source(
    spark: SparkSession, args: Arguments, source_name: str
) -> DataFrame:
    if args.data:
        return Dataset(spark, args.data).read(LANDING_TABLES[source_name])
    files = scan_landing(spark, args.landing).filter(
        F.col("source_name") == source_name
    )
    if args.since:
        files = files.filter(F.col("ingested_at") >= to_utc(args.since))
    return materialize(_source_envelopes(files))


def _read_landing_sources(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    return {
        source_name: _read_landing_source(spark, args, source_name)
        for source_name in SOURCE_NAMES
    }


def _build_check_limits(args: Arguments) -> checks.Limits:
    return checks.Limits({STORIES: args.max_story_age, ARTICLES: args.max_article_age})


def _report_verdict(verdict: gate.Verdict) -> bool:
    print(f"[{verdict.severity or 'OK'}] {verdict.message}")
    return not verdict.alert_due


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create the tables that are absent and seed the dimensions."""
    seeds.initialize_warehouse(_warehouse(spark, args))


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Take over a dataset's cleaned tables and readings, and build the star schema from them."""
    for adopt in (transfer.adopt_content, transfer.adopt_readings):
        adopt(_warehouse(spark, args), Dataset(spark, args.data))


def _export_tables(spark: SparkSession, args: Arguments) -> None:
    """Write bronze, silver and the snapshots as a new dataset folder of plain Parquet."""
    transfer.export_dataset(_warehouse(spark, args), Dataset(spark, args.out))


def _load(spark: SparkSession, args: Arguments) -> bool:
    """Load a source's landed batches into all layers. Exits with 1 if one was rejected or failed."""
    warehouse = _warehouse(spark, args)
    started = datetime.now(UTC)
    appended = loads.run_load(
        warehouse,
        loads.LOADS[args.source],
        _read_landing_source(spark, args, args.source),
    )
    print(f"{appended.inserted} envelopes were new to bronze.")
    runs = warehouse.read(tables.LOAD_RUNS[args.source]).filter(
        F.col("finished_at") >= started
    )
    _show(runs.groupBy("status", "failure").agg(F.count("*").alias("batches")))
    return runs.filter("status != 'success'").isEmpty()


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Finish the batches that a stopped load left in bronze."""
    loads.process_open_batches(_warehouse(spark, args), *loads.LOADS.values())


def _reprocess(spark: SparkSession, args: Arguments) -> bool:
    """Clean batches again from bronze, after a fix to the rules. Exits with 1 if one is unknown or was rejected."""
    named = create_literal_df(spark, F.explode(F.lit(args.batch)).alias("batch_id"))
    count = loads.reprocess(_warehouse(spark, args), loads.LOADS[args.source], named)
    print(f"{count} batches were reprocessed.")
    return count == len(set(args.batch))


def _cycle(spark: SparkSession, args: Arguments) -> bool:
    """Load and check both sources, and store the verdict and the report. Exits with 1 if an alert is due."""
    warehouse = _warehouse(spark, args)
    landed = _read_landing_sources(spark, args)
    return _report_verdict(
        cycle.run_cycle(
            warehouse, landed, args.as_of, args.zone, _build_check_limits(args)
        )
    )


def _daily(spark: SparkSession, args: Arguments) -> bool:
    """Load both sources, check those that loaded, and export the report. Exits with 1 if an alert is due."""
    warehouse = _warehouse(spark, args)
    landed = _read_landing_sources(spark, args)
    verdict, path = cycle.run_cycle_and_export(
        warehouse, landed, args.out, args.as_of, args.zone, _build_check_limits(args)
    )
    print(path)
    return _report_verdict(verdict)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that land in a folder."""
    source_name, job = LANDING_STREAMS[args.job]
    files = scan_landing(spark, args.landing, streaming=True).filter(
        F.col("source_name") == source_name
    )
    writer = job(_warehouse(spark, args), Assembled(files, _source_envelopes))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_to_completion(writer)


def _quality_gate(spark: SparkSession, args: Arguments) -> bool:
    """Check both sources, store the verdict and build the report. Exits with 1 if the gate failed."""
    warehouse = _warehouse(spark, args)
    data = Dataset(spark, args.data)
    today = to_utc(args.as_of).date()
    statuses = gate.get_scheduler_statuses(
        data.scheduler_runs, data.scheduler_jobs, today
    )
    verdict = gate.run_stored_gate(
        warehouse, statuses, args.as_of, args.zone, _build_check_limits(args)
    )
    _show(
        gate.read_gate_result(warehouse, today).drop(
            "quality_status", "severity", "message"
        )
    )
    return _report_verdict(verdict)


def _backfill_quality(spark: SparkSession, args: Arguments) -> None:
    """Store the check results and verdicts of past days."""
    warehouse = _warehouse(spark, args)
    data = Dataset(spark, args.data)
    content = map(warehouse.read, (tables.STORY_CONTENT, tables.ARTICLE_CONTENT))
    given = gate.GateInput(
        *content, data.scheduler_runs, data.scheduler_jobs, _build_check_limits(args)
    )
    gate.backfill_results(warehouse, given, args.first, args.as_of)
    gate.replay_gate(warehouse, given, args.first, args.as_of)


def _check_star(spark: SparkSession, args: Arguments) -> bool:
    """Look for repeated and unresolved keys in the star schema. Exits with 1 if there are any."""
    violations = materialize(
        integrity.count_star_schema_violations(_warehouse(spark, args))
    )
    _show(violations.orderBy("constraint_name"))
    return violations.filter("NOT passed").isEmpty()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Build one date's report tables, from silver or from tables of the session's catalog."""
    warehouse = _warehouse(spark, args)
    stored = ProfiledSilver(warehouse).content_posted(
        to_utc(args.as_of) - sheets.REPORT_WINDOW
    )
    names = args.stories, args.articles
    content = [
        read_catalog_table(spark, name) if name else rows
        for name, rows in zip(names, stored)
    ]
    _show(
        daily.read_overview(
            warehouse, daily.build_report(warehouse, *content, args.as_of, args.zone)
        )
    )


def _backfill_report(spark: SparkSession, args: Arguments) -> None:
    """Build the report summaries of a range of past dates."""
    warehouse = _warehouse(spark, args)
    stories, _ = ProfiledSilver(warehouse).content_posted(
        day_start(args.first) - sheets.REPORT_WINDOW, day_start(args.last)
    )
    daily.backfill_summaries(warehouse, stories, args.first, args.last)


def _export_report(spark: SparkSession, args: Arguments) -> bool:
    """Write a stored report as CSV sheets and a digest. Exits with 1 if it isn't ready."""
    try:
        print(export_report(_warehouse(spark, args), args.out, args.as_of, args.zone))
    except ReportNotReady as error:
        print(error, file=sys.stderr)
        return False
    return True


def _analyses(spark: SparkSession, args: Arguments) -> None:
    """Run standing analyses on the warehouse and write each as CSV."""
    stored = map(
        _warehouse(spark, args).read,
        (tables.STORY_CONTENT, tables.ARTICLE_CONTENT, tables.FACT_SNAPSHOT),
    )
    _show(export_analyses(AnalysisInput(*stored, args.as_of), args.out, args.only))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Name the star schema and the report tables in the session's catalog; later writes keep the names current."""
    _warehouse(spark, args).publish(args.schema)
    _show(
        spark.sql(f"SHOW TABLES IN {args.schema}")
        .filter("NOT isTemporary")
        .select("namespace", "tableName")
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL on published names, or on any table as a view like gold_fact_post. Shows rows or writes all."""
    warehouse = _warehouse(spark, args)
    warehouse.register_views()
    # Without a metastore, a catalog ends with its session.
    for schema in warehouse.published_schemas():
        if not spark.catalog.databaseExists(schema):
            warehouse.publish(schema)
    _write_or_show(spark.sql(args.statement), args)


def _maintain(spark: SparkSession, args: Arguments) -> None:
    """Compact fragmented partitions, and list the folders that no table uses any more."""
    for spec in tables.ALL_TABLES:
        table = _warehouse(spark, args).table(spec)
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a dataset folder, and show its first rows or write all as Parquet."""
    query = catalog.get_named_queries()[args.name]
    takes_time = args.as_of and "as_of" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, as_of=args.as_of)
        if takes_time
        else query(spark, args.data)
    )
    _write_or_show(result, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    in_warehouse, on_data, at_time, to_folder, with_limits = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    in_warehouse.add_argument("--warehouse", required=True, help="the warehouse folder")
    on_data.add_argument("--data", required=True, help="a folder of input tables")
    at_time.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    at_time.add_argument(
        "--zone", default=REPORT_TIMEZONE, help="the time zone that dates the report"
    )
    to_folder.add_argument("--out", required=True, help="the export folder")
    for option, source_name in (
        ("--max-story-age", STORIES),
        ("--max-article-age", ARTICLES),
    ):
        hours = checks.DEFAULT_THRESHOLDS.max_age_hours[source_name]
        with_limits.add_argument(
            option, type=float, default=hours, help="hours since the newest post"
        )
    of_landed, to_parquet = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    of_landed.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="with --landing: skip files older than this",
    )
    landed = of_landed.add_mutually_exclusive_group(required=True)
    landed.add_argument("--landing", help="a landing folder of JSON files")
    landed.add_argument("--data", help="a folder of input tables")
    to_parquet.add_argument(
        "--out",
        help="write all rows as Parquet to this folder, which must not exist yet",
    )

    def command(
        run: Callable[..., bool | None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    command(_init, in_warehouse)
    command(_adopt, in_warehouse, on_data)
    command(_export_tables, in_warehouse, to_folder)

    command(_load, in_warehouse, of_landed).add_argument("source", choices=SOURCE_NAMES)
    command(_resume, in_warehouse)
    reprocess = command(_reprocess, in_warehouse)
    reprocess.add_argument("source", choices=SOURCE_NAMES)
    reprocess.add_argument(
        "--batch",
        action="append",
        required=True,
        help="a batch id; may be given several times",
    )
    command(_cycle, in_warehouse, of_landed, at_time, with_limits)
    command(_daily, in_warehouse, of_landed, at_time, with_limits, to_folder)

    stream = command(_stream, in_warehouse)
    stream.add_argument("job", choices=LANDING_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="a landing folder of JSON files"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and end",
    )

    command(_quality_gate, in_warehouse, on_data, at_time, with_limits)
    past_gates = command(_backfill_quality, in_warehouse, on_data, at_time, with_limits)
    past_gates.add_argument("first", type=date.fromisoformat)
    command(_check_star, in_warehouse)
    report = command(_report, in_warehouse, at_time)
    report.add_argument(
        "--stories", help="a catalog table to read in place of the silver stories"
    )
    report.add_argument(
        "--articles", help="a catalog table to read in place of the silver articles"
    )
    backfill = command(_backfill_report, in_warehouse)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    command(_export_report, in_warehouse, at_time, to_folder)
    analyses = command(_analyses, in_warehouse, at_time, to_folder)
    analyses.add_argument(
        "--only", action="append", default=[], choices=ANALYSES, help="default: all"
    )

    command(_publish, in_warehouse).add_argument(
        "--schema", default="gold", help="default: gold"
    )
    command(_sql, in_warehouse, to_parquet).add_argument("statement")
    command(_maintain, in_warehouse)
    query = command(_query, on_data, to_parquet)
    query.add_argument(
        "name",
        choices=sorted(catalog.get_named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="for queries that report on an instant",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    return 1 if args.run(build_session(), args) is False else 0
