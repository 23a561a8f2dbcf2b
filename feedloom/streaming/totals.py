"""Running totals. Additive updates are not idempotent, so each table records its last committed micro-batch ID."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom import tables
from feedloom.functions.text import tag_set
from feedloom.operators.keyed import last_per_key
from feedloom.operators.merge import add_to_totals, staged, upsert_latest
from feedloom.plans.ingest import normalize
from feedloom.plans.posts import with_domain
from feedloom.streaming.runner import Stream, foreach_batch_writer
from feedloom.streaming.windows import DEFAULT_DELAY, SlidingWindowSpec, WindowWriter
from feedloom.warehouse import Warehouse

_ARRIVAL_ORDER_COLUMNS = ["processed_at", "payload_key"]


def _compute_tag_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return per-tag deltas: additions for newer article versions and retractions for the versions they replace."""
    version_struct = f"struct({', '.join(_ARRIVAL_ORDER_COLUMNS)}, tags, reactions_count, comments_count)"
    return (
        incoming_df.selectExpr("source_item_id", f"{version_struct} AS new")
        .join(
            existing_df.selectExpr("source_item_id", f"{version_struct} AS old"),
            "source_item_id",
            "left",
        )
        .filter("old IS NULL OR new > old")
        .selectExpr(
            "inline(array(struct(1L AS sign, new AS version), struct(-1L AS sign, old AS version)))"
        )
        .selectExpr(
            "explode(version.tags) AS tag_name",
            "sign AS article_count",
            "sign * version.reactions_count AS total_reactions",
            "sign * version.comments_count AS total_comments",
        )
    )


def tag_totals(warehouse: Warehouse, article_envelopes: Stream) -> DataStreamWriter:
    """Maintain article, reaction and comment totals per tag, counting only each article's latest valid version."""
    stream_name = "tag_totals"
    measure_cols = ["article_count", "total_reactions", "total_comments"]
    order_cols = [*_ARRIVAL_ORDER_COLUMNS, "tags", "reactions_count", "comments_count"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tags_table = warehouse.table(tables.CURRENT_ARTICLE_TAGS)
        valid_df = tags_table.conform(normalize.articles(batch_df).filter("is_valid"))
        latest_df = last_per_key(valid_df, tags_table.spec.key, order_cols).withColumn(
            "tags", tag_set(F.col("tags"))
        )
        latest_df, merge_scope = staged(tags_table, latest_df)
        deltas_df = _compute_tag_deltas(tags_table.read(merge_scope.stored), latest_df)
        # Update the totals first: computing the deltas requires the old versions that the upsert overwrites.
        add_to_totals(
            warehouse.table(tables.TAG_TOTALS),
            deltas_df,
            measure_cols,
            stream_name,
            batch_id,
        )
        upsert_latest(tags_table, latest_df, order_cols)

    return foreach_batch_writer(
        article_envelopes, warehouse, stream_name, process_batch
    )


def rolling_domains(
    warehouse: Warehouse,
    story_content: DataFrame,
    hours: int = 24,
    delay: timedelta = DEFAULT_DELAY,
) -> WindowWriter:
    """Maintain each domain's share count and total score over windows that slide hourly.

    The input must not contain duplicate stories. Each window is written once event time is `delay` past its end;
    stories that arrive later are added to it.
    """
    measure_cols = ["share_count", "total_score"]

    def add_window_bounds(windows_df: DataFrame) -> DataFrame:
        window_end = F.col("start") + F.lit(timedelta(hours=hours))
        return windows_df.withColumn("window_end", window_end).withColumnRenamed(
            "start", "window_start"
        )

    def merge_windows(df: DataFrame, closed_until: Column) -> DataFrame:
        overwrites = F.col("incoming") & (F.col("window_end") > closed_until)
        sums = (
            F.coalesce(F.sum(F.when(overwrites, F.col(name))), F.sum(name)).alias(name)
            for name in measure_cols
        )
        # Each key has at most two rows, so map-side aggregation would only buffer each file's rows in memory.
        return (
            df.repartition("window_start", "domain")
            .groupBy("window_start", "window_end", "domain")
            .agg(*sums)
        )

    stories_df = with_domain(
        story_content.filter("content_type = 'story' AND posted_at IS NOT NULL")
    )
    shares_df = stories_df.selectExpr(
        "posted_at AS event_time",
        "domain",
        "1L AS share_count",
        "bigint(score) AS total_score",
    )
    measures = dict.fromkeys(measure_cols, F.sum)
    spec = SlidingWindowSpec(
        "rolling_domains",
        tables.ROLLING_DOMAINS,
        hours,
        ("domain",),
        measures,
        add_window_bounds,
        merge_windows,
    )
    return WindowWriter(warehouse, spec, shares_df, delay)
