"""Table specifications for each warehouse layer."""

from feedloom.plans.versions import version_order
from feedloom.settings import ARTICLES, STORIES
from feedloom.sources.dataset import ENVELOPE_DDL, SCHEMAS
from feedloom.sources.partitioning import by_day, by_hour_range, by_id_block, by_shard
from feedloom.sources.sql_names import CatalogEntry
from feedloom.sources.table import TableSpec

# Chosen so that a full ID block produces files of a few tens of megabytes.
_BUCKETS_PER_BLOCK = 8
# Profiles are not partitioned by ID block, so this is also the number of tasks in a full scan.
_PROFILE_BUCKETS = 32


def _build_per_source_specs(
    name_template: str, ddl: str, **spec_options
) -> dict[str, TableSpec]:
    """Build one table spec per source to avoid write conflicts between the two loads."""
    entities = {STORIES: "story", ARTICLES: "article"}
    return {
        source_name: TableSpec(name_template.format(entity), ddl, **spec_options)
        for source_name, entity in entities.items()
    }


# Bronze: immutable raw responses, plus a small index for locating each batch.

ENVELOPES = _build_per_source_specs(
    "bronze.{}_envelopes",
    "batch_id string, endpoint string, item_key string, payload_key bigint, payload string, ingested_at timestamp, "
    "revision bigint",
    key=("batch_id", "endpoint", "item_key"),
    partitioning=by_day("ingested_at"),
    diverse=("endpoint", "item_key", "payload_key", "payload"),
)
BATCH_INDEX = _build_per_source_specs(
    "bronze.{}_batch_index",
    "batch_id string, revision_added bigint, day date, envelope_count bigint",
    key=("batch_id", "revision_added", "day"),
    partitioning=by_shard("batch_id"),
    looked_up=True,
)

# Silver: the latest cleaned version of each record. `payload_key` references the source envelope; it is
# null in rows migrated from a legacy store.

STORY_CONTENT = TableSpec(
    "silver.story_content",
    f"{SCHEMAS['story_content']}, payload_key bigint",
    key=("source_item_id",),
    partitioning=by_id_block("source_item_id"),
    buckets=_BUCKETS_PER_BLOCK,
    diverse=(
        "source_item_id",
        "parent_item_id",
        "author_username",
        "title",
        "text",
        "url",
        "posted_at",
        "payload_key",
    ),
)
ARTICLE_CONTENT = TableSpec(
    "silver.article_content",
    f"{SCHEMAS['article_content']}, payload_key bigint",
    key=("source_item_id",),
    partitioning=by_id_block("source_item_id"),
    buckets=_BUCKETS_PER_BLOCK,
    diverse=(
        "source_item_id",
        "author_username",
        "title",
        "description",
        "url",
        "published_at",
        "payload_key",
    ),
)
USER_PROFILES = TableSpec(
    "silver.user_profiles",
    f"{SCHEMAS['user_profiles']}, payload_key bigint, revision bigint",
    key=("username",),
    latest_by=lambda: [*version_order(), "revision"],
    buckets=_PROFILE_BUCKETS,
)
PROFILE_VERSIONS = TableSpec(
    "silver.profile_versions",
    "username string, valid_from timestamp, valid_to timestamp, is_current boolean, about string, karma int",
    key=("username", "valid_from"),
)

# Gold: one star schema for both sources. Posts are keyed by source name and source item ID.

DIM_SOURCE = TableSpec(
    "gold.dim_source", "source_key int, source_name string", key=("source_key",)
)
DIM_HOUR = TableSpec(
    "gold.dim_hour", "hour_key int, time_of_day string", key=("hour_key",)
)
DIM_DATE = TableSpec(
    "gold.dim_date",
    "date_key int, year int, quarter int, month int, day int, weekday int, is_weekend boolean",
    key=("date_key",),
)
DIM_AUTHOR = TableSpec(
    "gold.dim_author",
    "author_key bigint, source_name string, username string, first_seen_at timestamp, "
    "valid_from timestamp, valid_to timestamp, is_current boolean",
    key=("author_key",),
    looked_up=True,
)
DIM_DOMAIN = TableSpec(
    "gold.dim_domain",
    "domain_key bigint, domain string",
    key=("domain_key",),
    looked_up=True,
)
DIM_TAG = TableSpec(
    "gold.dim_tag", "tag_key bigint, tag_name string", key=("tag_key",), looked_up=True
)
FACT_POST = TableSpec(
    "gold.fact_post",
    "source_name string, source_item_id string, source_key int, author_key bigint, domain_key bigint, "
    "date_key int, hour_key int, score int, comments_count int, reactions_count int, reading_time int, "
    "processed_at timestamp, payload_key bigint",
    key=("source_item_id", "source_name"),
    partitioning=by_id_block("source_item_id"),
    buckets=_BUCKETS_PER_BLOCK,
    diverse=("source_item_id", "author_key", "payload_key"),
)
FACT_SNAPSHOT = TableSpec(
    "gold.fact_snapshot",
    "source_name string, source_item_id string, snapshot_at timestamp, score int, comments_count int, "
    "observed_at timestamp, reading_key bigint",
    key=("source_item_id", "source_name", "snapshot_at"),
    partitioning=by_hour_range("snapshot_at"),
    diverse=("source_item_id", "reading_key"),
)
BRIDGE_POST_TAG = TableSpec(
    "gold.bridge_post_tag",
    "source_name string, source_item_id string, tag_key bigint",
    key=("source_item_id", "source_name", "tag_key"),
    partitioning=by_id_block("source_item_id"),
)

# Gold: daily report tables.

REPORT_STORIES = TableSpec(
    "gold.report_top_stories",
    "report_date date, source_item_id string, rank bigint, title string, author string, score int, "
    "comments_count int, url string, posted_at timestamp",
    key=("report_date", "rank"),
    partitioning=by_day("report_date"),
)
REPORT_DOMAINS = TableSpec(
    "gold.report_trending_domains",
    "report_date date, domain string, rank bigint, share_count bigint, total_score bigint",
    key=("report_date", "rank"),
    partitioning=by_day("report_date"),
)
REPORT_ARTICLES = TableSpec(
    "gold.report_top_articles",
    "report_date date, article_id string, rank bigint, title string, tags string, reactions int, "
    "comments int, url string, published_at timestamp",
    key=("report_date", "rank"),
    partitioning=by_day("report_date"),
)
REPORT_SUMMARY = TableSpec(
    "gold.report_summary",
    "report_date date, story_count bigint, avg_score decimal(18,2), avg_comments decimal(18,2), "
    "unique_authors bigint, unique_domains bigint",
    key=("report_date",),
    partitioning=by_day("report_date"),
)

# Gold: tables maintained by the streaming jobs.

CURRENT_ARTICLE_TAGS = TableSpec(
    "gold.current_article_tags",
    "source_item_id string, tags array<string>, reactions_count int, comments_count int, "
    "processed_at timestamp, payload_key bigint",
    key=("source_item_id",),
    partitioning=by_id_block("source_item_id"),
)
TAG_TOTALS = TableSpec(
    "gold.tag_totals",
    "tag_name string, article_count bigint, total_reactions bigint, total_comments bigint",
    key=("tag_name",),
)
ROLLING_DOMAINS = TableSpec(
    "gold.rolling_domains",
    "window_start timestamp, domain string, window_end timestamp, share_count bigint, total_score bigint",
    key=("window_start", "domain"),
    partitioning=by_hour_range("window_start"),
)
VELOCITY_ALERTS = TableSpec(
    "gold.velocity_alerts",
    "source_item_id string, title string, alert_at timestamp, score int, minutes_after_posting int, "
    "reading_key bigint",
    key=("source_item_id",),
    partitioning=by_id_block("source_item_id"),
)

# Audit: load history, rejected records and source health.

LOAD_RUNS = _build_per_source_specs(
    "audit.{}_load_runs",
    "batch_id string, status string, failure string, bronze_count bigint, silver_count bigint, gold_count bigint, "
    "started_at timestamp, finished_at timestamp, revision bigint",
    key=("batch_id",),
    partitioning=by_shard("batch_id"),
    latest_by=lambda: ["revision"],
    looked_up=True,
)
REJECTED_ENVELOPES = _build_per_source_specs(
    "audit.{}_held_back",
    ENVELOPE_DDL,
    key=("batch_id", "payload_key"),
    partitioning=by_day("ingested_at"),
)
QUARANTINE = _build_per_source_specs(
    "audit.{}_quarantine",
    "target_table string, batch_id string, record_key string, reason string, record string, received_at timestamp",
    key=("target_table", "batch_id", "record_key"),
    partitioning=by_day("received_at"),
)
PARTITION_PROFILES = _build_per_source_specs(
    "audit.{}_partition_profiles",
    "block string, day date, row_count bigint, earliest_at timestamp, latest_at timestamp, "
    "null_counts struct<title: bigint, url: bigint, score: bigint>, null_rows bigint",
    key=("block", "day"),
)
QUALITY_RESULTS = TableSpec(
    "audit.quality_results",
    "check_date date, source_name string, check_name string, observed_value double, passed boolean, "
    "expectation string, details string, checked_at timestamp",
    key=("check_date", "source_name", "check_name"),
)
DAILY_STATUS = TableSpec(
    "audit.daily_status",
    "status_date date, story_status string, article_status string, failed_checks string, "
    "quality_status string, severity string, message string, checked_at timestamp",
    key=("status_date",),
)
DETAIL_ARRIVALS = TableSpec(
    "audit.detail_arrivals",
    "batch_id string, article_id bigint, listed_at timestamp, detail_at timestamp, outcome string",
    key=("batch_id", "article_id"),
    partitioning=by_id_block("article_id"),
)
POSTING_HOURS = TableSpec(
    "audit.posting_hours",
    "source_name string, hour timestamp, first_post_at timestamp, last_post_at timestamp",
    key=("source_name", "hour"),
)
OUTAGES = TableSpec(
    "audit.outages",
    "source_name string, last_post_at timestamp, next_post_at timestamp, stale_hours double",
    key=("source_name", "last_post_at"),
)

ALL_TABLES = (
    *ENVELOPES.values(),
    *BATCH_INDEX.values(),
    STORY_CONTENT,
    ARTICLE_CONTENT,
    USER_PROFILES,
    PROFILE_VERSIONS,
    DIM_SOURCE,
    DIM_HOUR,
    DIM_DATE,
    DIM_AUTHOR,
    DIM_DOMAIN,
    DIM_TAG,
    FACT_POST,
    FACT_SNAPSHOT,
    BRIDGE_POST_TAG,
    REPORT_STORIES,
    REPORT_DOMAINS,
    REPORT_ARTICLES,
    REPORT_SUMMARY,
    CURRENT_ARTICLE_TAGS,
    TAG_TOTALS,
    ROLLING_DOMAINS,
    VELOCITY_ALERTS,
    *LOAD_RUNS.values(),
    *REJECTED_ENVELOPES.values(),
    *QUARANTINE.values(),
    *PARTITION_PROFILES.values(),
    QUALITY_RESULTS,
    DAILY_STATUS,
    DETAIL_ARRIVALS,
    POSTING_HOURS,
    OUTAGES,
)

# Catalog names of the star schema and report tables in a published schema.
SQL_NAMES = {
    DIM_SOURCE: CatalogEntry("dim_source"),
    DIM_DATE: CatalogEntry("dim_date"),
    DIM_HOUR: CatalogEntry("dim_time"),
    DIM_AUTHOR: CatalogEntry("dim_author"),
    DIM_DOMAIN: CatalogEntry("dim_domain"),
    DIM_TAG: CatalogEntry("dim_tag"),
    FACT_POST: CatalogEntry("fact_story"),
    FACT_SNAPSHOT: CatalogEntry("fact_story_snapshot"),
    BRIDGE_POST_TAG: CatalogEntry("bridge_story_tag"),
    REPORT_STORIES: CatalogEntry("daily_report_top_stories", "report_date"),
    REPORT_DOMAINS: CatalogEntry("daily_report_trending_domains", "report_date"),
    REPORT_ARTICLES: CatalogEntry("daily_report_top_articles", "report_date"),
    REPORT_SUMMARY: CatalogEntry("daily_report_summary_metrics", "report_date"),
}
