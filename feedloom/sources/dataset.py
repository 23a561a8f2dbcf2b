"""Input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.session import configure
from feedloom.settings import ARTICLES, STORIES

ENVELOPE_DDL = (
    "payload_key bigint, batch_id string, endpoint string, source_item_id string, payload string, "
    "ingested_at timestamp"
)
_LOAD_COLUMNS = "is_valid boolean, validation_errors array<string>, batch_id string, processed_at timestamp"

SCHEMAS = {
    "story_payloads": ENVELOPE_DDL,
    "article_payloads": ENVELOPE_DDL,
    "story_content": (
        "source_item_id string, content_type string, parent_item_id string, author_username string, "
        "title string, text string, url string, posted_at timestamp, score int, comments_count int, "
        + _LOAD_COLUMNS
    ),
    "article_content": (
        "source_item_id string, author_username string, title string, description string, url string, "
        "published_at timestamp, comments_count int, reactions_count int, reading_time int, "
        "tags array<string>, " + _LOAD_COLUMNS
    ),
    "user_profiles": "username string, about string, karma int, account_created_at timestamp, "
    + _LOAD_COLUMNS,
    "metric_readings": (
        "reading_key bigint, source_name string, source_item_id string, observed_at timestamp, "
        "score int, comments_count int"
    ),
    "scheduler_runs": "run_key bigint, dag_id string, state string, run_after timestamp, logical_date timestamp",
    "scheduler_jobs": "dag_id string, schedule_text string",
}

# The table that holds each source's raw envelopes.
LANDING_TABLES = {STORIES: "story_payloads", ARTICLES: "article_payloads"}


def _table(name: str, description: str) -> property:
    return property(lambda dataset: dataset.read(name), doc=description)


class Dataset:
    """A folder that stores each input table as `<name>.parquet`, either a single file or a directory."""

    story_payloads = _table("story_payloads", "Landed responses of the story source.")
    article_payloads = _table(
        "article_payloads", "Landed responses of the article source."
    )
    story_content = _table("story_content", "Cleaned stories, comments and jobs.")
    article_content = _table("article_content", "Cleaned articles.")
    user_profiles = _table(
        "user_profiles", "Cleaned profiles of the story source's users."
    )
    metric_readings = _table(
        "metric_readings", "Scores and comment counts as each load saw them."
    )
    scheduler_runs = _table("scheduler_runs", "The scheduler's run log.")
    scheduler_jobs = _table("scheduler_jobs", "The jobs registered with the scheduler.")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table, conforming `df` to its declared schema. Fails if the table already exists."""
        df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(self.path(name))
