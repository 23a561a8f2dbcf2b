"""Silver layer: the latest cleaned version of every item, profile and article, including invalid records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom import tables
from feedloom.operators.frames import cached
from feedloom.operators.keyed import last_per_key
from feedloom.operators.merge import insert_absent, update_columns, upsert_latest
from feedloom.plans import quarantine
from feedloom.plans.ingest import normalize
from feedloom.plans.versions import legacy_rows_to_versions, version_order
from feedloom.session import run_concurrently
from feedloom.settings import ARTICLES, STORIES
from feedloom.sources.table import TableSpec
from feedloom.warehouse import Warehouse


@dataclass(frozen=True)
class SilverTableSpec:
    """A silver table, its transform from envelopes to versions, and the named SQL constraint they must satisfy."""

    spec: TableSpec
    source_name: str
    versions: Callable[[DataFrame], DataFrame]
    constraint_name: str
    constraint: str

    def adopt(self, warehouse: Warehouse, legacy_df: DataFrame) -> int:
        """Import cleaned rows from a legacy store, skipping keys that already exist."""
        return insert_absent(
            warehouse.table(self.spec), legacy_rows_to_versions(legacy_df)
        )

    def upsert(self, warehouse: Warehouse, versions_df: DataFrame) -> None:
        """Upsert the latest version per key that satisfies the constraint, overwriting all columns, even with nulls."""
        upsert_latest(
            warehouse.table(self.spec),
            versions_df.filter(self.constraint),
            version_order(),
        )

    def refused(self, versions_df: DataFrame) -> DataFrame:
        """Build quarantine records for the versions that `upsert` skips because they violate the constraint."""
        violations_df = versions_df.filter(f"NOT ({self.constraint})")
        return quarantine.build_quarantine_records(
            violations_df, self.spec, self.constraint_name
        )


ITEMS = SilverTableSpec(
    tables.STORY_CONTENT,
    STORIES,
    normalize.story_items,
    constraint_name="content_type_allowed",
    constraint="content_type IN ('story', 'comment', 'job')",
)
PROFILES = SilverTableSpec(
    tables.USER_PROFILES,
    STORIES,
    normalize.user_profiles,
    constraint_name="username_not_null",
    constraint="username IS NOT NULL",
)
ARTICLE_DETAILS = SilverTableSpec(
    tables.ARTICLE_CONTENT,
    ARTICLES,
    normalize.articles,
    constraint_name="item_id_not_null",
    constraint="source_item_id IS NOT NULL",
)


def merge_versions(
    warehouse: Warehouse, target: SilverTableSpec, versions_df: DataFrame
) -> None:
    """Upsert cleaned versions into a silver table and quarantine constraint violations. The input is read twice."""
    run_concurrently(
        warehouse.spark,
        lambda: target.upsert(warehouse, versions_df),
        lambda: quarantine.store(
            warehouse, target.source_name, target.refused(versions_df)
        ),
    )


def merge_envelopes(
    warehouse: Warehouse, target: SilverTableSpec, envelopes: DataFrame
) -> None:
    """Normalize envelopes and merge them directly into a silver table."""
    with cached(target.versions(envelopes)) as versions_df:
        merge_versions(warehouse, target, versions_df)


def refresh_story_metrics(warehouse: Warehouse, readings_df: DataFrame) -> None:
    """Update each stored item's score and comment count from its latest reading, if newer than the stored row."""
    updates_df = readings_df.filter(F.col("source_name") == STORIES).selectExpr(
        "source_item_id",
        "score",
        "comments_count",
        "observed_at AS processed_at",
        "reading_key",
    )
    update_columns(
        warehouse.table(tables.STORY_CONTENT),
        last_per_key(
            updates_df, ["source_item_id"], ["processed_at", "reading_key"]
        ).drop("reading_key"),
        only_if=F.col("new.processed_at") > F.col("processed_at"),
    )
