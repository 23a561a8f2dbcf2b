"""Derive change history from raw envelopes, since silver keeps only the latest version of each record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.keyed import last_per_key
from feedloom.operators.ordering import with_lag
from feedloom.plans.ingest import normalize
from feedloom.plans.versions import legacy_rows_to_versions
from feedloom.tables import PROFILE_VERSIONS
from feedloom.warehouse import Warehouse


def detect_story_edits(envelopes: DataFrame) -> DataFrame:
    """Return one row per title or url change between consecutive valid versions of a story."""
    versions_df = (
        normalize.story_items(envelopes)
        .filter("is_valid AND content_type = 'story'")
        .selectExpr(
            "source_item_id",
            "processed_at AS changed_at",
            "payload_key",
            "title",
            "url",
        )
        .distinct()
    )
    lagged_df = with_lag(
        versions_df,
        "before",
        F.struct("title", "url"),
        ["source_item_id"],
        ["changed_at", "payload_key"],
    )
    unpivot_expr = "stack(2, 'title', before.title, title, 'url', before.url, url) AS (field_name, old_value, new_value)"
    return (
        lagged_df.selectExpr("*", unpivot_expr)
        .filter("old_value != new_value")
        .select(
            "payload_key",
            "field_name",
            "source_item_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def profile_versions(stored_profiles: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a user's `about` and `karma` were unchanged."""
    columns = [
        "username",
        "processed_at AS valid_from",
        "payload_key",
        "about",
        "karma",
    ]
    stored_df = (
        legacy_rows_to_versions(stored_profiles).filter("is_valid").selectExpr(*columns)
    )
    landed_df = (
        normalize.user_profiles(envelopes).filter("is_valid").selectExpr(*columns)
    )
    deduplicated_df = last_per_key(
        stored_df.unionByName(landed_df), ["username", "valid_from"], ["payload_key"]
    )

    tracked_fields = F.struct("about", "karma")
    valid_from = F.col("valid_from")
    lagged_df = with_lag(
        deduplicated_df.drop("payload_key"),
        "before",
        tracked_fields,
        ["username"],
        [valid_from],
    )
    changes_df = lagged_df.filter(~tracked_fields.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions_df = with_lag(
        changes_df, "valid_to", valid_from, ["username"], [valid_from.desc()]
    )
    return versions_df.withColumn("is_current", F.col("valid_to").isNull())


def rebuild_profile_versions(
    warehouse: Warehouse, stored_profiles: DataFrame, envelopes: DataFrame
) -> None:
    """Overwrite the profile history using the originally imported profiles and all subsequent envelopes.

    This is a full refresh because a late-arriving envelope can split or shift any validity interval.
    """
    table = warehouse.table(PROFILE_VERSIONS)
    table.replace(table.partitions, profile_versions(stored_profiles, envelopes))
