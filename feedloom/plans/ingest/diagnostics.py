"""Diagnostics for landed payloads: rejection reasons and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions import json_values
from feedloom.operators.frames import materialize, union_all
from feedloom.plans.ingest import normalize
from feedloom.plans.ingest.envelopes import (
    is_article,
    is_item,
    is_user,
    parse_object_payloads,
)


def _split_by_route(
    story_envelopes: DataFrame, article_envelopes: DataFrame
) -> dict[str, DataFrame]:
    envelopes_by_route = {
        "item": story_envelopes.filter(is_item()),
        "user": story_envelopes.filter(is_user()),
        "article": article_envelopes.filter(is_article()),
    }
    return {
        route: envelopes.withColumn("route", F.lit(route))
        for route, envelopes in envelopes_by_route.items()
    }


def summarize_rejections(
    story_envelopes: DataFrame, article_envelopes: DataFrame
) -> DataFrame:
    """Count the envelopes that produce no valid silver row, by route, day and reason.

    The reason is 'unparsable', 'not_object', or each individual validation error. `route_total` counts
    all envelopes for the route and day, to distinguish a high error rate from high volume.
    """
    envelopes_by_route = _split_by_route(story_envelopes, article_envelopes)
    normalizers = {
        "item": normalize.story_items,
        "user": normalize.user_profiles,
        "article": normalize.articles,
    }
    envelope_columns = ["route", "ingest_date", "batch_id", "payload_key"]
    normalized = union_all(
        normalizers[route](envelopes, keep_unfit=True).selectExpr(
            f"'{route}' AS route",
            "to_date(processed_at) AS ingest_date",
            "batch_id",
            "payload_key",
            "IF(unfit IS NULL, validation_errors, array(unfit)) AS reasons",
        )
        for route, envelopes in envelopes_by_route.items()
    )
    # Append a null reason to every envelope as a sentinel, so the same aggregation also yields the route total.
    counts = (
        normalized.distinct()
        .select(
            *envelope_columns,
            F.explode(F.array_append("reasons", F.lit(None).cast("string"))).alias(
                "reason"
            ),
        )
        .groupBy("route", "ingest_date", "reason")
        .agg(
            F.count("*").alias("envelope_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
    )
    route_total = F.max("envelope_count").over(
        Window.partitionBy("route", "ingest_date")
    )
    return counts.withColumn("route_total", route_total).filter("reason IS NOT NULL")


def summarize_schema_drift(
    story_envelopes: DataFrame, article_envelopes: DataFrame
) -> DataFrame:
    """Count object payloads by route, top-level field and JSON type, with first and last seen times."""
    envelopes = union_all(_split_by_route(story_envelopes, article_envelopes).values())
    field_values = F.col("body").cast("map<string, variant>")
    field_types = F.transform_values(
        field_values, lambda _, value: json_values.json_type(value)
    )
    # Deduplicate redeliveries after reducing each payload to its field types, to avoid shuffling payloads.
    payload_fields = (
        parse_object_payloads(envelopes)
        .select(
            "route",
            "payload_key",
            "ingested_at",
            F.map_entries(field_types).alias("types"),
        )
        .distinct()
        .select(
            "route",
            "ingested_at",
            F.posexplode_outer("types").alias("position", "field"),
        )
    )
    field_stats = payload_fields.groupBy(
        "route", F.expr("field.key AS field_name"), F.expr("field.value AS json_type")
    ).agg(
        F.count("*").alias("payload_count"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
        # Count each payload exactly once: on its first field, or on the null row of an empty object.
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("payloads_begun"),
    )
    field_stats = materialize(field_stats)
    route_totals = field_stats.groupBy("route").agg(
        F.sum("payloads_begun").alias("route_payloads")
    )
    return (
        field_stats.filter("field_name IS NOT NULL")
        .join(route_totals, "route")
        .selectExpr(
            "route",
            "field_name",
            "json_type",
            "payload_count",
            "payload_count / route_payloads AS share",
            "first_seen_at",
            "last_seen_at",
        )
    )
