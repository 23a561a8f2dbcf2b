"""Item-level lineage: the layers each landed item reaches and the source envelopes of its rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize, union_all
from feedloom.operators.keyed import join_aggregate
from feedloom.plans.ingest.loads import LoadSpec
from feedloom.plans.star import facts


def _get_bronze_payload_keys(load: LoadSpec, envelopes: DataFrame) -> DataFrame:
    first_arrivals_df = (
        envelopes.dropna(subset=["endpoint", "payload"])
        .groupBy("batch_id", "endpoint", F.coalesce("source_item_id", F.lit("")))
        .agg(F.min("payload_key").alias("payload_key"))
    )
    accepted_df = load.verdicts(envelopes).filter("passed").select("batch_id")
    return join_aggregate(first_arrivals_df, accepted_df, ["batch_id"]).select(
        "payload_key", F.lit(True).alias("in_bronze")
    )


def trace_items(load: LoadSpec, envelopes: DataFrame) -> DataFrame:
    """Return one lineage row per item from a dry run of the load; no table is written.

    `outcome` is 'not_loaded' if no version of the item reaches bronze, 'quarantined' if none reaches silver, and
    'silver_only' if none produces a fact. It is 'stale_fact' if the fact comes from an older envelope than the
    silver row because the latest version is invalid, and 'current' otherwise.
    """
    content_table = load.silver_tables[0]
    landed_df = materialize(
        content_table.versions(envelopes).join(
            _get_bronze_payload_keys(load, envelopes), "payload_key", "left"
        )
    )
    bronze_df = landed_df.filter("in_bronze")
    layer_dfs = {
        "landed": landed_df,
        "bronze": bronze_df,
        "silver": bronze_df.filter(content_table.constraint),
        "fact": facts.filter_to_calendar(load.fact_candidates(bronze_df)),
    }
    envelope_columns = ["processed_at", "payload_key", "batch_id"]

    def get_latest_envelope(layer: str) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.struct(*envelope_columns)))

    def count_versions(layer: str) -> Column:
        return F.count_if(F.col("layer") == layer)

    outcome = (
        F.when(count_versions("bronze") == 0, "not_loaded")
        .when(count_versions("silver") == 0, "quarantined")
        .when(count_versions("fact") == 0, "silver_only")
        .when(
            get_latest_envelope("fact") != get_latest_envelope("silver"), "stale_fact"
        )
        .otherwise("current")
    )
    return (
        union_all(
            df.select("source_item_id", *envelope_columns, F.lit(name).alias("layer"))
            for name, df in layer_dfs.items()
        )
        .distinct()
        .groupBy(F.lit(load.source_name).alias("source_name"), "source_item_id")
        .agg(
            *(
                count_versions(layer).alias(f"{layer}_versions")
                for layer in ("landed", "bronze")
            ),
            *(
                get_latest_envelope(layer)[name].alias(f"{layer}_{name}")
                for layer in ("silver", "fact")
                for name in envelope_columns[1:]
            ),
            outcome.alias("outcome"),
        )
    )
