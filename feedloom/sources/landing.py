"""Read and write the landing folder, where collectors write one JSON file per extraction:

    <folder>/source_name=<source>/batch_id=<batch>/<any name>

Each file is an array of envelopes `{"endpoint": ..., "source_item_id": ..., "payload": ...}`. A
payload can be any JSON value and is read verbatim. Files are read in input splits, so any size and
formatting is supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import json_values
from feedloom.session import configure
from feedloom.sources import json_arrays

HEADER_SCHEMA = "endpoint string, source_item_id string, payload_key bigint"
BATCH_KEY = ["source_name", "batch_id"]

# The directory name Spark uses for an empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PAYLOAD_FIELD_PATTERN = r'\A\s*+"payload"\s*+:'
_JSON_WHITESPACE = " \t\r\n"


def write_landing(envelopes: DataFrame, folder: str, with_keys: bool = True) -> None:
    """Append envelopes, which must have a `source_name`, to a landing folder as one new file per batch.

    Payloads are embedded verbatim, except that line breaks become spaces and invalid JSON is omitted. Files are
    written line by line from a sort that can spill, so a batch doesn't have to fit in memory. `with_keys` also
    writes each envelope's `payload_key`, so the key is preserved when the file is read back.
    """
    payload = F.col("payload")
    header_fields = [
        "endpoint",
        "source_item_id",
        *(["payload_key"] if with_keys else []),
    ]
    header = F.to_json(F.struct(*header_fields), {"ignoreNullFields": "false"})
    single_line_payload = F.replace(
        F.replace(payload, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    with_payload = F.concat(
        F.rtrim(header, F.lit("}")),
        F.lit(',"payload":'),
        single_line_payload,
        F.lit("}"),
    )
    element = F.when(F.col("parsed").isNotNull(), with_payload).otherwise(header)
    batch_window = Window.partitionBy(*BATCH_KEY).orderBy("payload_key")
    line = F.concat(
        F.when(F.lag("payload_key").over(batch_window).isNull(), "[").otherwise(""),
        "element",
        F.when(F.lead("payload_key").over(batch_window).isNull(), "]").otherwise(","),
    )
    deduplicated = envelopes.select(
        *BATCH_KEY, "payload_key", "endpoint", "source_item_id", "payload"
    ).distinct()
    (
        json_values.with_parsed_json(deduplicated, "parsed", payload)
        .withColumn("element", element)
        .select(*BATCH_KEY, "payload_key", line.alias("value"))
        .sortWithinPartitions(*BATCH_KEY, "payload_key")
        .drop("payload_key")
        .write.mode("append")
        .partitionBy(*BATCH_KEY)
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _partition_value_from_path(name: str) -> Column:
    """Extract the value of `<name>=<value>` from the file path. Partition discovery would fail on an empty folder."""
    value = F.regexp_extract("file_path", f".*/{name}=([^/]*)/", 1)
    # Decode twice: the path is a URI, and Spark also escapes special characters in partition directory names.
    return F.replace(
        _url_decode(_url_decode(value)), F.lit(_HIVE_DEFAULT_PARTITION)
    ).alias(name)


def scan_landing(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Scan all files in the folder as raw text fragments, for `parse_envelopes`.

    Filters on `source_name` and `batch_id` (derived from the file path) and on `ingested_at` (the file
    modification time) prune files, so those that don't match are never opened.
    """
    reader = configure(spark).readStream if streaming else configure(spark).read
    fragments = reader.text(
        folder, lineSep=json_arrays.SEPARATOR, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_modification_time AS ingested_at",
        "_metadata.file_block_start AS split",
        "value AS text",
    )
    return fragments.select(*map(_partition_value_from_path, BATCH_KEY), "*")


def parse_envelopes(fragments: DataFrame) -> DataFrame:
    """Parse the output of `scan_landing`, or one of its micro-batches, into envelopes. `payload` is raw JSON text.

    A missing `payload_key` defaults to a hash of the batch key and file name plus the envelope's position, so it is
    deterministic however the file is split. A file that is truncated or not a JSON array yields an envelope with a
    null endpoint and payload, so its batch is rejected instead of silently skipped.
    """
    payload_members = F.filter(
        "members", lambda member: member.rlike(_PAYLOAD_FIELD_PATTERN)
    )
    header_members = F.filter(
        "members", lambda member: ~member.rlike(_PAYLOAD_FIELD_PATTERN)
    )
    payload = F.regexp_replace(
        F.try_element_at(payload_members, F.lit(-1)), _PAYLOAD_FIELD_PATTERN, ""
    )
    fallback_key = F.shiftrightunsigned(F.xxhash64(*BATCH_KEY, "file_name"), 2) + F.col(
        "position"
    )
    # Drop and re-derive the batch key, so paths are parsed once per envelope instead of once per fragment.
    return (
        json_arrays.parse_array_objects(fragments.drop(*BATCH_KEY))
        .select("*", *map(_partition_value_from_path, BATCH_KEY))
        .withColumn(
            "header",
            F.from_json(
                F.concat(F.lit("{"), F.array_join(header_members, ","), F.lit("}")),
                HEADER_SCHEMA,
            ),
        )
        .select(
            *BATCH_KEY,
            F.coalesce("header.payload_key", fallback_key).alias("payload_key"),
            "header.endpoint",
            "header.source_item_id",
            F.trim(payload, F.lit(_JSON_WHITESPACE)).alias("payload"),
            "ingested_at",
        )
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the envelopes from all files in the folder."""
    return parse_envelopes(scan_landing(spark, folder))


def summarize_landing(envelopes: DataFrame) -> DataFrame:
    """Count the envelopes, distinct endpoints and non-null item IDs from `read_landing` per batch and payload kind."""
    payload = F.col("payload")
    payload_kind = (
        F.when(payload.isNull() | (payload == "null"), "none")
        .when(payload.startswith("{"), "object")
        .when(payload.startswith("["), "array")
        .otherwise("scalar")
    )
    return envelopes.groupBy(*BATCH_KEY, payload_kind.alias("payload_kind")).agg(
        F.count("*").alias("envelope_count"),
        F.count_distinct("endpoint").alias("endpoint_count"),
        F.count("source_item_id").alias("with_item_id"),
    )
