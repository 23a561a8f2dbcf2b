"""Classify envelopes by endpoint and parse their payloads.

An envelope is one landed API response: `batch_id`, `payload_key` (its arrival sequence number), `endpoint`,
`source_item_id`, `payload` (JSON text) and `ingested_at`. It may be delivered more than once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import json_values

# The story source's feeds, in the order in which collectors read them.
FEED_ENDPOINTS = ["topstories.json", "beststories.json"]

# Endpoint prefixes of the article source's list pages.
TOP_PAGE_PREFIX = "articles?per_page=50&top=7"
TAG_PAGE_PREFIX = "articles?tag="
LATEST_PAGE_PREFIX = "articles/latest"


def is_feed() -> Column:
    """Match endpoints that return a ranked list of story ids."""
    return F.col("endpoint").isin(FEED_ENDPOINTS)


def is_item() -> Column:
    """Match endpoints that return a story, comment or job."""
    return F.col("endpoint").startswith("item/")


def is_user() -> Column:
    """Match endpoints that return a user profile from the story source."""
    return F.col("endpoint").startswith("user/")


def is_list_page() -> Column:
    """Match endpoints that return a page of article summaries."""
    return F.col("endpoint").startswith("articles?") | F.col("endpoint").startswith(
        LATEST_PAGE_PREFIX
    )


def is_article() -> Column:
    """Match endpoints that return the details of one article."""
    return F.col("endpoint").rlike(r"\Aarticles/[0-9]+\z")


def _extract_endpoint_id(prefix: str, suffix: str) -> Column:
    pattern = rf"\A{prefix}(0|-?[1-9][0-9]*){suffix}\z"
    return F.regexp_extract("endpoint", pattern, 1).try_cast("bigint")


def requested_item_id() -> Column:
    """Extract the id from an 'item/{id}.json' endpoint; null for other endpoints."""
    return _extract_endpoint_id("item/", r"\.json")


def requested_article_id() -> Column:
    """Extract the id from an 'articles/{id}' endpoint; null for other endpoints."""
    return _extract_endpoint_id("articles/", "")


def with_body(envelopes: DataFrame) -> DataFrame:
    """Add a `body` column with the parsed payload, or null if the payload is not valid JSON."""
    return json_values.with_parsed_json(envelopes, "body", F.col("payload"))


def payload_rejection_reason() -> Column:
    """Return 'unparsable' or 'not_object', or null if the payload is a JSON object. Apply `with_body` first."""
    return F.when(F.col("body").isNull(), "unparsable").when(
        ~json_values.looks_like_object(F.col("payload")), "not_object"
    )


def parse_object_payloads(
    envelopes: DataFrame, parse: Callable[[DataFrame], DataFrame] = with_body
) -> DataFrame:
    """Filter to envelopes whose payload is a JSON object, using `parse` to add the `body` column."""
    parsed_df = parse(envelopes.filter(json_values.looks_like_object(F.col("payload"))))
    # A filter on `body` would be pushed below the projection and re-parse the payload for every
    # field it references. Using explode blocks predicate pushdown on the generated column.
    return parsed_df.withColumn(
        "body", F.explode(F.when(F.col("body").isNotNull(), F.array("body")))
    )
