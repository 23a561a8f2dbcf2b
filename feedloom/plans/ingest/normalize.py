"""Normalize raw payloads into typed rows.

Each function returns one row (a version) per matching envelope whose payload is a JSON object. Invalid
fields never fail a job: they default to null or zero, and validation failures are listed in
`validation_errors`. A version keeps its envelope's `batch_id` and `payload_key`, and the envelope's
`ingested_at` as `processed_at`. With `keep_unfit`, malformed payloads also produce a row, with `unfit` set to
'unparsable' or 'not_object'.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import json_members
from feedloom.functions.json_members import (
    INTEGER,
    IS_PRESENT,
    LIST,
    NON_EMPTY_TEXT,
    STRING,
    TEXT,
    FieldReader,
)
from feedloom.functions.numbers import count_or_zero, int_or_zero
from feedloom.functions.text import clean_text, non_blank
from feedloom.functions.times import from_epoch_seconds, from_iso_text
from feedloom.functions.urls import build_item_url
from feedloom.plans.ingest.envelopes import (
    is_article,
    is_item,
    is_user,
    payload_rejection_reason,
    parse_object_payloads,
)

# Placeholder key used in stored tables for rows whose payload has no id.
MISSING_ID = "None"


@cache
def _build_cached_expr(
    context: SparkContext, function: Callable[[Column], Column], name: str
) -> Column:
    return function(F.col(name))


def _get_column_expr(function: Callable[[Column], Column], name: str) -> Column:
    # Building all expressions takes about a second, so cache them to avoid rebuilding on every micro-batch.
    return _build_cached_expr(SparkContext.getOrCreate(), function, name)


@cache
def _reading(
    context: SparkContext, **fields: tuple[str, FieldReader]
) -> tuple[Column, Column]:
    payload = F.col("payload")
    return json_members.scan(payload, fields), json_members.read(
        payload, F.col("body"), fields
    )


def _extract_columns(
    envelopes: DataFrame, keep_unfit: bool, **fields: tuple[str, FieldReader]
) -> DataFrame:
    """Extract one column per field from the payload, given its JSON path and reader.

    Scanning for the fields is the expensive part. Like each later transformation, it has its own projection so
    that it is evaluated once no matter how often the result is referenced.
    """
    scan_expr, read_expr = _reading(SparkContext.getOrCreate(), **fields)

    def parse_fields(df: DataFrame) -> DataFrame:
        return df.withColumn("body", scan_expr).withColumn("body", read_expr)

    parsed_df = (
        parse_fields(envelopes)
        if keep_unfit
        else parse_object_payloads(envelopes, parse_fields)
    )
    columns = [F.col("body")[name].alias(name) for name in fields]
    if keep_unfit:
        columns.append(payload_rejection_reason().alias("unfit"))
    return parsed_df.select(
        "batch_id", F.col("ingested_at").alias("processed_at"), "payload_key", *columns
    )


def _get_column_exprs(
    function: Callable[[Column], Column], *names: str
) -> dict[str, Column]:
    return {name: _get_column_expr(function, name) for name in names}


def _validate(df: DataFrame, error_conditions: Mapping[str, str]) -> DataFrame:
    """Add `is_valid` and `validation_errors`, an ordered list of the errors whose SQL condition is true."""
    errors_sql = ", ".join(
        f"IF({condition}, '{error}', '')"
        for error, condition in error_conditions.items()
    )
    # Using explode blocks predicate pushdown, so a later filter on `is_valid` doesn't re-evaluate all the cleaning.
    validated_df = df.selectExpr(
        "*",
        f"explode(array(array_remove(array({errors_sql}), ''))) AS validation_errors",
    )
    return validated_df.selectExpr(
        *df.columns, "size(validation_errors) = 0 AS is_valid", "validation_errors"
    )


def story_items(envelopes: DataFrame, keep_unfit: bool = False) -> DataFrame:
    """Normalize stories, comments and jobs. Text is trimmed, and a story's missing URL defaults to its item page."""
    items_df = _extract_columns(
        envelopes.filter(is_item()),
        keep_unfit,
        source_item_id=("id", TEXT),
        content_type=("type", STRING),
        parent_item_id=("parent", TEXT),
        author_username=("by", STRING),
        title=("title", STRING),
        text=("text", STRING),
        url=("url", STRING),
        posted_at=("time", INTEGER),
        has_time=("time", IS_PRESENT),
        score=("score", INTEGER),
        comments_count=("descendants", INTEGER),
    ).withColumns(
        {
            "content_type": F.coalesce(
                clean_text(F.col("content_type")), F.lit("story")
            ),
            **_get_column_exprs(clean_text, "author_username", "title", "text", "url"),
            **_get_column_exprs(from_epoch_seconds, "posted_at"),
            **_get_column_exprs(int_or_zero, "score", "comments_count"),
        }
    )
    error_conditions = {
        "time:invalid": "has_time AND posted_at IS NULL",
        "id:missing": "source_item_id IS NULL",
        "title:missing": "content_type = 'story' AND title IS NULL",
    }
    defaults = {
        "url": F.coalesce(
            "url",
            F.when(
                F.col("content_type") == "story",
                build_item_url(F.col("source_item_id")),
            ),
        ),
        "source_item_id": F.coalesce("source_item_id", F.lit(MISSING_ID)),
    }
    return _validate(items_df, error_conditions).withColumns(defaults).drop("has_time")


def user_profiles(envelopes: DataFrame, keep_unfit: bool = False) -> DataFrame:
    """Normalize user profiles from the story source."""
    profiles_df = _extract_columns(
        envelopes.filter(is_user()),
        keep_unfit,
        username=("id", STRING),
        about=("about", STRING),
        karma=("karma", INTEGER),
        account_created_at=("created", INTEGER),
        has_time=("created", IS_PRESENT),
    ).withColumns(
        {
            **_get_column_exprs(clean_text, "username", "about"),
            **_get_column_exprs(int_or_zero, "karma"),
            **_get_column_exprs(from_epoch_seconds, "account_created_at"),
        }
    )
    error_conditions = {
        "id:missing": "username IS NULL",
        "created:invalid": "has_time AND account_created_at IS NULL",
    }
    return _validate(profiles_df, error_conditions).drop("has_time")


def articles(envelopes: DataFrame, keep_unfit: bool = False) -> DataFrame:
    """Normalize article details. Text is not trimmed, counts are non-negative, and input tags may be a list or a string."""
    extracted_df = _extract_columns(
        envelopes.filter(is_article()),
        keep_unfit,
        source_item_id=("id", TEXT),
        author_username=("user.username", STRING),
        title=("title", STRING),
        description=("description", TEXT),
        url=("url", STRING),
        published_timestamp=("published_timestamp", NON_EMPTY_TEXT),
        published_at=("published_at", TEXT),
        comments_count=("comments_count", INTEGER),
        reactions_count=("public_reactions_count", INTEGER),
        reading_time=("reading_time_minutes", INTEGER),
        tag_list=("tag_list", LIST),
        tags=("tags", LIST),
    ).withColumns(
        {
            "given_time": F.coalesce("published_timestamp", "published_at"),
            "given_tags": F.coalesce("tag_list", "tags"),
        }
    )
    cleaned_df = extracted_df.withColumns(
        {
            **_get_column_exprs(non_blank, "author_username", "title", "url"),
            **_get_column_exprs(
                count_or_zero, "comments_count", "reactions_count", "reading_time"
            ),
            "published_at": _get_column_expr(from_iso_text, "given_time"),
            "tags": F.col("given_tags.items"),
        }
    )
    error_conditions = {
        "id:null": "source_item_id IS NULL",
        "title:null_or_invalid": "title IS NULL",
        "url:null_or_invalid": "url IS NULL",
        "user.username:null_or_invalid": "author_username IS NULL",
        "published_at:invalid_type": "given_time IS NOT NULL AND published_at IS NULL",
        "published_at:null": "published_at IS NULL",
        "tags:invalid_type": "given_tags IS NOT NULL AND tags IS NULL",
    }
    defaults = {
        "source_item_id": F.coalesce("source_item_id", F.lit(MISSING_ID)),
        "tags": F.coalesce("tags", F.array()),
    }
    temp_columns = ["published_timestamp", "tag_list", "given_time", "given_tags"]
    return (
        _validate(cleaned_df, error_conditions)
        .withColumns(defaults)
        .drop(*temp_columns)
    )
