"""Builders for small synthetic test inputs and helpers for comparing results."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.settings import DEFAULT_AS_OF
from feedloom.sources.dataset import SCHEMAS

AS_OF = DEFAULT_AS_OF
_payload_key_counter = itertools.count(1)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def before_as_of(**offset):
    return AS_OF - timedelta(**offset)


def after_as_of(**offset):
    return AS_OF + timedelta(**offset)


_LOAD_METADATA_DEFAULTS = {
    "is_valid": True,
    "validation_errors": [],
    "batch_id": "earlier",
    "processed_at": AS_OF,
}


def story(item_id, **columns):
    defaults = {
        "content_type": "story",
        "author_username": "ada",
        "title": "A title",
        "url": "https://a.example/x",
    }
    activity_defaults = {
        "posted_at": before_as_of(hours=1),
        "score": 1,
        "comments_count": 0,
    }
    return {
        "source_item_id": str(item_id),
        **defaults,
        **activity_defaults,
        **_LOAD_METADATA_DEFAULTS,
        **columns,
    }


def comment(item_id, parent_id, **columns):
    defaults = {
        "content_type": "comment",
        "parent_item_id": parent_id and str(parent_id),
        "title": None,
        "url": None,
    }
    return story(item_id, **{**defaults, **columns})


def article(item_id, **columns):
    defaults = {
        "author_username": "bo",
        "title": "A title",
        "url": "https://articles.example/x",
        "tags": [],
    }
    activity_defaults = {
        "published_at": before_as_of(hours=1),
        "reactions_count": 1,
        "comments_count": 0,
    }
    return {
        "source_item_id": str(item_id),
        **defaults,
        **activity_defaults,
        **_LOAD_METADATA_DEFAULTS,
        **columns,
    }


def make_profile(username, **columns):
    return {"username": username, "karma": 1, **_LOAD_METADATA_DEFAULTS, **columns}


def reading(item_id, observed_at, score, **columns):
    defaults = {
        "reading_key": next(_payload_key_counter),
        "source_name": "stories",
        "comments_count": 0,
    }
    return {
        "source_item_id": str(item_id),
        "observed_at": observed_at,
        "score": score,
        **defaults,
        **columns,
    }


def run(dag_id, state, run_after=AS_OF, logical_date=None):
    timestamps = {"run_after": run_after, "logical_date": logical_date}
    return {
        "run_key": next(_payload_key_counter),
        "dag_id": dag_id,
        "state": state,
        **timestamps,
    }


def envelope(endpoint, body, batch_id="b1", **columns):
    defaults = {
        "payload_key": next(_payload_key_counter),
        "payload": json.dumps(body),
        "ingested_at": after_as_of(hours=1),
    }
    return {"batch_id": batch_id, "endpoint": endpoint, **defaults, **columns}


def item_envelope(item_id, fields=None, **columns):
    body = {
        "id": item_id,
        "type": "story",
        "by": "ada",
        "title": "A title",
        "time": int(AS_OF.timestamp()),
    }
    return envelope(
        f"item/{item_id}.json",
        {**body, **(fields or {})},
        source_item_id=str(item_id),
        **columns,
    )


def make_user_envelope(username, fields=None, **columns):
    return envelope(
        f"user/{username}.json",
        {"id": username, "karma": 1, **(fields or {})},
        source_item_id=username,
        **columns,
    )


def article_envelope(item_id, fields=None, **columns):
    body = {
        "id": item_id,
        "title": "A title",
        "url": "https://articles.example/x",
        "user": {"username": "bo"},
    }
    body = {**body, "published_at": "2026-01-15T10:00:00Z", **(fields or {})}
    return envelope(f"articles/{item_id}", body, source_item_id=str(item_id), **columns)


def story_batch(batch_id, envelopes, **columns):
    """Build a story batch from the envelopes, adding the feeds required for a complete batch."""
    feeds = [envelope("topstories.json", []), envelope("beststories.json", [])]
    return [{**row, "batch_id": batch_id, **columns} for row in feeds + envelopes]


def article_batch(batch_id, envelopes, **columns):
    """Build an article batch from the envelopes, adding list pages and enough empty details for a complete batch."""
    pages = ["articles?per_page=50&top=7", *(f"articles?tag=t{n}" for n in range(8))]
    pages += [f"articles/latest?page={n}" for n in range(5)]
    padding = [
        envelope(f"articles/{n}", None, source_item_id=str(n))
        for n in range(9000, 9500)
    ]
    all_envelopes = [*(envelope(page, []) for page in pages), *padding, *envelopes]
    return [{**row, "batch_id": batch_id, **columns} for row in all_envelopes]


def _to_arrow_table(schema, records):
    schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    record_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(record_dicts, to_arrow_schema(schema))


def make_df(schema, records):
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, records))


def write_parquet_file(path, schema, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)


def write_dataset(folder, **tables):
    """Write the given rows to a dataset folder and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_ordered_rows(df, *columns):
    """Collect rows as tuples in DataFrame order, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples(df.selectExpr(*columns or "*").toArrow())


def _sort_key(row):
    return [
        (value is not None, value if isinstance(value, int) else str(value))
        for value in row
    ]


def rows(df, *columns):
    return sorted(collect_ordered_rows(df, *columns), key=_sort_key)


def values(expression, data_type, inputs):
    """Evaluate `expression(column)` for each input and return the results in input order."""
    input_df = make_df(f"position int, value {data_type}", list(enumerate(inputs)))
    return [
        value
        for _, value in rows(
            input_df.select("position", expression(input_df.value).alias("value"))
        )
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Run the query and return the number of rows its file scan outputs. The query must not contain a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the Parquet files in `folders` so that any job that opens one fails."""
    original_contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder.removeprefix("file:")).glob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement against a dataset folder and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual_df, expected):
    """Assert that a DataFrame matches an Arrow table, ignoring row order.

    Doubles are compared with a tolerance; column names and all other values must match exactly.
    """
    assert actual_df.columns == expected.column_names
    non_double_indices = [
        index
        for index, (_, data_type) in enumerate(actual_df.dtypes)
        if data_type != "double"
    ]
    actual_rows, expected_rows = (
        sorted(
            _to_tuples(table),
            key=lambda row: _sort_key(row[index] for index in non_double_indices),
        )
        for table in (actual_df.toArrow(), expected)
    )
    for actual_row, expected_row in itertools.zip_longest(
        actual_rows, expected_rows, fillvalue=()
    ):
        normalized_row = [
            (
                b
                if isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                else a
            )
            for a, b in itertools.zip_longest(actual_row, expected_row)
        ]
        assert tuple(normalized_row) == expected_row
