"""Dimension loads with stable, unique surrogate keys.

A member's surrogate key is a 64-bit hash of its natural key (`name_columns`). This needs no central
sequence, and fact loads can compute the key without a join on heavily skewed natural keys. Hash
collisions are expected among billions of members, so every load detects them and rehashes the rejected
members. A load looks up only its own keys, so the Bloom filters in the dimension's files skip most reads.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.frames import materialize, materialize_and_measure
from feedloom.operators.lookups import stored_rows
from feedloom.operators.merge import redone_on_conflict
from feedloom.sources.table import Table


def _hashed_key(name_columns: Sequence[str], attempt: int) -> Column:
    return F.xxhash64(F.lit(attempt), *name_columns)


@redone_on_conflict
def _try_reserve_keys(
    table: Table, claims: DataFrame, name_columns: Sequence[str]
) -> bool:
    """Insert the row with the smallest natural key for each unused surrogate key; return True if none collided."""
    (surrogate_key,) = table.spec.key
    natural_key = F.struct(*name_columns)
    if table.partitions:
        claims = materialize(claims)
    existing = stored_rows(table, claims).select(
        surrogate_key, natural_key.alias("stored_owner")
    )
    owner = F.coalesce(
        "stored_owner", F.min(natural_key).over(Window.partitionBy(surrogate_key))
    )
    resolved, counts = materialize_and_measure(
        claims.join(existing, surrogate_key, "left").withColumn(
            "granted", owner == natural_key
        ),
        denied=F.count_if(~F.col("granted")),
        free=F.count_if(F.col("stored_owner").isNull()),
    )
    if counts["free"]:
        table.append(resolved.filter("granted AND stored_owner IS NULL"))
    return counts["denied"] == 0


def load_dimension(
    table: Table, members: DataFrame, name_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Insert the members whose natural key is not yet in the dimension. Existing rows are never updated.

    `members` must have one row per non-null natural key and every table column except the surrogate key.
    Returns a function that adds the surrogate key column to rows that reference these members.
    """
    (surrogate_key,) = table.spec.key
    natural_key_columns = list(name_columns)
    for attempt in itertools.count():
        if _try_reserve_keys(
            table,
            members.withColumn(
                surrogate_key, _hashed_key(natural_key_columns, attempt)
            ),
            natural_key_columns,
        ):
            break
        members = members.join(table.read(), natural_key_columns, "left_anti")
    if attempt == 0:
        return lambda df: df.withColumn(
            surrogate_key, _hashed_key(natural_key_columns, 0)
        )
    return lambda df: df.join(
        table.read().select(*natural_key_columns, surrogate_key), natural_key_columns
    )
