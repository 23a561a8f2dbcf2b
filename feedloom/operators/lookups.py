"""Point lookups in large tables without a full table scan."""

from pyspark.sql import DataFrame

from feedloom.functions.text import sql_literal
from feedloom.sources.table import Table

# Above this limit, fall back to a semi join, since that many keys would match most row groups anyway.
MAX_PROBED_KEYS = 4096


def stored_rows(table: Table, keys: DataFrame) -> DataFrame:
    """Return the table rows whose first key column matches a value of that column in `keys`.

    Small key sets are used for partition pruning and predicate pushdown. Parquet then skips every row group
    excluded by its min/max statistics or Bloom filter, so missing keys read no rows, regardless of table size.
    """
    key_column = table.spec.key[0]
    partitioning = table.spec.partitioning
    if not table.partitions:
        return table.read()
    lookup_keys = (
        keys.select(key_column, partitioning.unit())
        .dropna()
        .distinct()
        .take(MAX_PROBED_KEYS + 1)
    )
    if len(lookup_keys) > MAX_PROBED_KEYS:
        return table.read().join(keys, key_column, "left_semi")
    pruned_df = table.read(
        partitioning.place({unit for _, unit in lookup_keys}, table.partitions).stored
    )
    return pruned_df.filter(
        f"{key_column} IN ({', '.join(sql_literal(value) for value, _ in lookup_keys) or 'NULL'})"
    )
