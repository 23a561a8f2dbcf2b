"""Register stored tables in the Spark catalog for SQL-only consumers.

Each entry is an external, partitioned Parquet table whose partition locations point to the active directories. After
a write, only the changed partitions are updated, each atomically, so a replaced row never appears alongside its
replacement. No data is copied, and dropping a catalog table or partition does not delete the files.
"""

import threading
from dataclasses import dataclass

from feedloom.functions.text import sql_literal
from feedloom.sources.table import Table

# Table properties: the source table's data path, and the version that the catalog entry is synced to.
_SOURCE = "feedloom.source"
_VERSION = "feedloom.version"
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class CatalogEntry:
    """A table's `name` within a catalog schema, and its partition column.

    The partition column can be one of the table's own columns if all rows for each value are always written together;
    filters on it then benefit from partition pruning. Otherwise it is an extra column that readers can ignore.
    """

    name: str
    partition_column: str = "segment"

    def publish(self, table: Table, schema: str) -> None:
        """Register the table, replacing any entry from another warehouse. Unrelated tables are never replaced."""
        qualified_name = f"{schema}.{self.name}"
        with _catalog_lock:
            properties = _get_table_properties(table, qualified_name)
            if properties is not None and _SOURCE not in properties:
                raise ValueError(
                    f"The catalog has another table named {qualified_name}; choose another schema."
                )
            if properties is None or properties[_SOURCE] != table.data_path:
                self._create(table, qualified_name)
                properties = {}
            self._point(table, qualified_name, int(properties.get(_VERSION, 0)))

    def follow(self, table: Table, schema: str) -> None:
        """Sync the catalog entry to the table's latest version, if the entry exists and points to this table."""
        qualified_name = f"{schema}.{self.name}"
        with _catalog_lock:
            properties = _get_table_properties(table, qualified_name) or {}
            if properties.get(_SOURCE) == table.data_path:
                self._point(table, qualified_name, int(properties.get(_VERSION, 0)))

    def _create(self, table: Table, qualified_name: str) -> None:
        spec = table.spec
        partition_col = self.partition_column
        location = sql_literal(table.data_path)
        ddl = (
            spec.ddl
            if partition_col in spec.schema.names
            else f"{spec.ddl}, {partition_col} string"
        )
        table.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        table.spark.sql(
            f"CREATE TABLE {qualified_name} ({ddl}) USING parquet PARTITIONED BY ({partition_col}) "
            f"LOCATION {location} TBLPROPERTIES ('{_SOURCE}' = {location})"
        )

    def _point(self, table: Table, qualified_name: str, catalog_version: int) -> None:
        """Sync the entry from `catalog_version` to the latest version, repeating if another job writes concurrently."""
        table.refresh()
        synced_version = catalog_version
        while synced_version != table.version:
            for alter_clause in self._changes(table, qualified_name, catalog_version):
                table.spark.sql(f"ALTER TABLE {qualified_name} {alter_clause}")
            table.spark.sql(
                f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ('{_VERSION}' = '{table.version}')"
            )
            synced_version = table.version
            table.refresh()

    def _changes(self, table: Table, name: str, catalog_version: int) -> list[str]:
        def partition_spec(value: str) -> str:
            return f"PARTITION ({self.partition_column} = {sql_literal(value)})"

        existing = {
            row.partition.partition("=")[2]
            for row in table.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        to_update, to_add = [], []
        for partition, commits in table.writes.items():
            for index, (commit, location) in enumerate(
                zip(commits, table.live_folders([partition]))
            ):
                value = f"{partition}.{index}" if index else partition
                if value not in existing:
                    to_add.append(
                        f"{partition_spec(value)} LOCATION {sql_literal(location)}"
                    )
                elif commit.revision > catalog_version:
                    to_update.append(
                        f"{partition_spec(value)} SET LOCATION {sql_literal(location)}"
                    )
                existing.discard(value)
        to_drop = (
            [f"DROP IF EXISTS {', '.join(map(partition_spec, existing))}"]
            if existing
            else []
        )
        return [
            *to_drop,
            *to_update,
            *([f"ADD IF NOT EXISTS {' '.join(to_add)}"] if to_add else []),
        ]


def _get_table_properties(table: Table, qualified_name: str) -> dict[str, str] | None:
    if not table.spark.catalog.tableExists(qualified_name):
        return None
    return dict(table.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
