"""Access to the bronze, silver, gold and audit tables under a warehouse root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.columns import check_identifier
from feedloom.operators.frames import union_all
from feedloom.session import configure, new_scratch_path
from feedloom.sources.files import Folder
from feedloom.sources.table import Table, TableSpec
from feedloom.tables import ALL_TABLES, SQL_NAMES


class Warehouse:
    """A collection of tables stored under `<root>/<layer>/<table>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version."""
        on_change = self._update_names if spec in SQL_NAMES else None
        return Table(
            self.spark, f"{self.root}/{spec.name.replace('.', '/')}", spec, on_change
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table; later writes do not affect the returned DataFrame."""
        return self.table(spec).read()

    def read_sources(self, specs: Mapping[str, TableSpec]) -> DataFrame:
        """Union per-source tables on their common columns, adding a `source_name` column."""
        first_columns, *other_column_lists = (
            spec.schema.names for spec in specs.values()
        )
        common_columns = [
            column
            for column in first_columns
            if all(column in columns for columns in other_column_lists)
        ]
        return union_all(
            self.read(specs[name]).select(
                F.lit(name).alias("source_name"), *common_columns
            )
            for name in specs
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept under the warehouse root so it moves with the tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def register_views(self) -> None:
        """Register every table as a temporary view named `<layer>_<table>`."""
        for spec in ALL_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name.replace(".", "_"))

    def published_schemas(self) -> list[str]:
        """List the schemas the warehouse has been published to, in this session's catalog or any other."""
        return [
            name
            for name in Folder(self.spark, self.root).names("published")
            if name.isidentifier()
        ]

    def publish(self, schema: str = "gold") -> None:
        """Register the star schema and report tables in the Spark catalog, e.g. as `gold.fact_story`.

        Afterwards, any job that shares the catalog updates the entries when it writes these tables. Republishing
        does not modify data; it syncs the catalog with any writes it has missed.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {check_identifier(schema)}")
        if schema not in self.published_schemas():
            Folder(self.spark, self.root).create_text(f"published/{schema}", "")
        for spec, catalog_entry in SQL_NAMES.items():
            catalog_entry.publish(self.table(spec), schema)

    def _update_names(self, changed_table: Table) -> None:
        for schema in self.published_schemas():
            SQL_NAMES[changed_table.spec].follow(self.table(changed_table.spec), schema)
