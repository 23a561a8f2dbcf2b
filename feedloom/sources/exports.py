"""Human-readable exports: spreadsheet-compatible CSV that round-trips losslessly, and plain text."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.sources.files import Folder

# Escape quotes by doubling them (RFC 4180), and preserve surrounding whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _validate_output_path(
    spark: SparkSession, folder: str, name: str, extension: str
) -> str:
    """Return the output path, or raise `FileExistsError` if it contains anything but a previous export's files."""
    export_pattern = re.compile(rf"part-\d+-.*\.{extension}|_SUCCESS|_temporary")
    unexpected_entries = [
        entry
        for entry in Folder(spark, folder).names(name)
        if not export_pattern.fullmatch(entry)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{folder}/{name} holds {unexpected_entries[0]}, which no export wrote, so it won't be replaced."
        )
    return f"{folder}/{name}"


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write the rows as CSV to `<folder>/<name>`, overwriting any previous export.

    Every part file has a header, even if it has no rows. Sort order is preserved across part files
    read in file name order, so a large output doesn't have to be coalesced into a single task.
    """
    rows.write.options(**_CSV_OPTIONS).csv(
        _validate_output_path(rows.sparkSession, folder, name, "csv"), mode="overwrite"
    )


def write_lines(lines: DataFrame, folder: str, name: str) -> None:
    """Write a single string column as text to `<folder>/<name>`, overwriting any previous export."""
    lines.write.mode("overwrite").text(
        _validate_output_path(lines.sparkSession, folder, name, "txt")
    )


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a `write_csv` export. Without a schema, column names come from the header and all columns are strings."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        f"{folder}/{name}", schema=schema, multiLine=True
    )
