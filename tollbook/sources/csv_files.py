"""Read and write user-facing CSV files: contract lists, names, rankings and allocations.

The files have an upper-case header, and their first column is an unnamed 0-based index, exposed
as ``row_id``. Strings round-trip unchanged; empty fields are read as null.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif
from pyspark.sql.types import StructType

from tollbook.functions.amounts import fixed_point
from tollbook.sources.files import FileSystemClient

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnError(ValueError):
    """Raised when a required ``column`` is missing from a CSV header."""

    def __init__(self, path: str, column: str) -> None:
        super().__init__(f"{path} has no column {column}")
        self.column = column


def versioned_name(stem: str, version: str | None) -> str:
    """Return ``<stem>_v<version>.csv``, or ``<stem>.csv`` if ``version`` is None."""
    if version is not None and not re.fullmatch(r"[\w.+-]+", version):
        raise ValueError(f"{version!r} cannot be part of a file name")
    return f"{stem}.csv" if version is None else f"{stem}_v{version}.csv"


def read_csv(
    spark: SparkSession, path: str, schema: str, renumber: bool = False
) -> DataFrame:
    """Read the columns of ``schema`` from a CSV file or folder, matched by upper-case header.

    Column order does not matter and extra columns are ignored. ``row_id`` is the unnamed first
    column, or the record's 0-based position if that column is absent or ``renumber`` is set.
    A missing column raises ``MissingColumnError``, and a value that cannot be cast is an error.
    """
    options = CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST"}
    first_record = spark.read.options(**options | {"header": False}).csv(path).first()
    header = [header_name or "" for header_name in first_record or ()]
    raw_schema = ", ".join(f"field_{index} string" for index in range(len(header)))

    def resolve_column(name: str) -> Column:
        header_name = "" if name == "row_id" else name.upper()
        if name == "row_id" and (renumber or header[:1] != [header_name]):
            # In multiLine mode one task reads the whole file in order, so the IDs are consecutive.
            return monotonically_increasing_id()
        if header_name not in header:
            raise MissingColumnError(path, header_name)
        return nullif(col(f"field_{header.index(header_name)}"), lit(""))

    columns = [
        resolve_column(f.name).cast(f.dataType).alias(f.name)
        for f in StructType.fromDDL(schema)
    ]
    return spark.read.options(**options).csv(path, raw_schema).select(*columns)


def write_csv_file(df: DataFrame, folder: str, name: str) -> str:
    """Create or overwrite a single CSV file sorted by ``row_id`` and return its path.

    A single task writes the file, so use this for small outputs such as top-N rankings. The file
    becomes visible only once it is fully written.
    """
    fs = FileSystemClient(df.sparkSession, folder)
    target_path = f"{folder}/{name}"
    temp_path = _write_temp_csv(
        fs, df.repartition(1).sortWithinPartitions("row_id"), folder
    )
    [part_file] = fs.names(temp_path, "part-")
    fs.publish_over(f"{temp_path}/{part_file}", target_path)
    return target_path


def write_csv_folder(df: DataFrame, folder: str, name: str) -> str:
    """Write a folder of CSV part files globally sorted by ``row_id`` and return its path.

    Suitable for outputs of any size. The folder becomes visible only once it is fully written,
    and an existing folder is never overwritten.
    """
    fs = FileSystemClient(df.sparkSession, folder)
    target_path = f"{folder}/{name}"
    fs.publish(_write_temp_csv(fs, df.orderBy("row_id"), folder), target_path)
    return target_path


def _write_temp_csv(fs: FileSystemClient, df: DataFrame, folder: str) -> str:
    columns = [
        (fixed_point(name) if dtype == "double" else col(name)).alias(name.upper())
        for name, dtype in df.dtypes
        if name != "row_id"
    ]
    temp_path = f"{fs.temporary_folder(folder)}/draft"
    df.select(col("row_id").alias(""), *columns).write.csv(
        temp_path, emptyValue="", **CSV_OPTIONS
    )
    return temp_path
