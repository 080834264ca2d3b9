"""Read and write the hospital CSV dialect: UTF-8, header row, commas, inner quotes doubled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from idweave.functions.dates import ISO_FORMAT

# Spark escapes with a backslash by default, which would split a quoted JSON array at its commas.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": ISO_FORMAT,
}


def add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing ``columns`` as null strings, so cleaning steps can assume they exist."""
    missing_columns = [column for column in columns if column not in df.columns]
    return df.select(
        "*", *[F.lit(None).cast("string").alias(column) for column in missing_columns]
    )


def read_extract(
    spark: SparkSession, location: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, or a folder of files whose headers must match, with all columns as strings.

    A line break always ends a record, which lets large files be split across tasks. Named columns
    not in ``columns`` are kept; the unnamed column created by a trailing comma is dropped.
    """
    return _conform_columns(
        spark.read.csv(location, enforceSchema=False, **_CSV_OPTIONS), columns
    )


def stream_extract(
    spark: SparkSession, reader: DataStreamReader, location: str, columns: Sequence[str]
) -> DataFrame:
    """Stream ``columns`` from CSV files, using the same parsing rules as :func:`read_extract`.

    Every header must match that of the existing files, or ``columns`` if there are none yet.
    """
    has_files = spark.read.text(location).take(1)
    header = spark.read.csv(location, **_CSV_OPTIONS).columns if has_files else columns
    schema = StructType([StructField(name, StringType()) for name in header])
    df = reader.csv(location, schema, enforceSchema=False, **_CSV_OPTIONS)
    return _conform_columns(df, columns).select(*columns)


def _conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unnamed_columns = [
        name for position, name in enumerate(df.columns) if name == f"_c{position}"
    ]
    return add_missing_columns(df.drop(*unnamed_columns), columns)


def write_export(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, one file with a header per task, preserving whitespace."""
    df.write.csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        lineSep="\n",
        **_CSV_OPTIONS,
    )


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_export`. CSV cannot distinguish empty strings from nulls."""
    return spark.read.csv(
        folder,
        schema=schema,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
