"""Read raw CSV files from a landing folder into the delivered files table.

The layout is ``<site>/<extraction timestamp as yyyyMMddHHmmss>/<extract>.csv``. A redelivered file
gets a suffix, as in ``patients.2.csv``. A file's modification time is used as its arrival time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from idweave.sources import filesystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_PATH_PATTERN = r"([^/]+)/([0-9]{14})/([^/.]+)[^/]*\.csv\z"


def read_non_empty_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Return one row per non-empty file, with stable ids hashed from its relative path.

    A CSV file that does not follow the expected layout fails the job instead of being skipped.
    """
    return _parse_delivery_metadata(_read_binary_files(reader, folder))


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zero-byte file. Spark lists these files but emits no rows for them."""
    files = _read_binary_files(spark.read, folder)
    # Reuse Spark's file listing. Fetching it as one string avoids a Py4J call per file.
    uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", files._jdf.inputFiles()
    )
    listed = spark.createDataFrame(pa.table({"uri": uris.split(" ")})).filter(
        "uri != ''"
    )
    scanned = files.select(F.col("_metadata.file_path").alias("uri"))
    # Strip the URI scheme, which the two sides format with a different number of slashes.
    join_key = F.regexp_replace("uri", r"\A[^/]*/+", "").alias("place")
    skipped = listed.select("uri", join_key).join(
        scanned.select(join_key), "place", "anti"
    )
    statuses = [filesystem.get_file_status(spark, row.uri) for row in skipped.collect()]
    status_df = spark.createDataFrame(
        statuses, "path string, length bigint, written bigint"
    )
    file_columns = {
        "modificationTime": F.timestamp_millis("written"),
        "content": F.lit(b""),
    }
    return _parse_delivery_metadata(
        status_df.filter("length = 0").withColumns(file_columns)
    )


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(folder)
    )


def _parse_delivery_metadata(files: DataFrame) -> DataFrame:
    layout_error = F.raise_error(
        F.concat(F.lit("Not <site>/<moment>/<extract>.csv: "), "path")
    )
    path = F.when(F.col("path").rlike(_PATH_PATTERN), F.col("path")).otherwise(
        layout_error
    )
    relative_path, site, timestamp, extract = (
        F.regexp_extract(path, _PATH_PATTERN, group) for group in range(4)
    )
    return files.select(
        F.xxhash64(relative_path).alias("file_id"),
        F.xxhash64(site, timestamp).alias("batch_id"),
        site.alias("site"),
        extract.alias("extract_name"),
        F.to_timestamp_ntz(timestamp, F.lit("yyyyMMddHHmmss")).alias("extracted_at"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )
