"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from idweave import model
from idweave.specs import render_spec_sql

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Force small inputs through cluster-scale code paths: no broadcast joins, hot keys split into slices.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.idweave.rowsPerSlice": "10",
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow input table from mappings or tuples in column order; omitted columns are null."""
    fields = [field.split() for field in model.SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name: str, rows: Iterable[Mapping | tuple] = ()):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_rows(folder: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Atomically append a Parquet file to a table by writing a hidden file and renaming it."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_writing")
    (table_dir / "_writing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to a folder; unspecified tables are empty."""
    for table_name in model.SCHEMAS:
        append_rows(folder, table_name, rows_by_table.get(table_name, ()))
    return str(folder)


def make_merge_chain(*ids: str) -> list[tuple]:
    """Build registry rows that merge each ID into the next."""
    return [(ipp, "DEPRECIE", principal) for ipp, principal in zip(ids, ids[1:])]


def make_delivered_file(
    file_id: int, name: str, content: str | bytes, day: int = 1, **overrides
) -> dict:
    """Build a file record extracted on the given day of January 2025 and received ten minutes later."""
    extracted_at = datetime.datetime(2025, 1, day, 8)
    return {
        "file_id": file_id,
        "batch_id": day,
        "site": "north",
        "extract_name": name,
        "extracted_at": extracted_at,
        "received_at": extracted_at + datetime.timedelta(minutes=10),
        "content": content.encode() if isinstance(content, str) else content,
    } | overrides


def run_duckdb_query(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input folder."""
    # A runaway query should fail rather than spill into the working directory.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "6GB"}
    ) as connection:
        for table_name in model.SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            file_glob = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(file_glob).create(table_name)
        return connection.sql(sql).to_arrow_table()


def run_spec_sql(folder: Path | str, spec_name: str) -> pa.Table:
    """Run the named SQL spec in DuckDB against an input folder."""
    return run_duckdb_query(folder, render_spec_sql(spec_name))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 12) if isinstance(value, float) else value


def to_multiset(table) -> Counter:
    """Convert an Arrow table or DataFrame to a multiset of rows for order-independent comparison."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_rows(actual, *expected: tuple) -> None:
    """Assert that a table contains exactly the expected rows, ignoring order."""
    assert to_multiset(actual) == Counter(expected)


def assert_same_table(actual, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()

    def get_column_types(table: pa.Table) -> list:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = list((actual_rows - expected_rows).items())[:5]
    missing = list((expected_rows - actual_rows).items())[:5]
    assert not surplus and not missing, f"\nsurplus: {surplus}\nmissing: {missing}"


def evaluate_rule(
    spark, rule, values: Iterable, data_type: pa.DataType = pa.string()
) -> list:
    """Apply a column rule to each value."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return df.select(rule(df.value)).toArrow().column(0).to_pylist()


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = to_multiset(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def shuffled_scans(spark):
    """Capture every file scan that feeds a shuffle in any Parquet write within the block."""
    scans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        shuffle_depths = []
        for line in get_executed_plan(writer._df).splitlines():
            node = line.lstrip(" :+-")
            depth = len(line) - len(node)
            shuffle_depths = [d for d in shuffle_depths if d < depth]
            if node.startswith("Exchange"):
                shuffle_depths.append(depth)
            elif "FileScan" in node and shuffle_depths:
                scans.append(node)
        return original_write(writer, *args, **kwargs)

    truncation_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    full_plan_conf = dict.fromkeys(truncation_keys, "9999")
    with settings(spark, full_plan_conf), mock.patch.object(
        DataFrameWriter, "parquet", write_spy
    ):
        yield scans


def measure_shuffle_sizes(spark, build_fn, column: str = "") -> list[int]:
    """Return the row count of each shuffle needed to build and execute a DataFrame.

    If ``column`` is given, only count shuffles whose schema contains it.
    """
    shuffle_sizes = [0]
    original_write = DataFrameWriter.parquet

    def record_shuffle_sizes(df) -> None:
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if (
                node.nodeName() == "Exchange"
                and column in node.schema().catalogString()
            ):
                shuffle_sizes.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )

    def write_spy(writer, *args, **kwargs):
        record_shuffle_sizes(writer._df)
        return original_write(writer, *args, **kwargs)

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, static_plan_conf), mock.patch.object(
        DataFrameWriter, "parquet", write_spy
    ):
        record_shuffle_sizes(build_fn())
    return shuffle_sizes


@contextmanager
def stopping_before_publication():
    """Inject and expect a failure after a run writes all its tables but before it is published."""
    marker_patch = mock.patch(
        "idweave.sources.filesystem.create_marker", side_effect=OSError("stopped")
    )
    with marker_patch, pytest.raises(Exception, match="stopped"):
        yield
