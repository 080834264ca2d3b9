"""Publish job output atomically, so that readers never see a partial run.

Each run writes to its own folder and then commits by creating an empty marker file::

    output/run-000001-5f0c2a1e/patient_master.parquet
    output/run-000002-91b7d3c4/patient_master.parquet
    output/_published/000001/run-000001-5f0c2a1e
    output/_published/000002/run-000002-91b7d3c4

The latest marker identifies the current run. Nothing is overwritten, renamed or deleted: a failed
run leaves the previous one current, and readers of the previous run are never affected.

Exports are for consumers that do not read markers, so they are published to a fixed path::

    output/current/Patient.ndjson
    output/_superseded/91b7d3c4/Patient.ndjson

Spark, Hadoop and Arrow ignore folders whose names begin with an underscore.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idweave.sources import filesystem
from idweave.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


class PublicationError(RuntimeError):
    """Raised when a run must not be published. The previous run stays current."""


@dataclass(frozen=True)
class Run:
    """The output tables of a single run. Its folder can be the input folder of another job."""

    spark: SparkSession
    folder: str
    number: int = 0

    def location(self, table: str, extension: str = "parquet") -> str:
        """Return the path of the folder that holds a table's files."""
        return filesystem.join_path(self.folder, f"{table}.{extension}")

    def has(self, table: str) -> bool:
        """Check whether this run wrote the table."""
        return filesystem.exists(self.spark, self.location(table))

    def read(self, table: str) -> DataFrame:
        """Read a table that this run wrote."""
        return self.spark.read.parquet(self.location(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.location(table))
        return self.spark.read.schema(df.schema).parquet(self.location(table))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently, so that small tables do not leave executors idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self.write), table, df
                )
                for table, df in tables.items()
            }
        return {table: future.result() for table, future in futures.items()}


class OutputFolder:
    """The published runs of one job. Supports one writer at a time and any number of readers.

    If no folder is given, runs are written to scratch space and last until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)
        self._export = filesystem.join_path(self.folder, "current")

    def run(self, number: int) -> Run | None:
        """Return the published run with the given 1-based number, or None if there is none."""
        markers = filesystem.list_names(self.spark, self._marker_folder(number))
        return (
            Run(self.spark, filesystem.join_path(self.folder, markers[0]), number)
            if markers
            else None
        )

    def last_run_number(self) -> int:
        """Return the latest published run number, or 0. Exponential search avoids a full listing."""
        low, high = 0, 1
        while self.run(high):
            low, high = high, 2 * high
        candidates = range(low + 1, high)
        return low + bisect_left(
            candidates, True, key=lambda number: not self.run(number)
        )

    def newest_first(self) -> Iterator[Run]:
        """Iterate lazily over the published runs, newest first."""
        return map(self.run, range(self.last_run_number(), 0, -1))

    def runs(self) -> list[Run]:
        """Return all published runs, oldest first."""
        return list(self.newest_first())[::-1]

    def current(self) -> Run:
        """Return the current export if there is one, otherwise the latest published run."""
        if filesystem.exists(self.spark, self._export):
            return Run(self.spark, self._export)
        for run in self.newest_first():
            return run
        raise FileNotFoundError(f"Nothing has been published in {self.folder}.")

    @contextmanager
    def new_run(self) -> Iterator[Run]:
        """Start a run, and publish it if the block exits without an exception."""
        number = self.last_run_number() + 1
        name = f"run-{number:06d}-{uuid.uuid4().hex[:8]}"
        run = Run(self.spark, filesystem.join_path(self.folder, name), number)
        yield run
        if self.run(number):
            raise PublicationError(
                f"Another run was published in {self.folder} meanwhile."
            )
        filesystem.create_marker(
            self.spark, filesystem.join_path(self._marker_folder(number), name)
        )
        log.info("Published %s", run.folder)

    @contextmanager
    def new_export(self) -> Iterator[Run]:
        """Start an export, and promote it to ``current`` if the block exits without an exception.

        Promotion moves the folder, so read it through :meth:`current` afterwards. The previous
        export is archived under ``_superseded`` with owner-only permissions, because an old cohort
        may include patients who have since opted out.
        """
        export_id = uuid.uuid4().hex[:8]
        run = Run(
            self.spark, filesystem.join_path(self.folder, f"_unfinished/{export_id}")
        )
        yield run
        filesystem.create_marker(
            self.spark, filesystem.join_path(run.folder, "_SUCCESS")
        )
        archive_folder = filesystem.join_path(self.folder, "_superseded")
        archived_export = filesystem.join_path(archive_folder, export_id)
        if has_previous_export := filesystem.exists(self.spark, self._export):
            if not filesystem.exists(
                self.spark, filesystem.join_path(self._export, "_SUCCESS")
            ):
                raise PublicationError(
                    f"{self._export} is not an export, so it is left alone."
                )
            filesystem.make_private_folder(self.spark, archive_folder)
            filesystem.move(self.spark, self._export, archived_export)
        try:
            filesystem.move(self.spark, run.folder, self._export)
        except Exception:
            if has_previous_export:
                filesystem.move(self.spark, archived_export, self._export)
            raise
        log.info("Exported to %s", self._export)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Publish a single-table run that supersedes the previous run, and read the table back."""
        with self.new_run() as run:
            return run.write(table, df)

    def read_across(
        self, runs: Sequence[Run], table: str, schema: StructType | str
    ) -> DataFrame:
        """Read the union of a table across the given runs. The result is empty if there are none."""
        if not runs:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[run.location(table) for run in runs]
        )

    def _marker_folder(self, number: int) -> str:
        return filesystem.join_path(self.folder, f"_published/{number:06d}")
