"""Read a job's tables from its input folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from idweave import model
from idweave.model import Sources
from idweave.sources import csv_files, filesystem, landing


@dataclass(frozen=True)
class InputFolder:
    """A folder with one ``<table>.parquet`` file or subfolder per table.

    Each of the four source extracts may be a ``<table>.csv`` instead, and delivered files may be
    stored raw in a landing folder named ``extract_files``. Tables are loaded lazily, so a job
    requires only those that it reads.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Missing columns are filled with nulls."""
        if parquet_path := self._find(f"{name}.parquet"):
            return self.spark.read.schema(model.SCHEMAS[name]).parquet(parquet_path)
        if name in model.SOURCE_COLUMNS and (csv_path := self._find(f"{name}.csv")):
            return csv_files.read_extract(
                self.spark, csv_path, model.SOURCE_COLUMNS[name]
            )
        if folder := self.landing_folder(name):
            non_empty_files = landing.read_non_empty_files(self.spark.read, folder)
            return non_empty_files.union(landing.list_empty_files(self.spark, folder))
        raise FileNotFoundError(f"There is no table {name} in {self.folder}.")

    def stream(self, name: str, files_per_batch: int = 0) -> DataFrame:
        """Read a table as a file stream. By default, each micro-batch reads all new files.

        File streams skip empty files in a landing folder; the stream runner adds them separately.
        """
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if parquet_path := self._find(f"{name}.parquet"):
            return reader.schema(model.SCHEMAS[name]).parquet(
                self._streamable(parquet_path)
            )
        if name in model.SOURCE_COLUMNS and (csv_path := self._find(f"{name}.csv")):
            columns = model.SOURCE_COLUMNS[name]
            return csv_files.stream_extract(
                self.spark, reader, self._streamable(csv_path), columns
            )
        if folder := self.landing_folder(name):
            return landing.read_non_empty_files(reader, folder)
        raise FileNotFoundError(f"There is no table {name} to stream in {self.folder}.")

    def landing_folder(self, name: str) -> str | None:
        """Return the table's landing folder, or None if it is not read from one."""
        uses_landing_folder = name == model.FILES and not self._find(f"{name}.parquet")
        return self._find(name) if uses_landing_folder else None

    @property
    def sources(self) -> Sources:
        """All four source extracts."""
        return Sources.build(self.table)

    @property
    def patients(self) -> DataFrame:
        """Administrative identities, usually one row per id."""
        return self.table(model.PATIENTS)

    @property
    def registry(self) -> DataFrame:
        """The status of each id and the id it was merged into."""
        return self.table(model.REGISTRY)

    @property
    def addresses(self) -> DataFrame:
        """Current and former addresses."""
        return self.table(model.ADDRESSES)

    @property
    def answers(self) -> DataFrame:
        """Dated consent answers on the use of a patient's data for research."""
        return self.table(model.ANSWERS)

    @property
    def files(self) -> DataFrame:
        """CSV files delivered by the sites, one row per file."""
        return self.table(model.FILES)

    @property
    def reviews(self) -> DataFrame:
        """Manually reviewed pairs of ids."""
        return self.table(model.REVIEWS)

    def _streamable(self, location: str) -> str:
        """Convert a single-file path to a glob, since file streams accept only folders or globs."""
        folder, _, name = location.rpartition("/")
        return (
            f"{folder}/{{{name}}}"
            if filesystem.is_file(self.spark, location)
            else location
        )

    def _find(self, name: str) -> str | None:
        location = filesystem.join_path(self.folder, name)
        return location if filesystem.exists(self.spark, location) else None
