"""Run streaming queries that write to an output folder with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from idweave import model
from idweave.sources import filesystem, landing
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, PublicationError, Run
from idweave.sources.scratch import scratch_scope


class StreamRunner:
    """Runs a streaming query on one input table's ``feed``, checkpointing in the output folder.

    The query stops once all available data is processed, unless ``poll_seconds`` sets a trigger
    interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        table: str,
        files_per_batch: int = 0,
        poll_seconds: int = 0,
    ):
        self.tables = InputFolder(spark, input_dir)
        self.output = OutputFolder(spark, output_dir)
        self.feed = self.tables.stream(table, files_per_batch)
        self._poll_seconds = poll_seconds
        self._landing_folder = self.tables.landing_folder(table)
        self._empty_files = filesystem.join_path(
            self.output.folder, "empty_files.parquet"
        )
        if self._landing_folder:
            self._note_empty_files()
            empty_files = spark.readStream.schema(model.SCHEMAS[table]).parquet(
                self._empty_files
            )
            self.feed = self.feed.union(empty_files)

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its id; a restart may replay the last one."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, batch_id)
            if self._landing_folder and self._poll_seconds:
                self._note_empty_files()

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        if self._poll_seconds:
            writer = writer.trigger(processingTime=f"{self._poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start(
            checkpointLocation=filesystem.join_path(self.output.folder, "_checkpoint")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def publish_batches(
        self, stream: DataFrame, write: Callable[[Run, DataFrame], None]
    ) -> None:
        """Publish the output of ``write`` for batch n as run n + 1, so replays can be detected."""

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            last_run_number = self.output.last_run_number()
            if last_run_number == batch_id:
                with scratch_scope(), self.output.new_run() as run:
                    write(run, batch)
            elif last_run_number == batch_id + 1:
                # Spark commits the state of an aggregation only if its output is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                raise PublicationError(
                    f"Checkpoint and runs disagree in {self.output.folder}."
                )

        self.for_each_batch(stream, publish_batch)

    def _note_empty_files(self) -> None:
        """Record new zero-byte landing files in a small table that is unioned into the feed."""
        spark = self.output.spark
        empty_files = landing.list_empty_files(spark, self._landing_folder)
        if filesystem.exists(spark, self._empty_files):
            recorded_files = spark.read.schema(empty_files.schema).parquet(
                self._empty_files
            )
            empty_files = empty_files.join(recorded_files, "file_id", "anti")
            if empty_files.isEmpty():
                return
        empty_files.write.parquet(self._empty_files, mode="append")
