"""Base class for live tables: applies each file exactly once and keeps source rows up to date."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.key_sets import KeySet
from idweave.operators.skew import lookup_join, bloom_filter_join
from idweave.operators.upserts import KeyedTable
from idweave.plans import deliveries, extracts
from idweave.sources.outputs import Run
from idweave.sources.scratch import scratch_scope, stage

# A file replaces all of an extract's rows for an id, matched on the raw id as delivered.
_RESTATEMENT_KEYS = ["extract_name", "filed_as"]


class LiveTable(ABC):
    """A table derived from source extracts and updated incrementally from delivered files.

    The first run writes the full table and a copy of the extracts indexed by id; the original
    extracts are never read again. Each later run commits its applied file ids, quarantined lines
    and changed rows atomically, so an interruption never leaves a partial update.
    """

    def __init__(self, base: Mapping[str, DataFrame], table: KeyedTable):
        self.table = table
        self._base = base
        self._output = output = table.output
        null_metadata = {
            "extracted_at": F.lit(None).cast("timestamp_ntz"),
            "file_id": F.lit(None).cast("bigint"),
        }
        self._first_rows = self._pooled(
            {name: base[name].withColumns(null_metadata) for name in base}
        )
        schema = self._first_rows.schema.toDDL()
        self._rows = KeyedTable(
            output, "source_rows", schema, _RESTATEMENT_KEYS, fetch_by=["ipp"]
        )
        self._applied = KeyedTable(
            output, "applied_files", "file_id bigint", ["file_id"], fetch_by=["file_id"]
        )

    def start(self) -> None:
        """Publish the initial load from the extracts, unless the output folder already has one."""
        if not self._output.last_run_number():
            with scratch_scope(), self._output.new_run() as run:
                self._rows.replace(run, self._first_rows.filter(F.isnotnull("ipp")))
                self._build(
                    run,
                    {name: self._prepare(name, df) for name, df in self._base.items()},
                )

    def apply(self, files: DataFrame) -> None:
        """Update the rows affected by ``files``, skipping files that were already applied."""
        with scratch_scope():
            applied = self._applied.fetch(KeySet.of(files.select("file_id")))
            if (new_files := extracts.find_pending_files(files, applied)) is None:
                return
            lines = extracts.stage_lines(new_files)
            with self._output.new_run() as run:
                run.write("quarantine", deliveries.quarantined_lines(lines))
                self._applied.upsert(run, new_files.select("file_id"))
                existing, updates = self._compare(deliveries.accepted_records(lines))
                self._rows.upsert(run, updates)
                self._update(run, existing, updates)

    @abstractmethod
    def _build(self, run: Run, tables: Mapping[str, DataFrame]) -> None:
        """Write the full table from the prepared extracts."""

    @abstractmethod
    def _update(self, run: Run, existing: DataFrame, updates: DataFrame) -> None:
        """Write the changes, given the delivered ids' ``existing`` rows and their ``updates``."""

    def _prepare(self, name: str, df: DataFrame) -> DataFrame:
        """Preprocess an extract's rows before they are stored. No-op by default."""
        return df

    def _extract(self, combined: DataFrame, name: str) -> DataFrame:
        return combined.filter(F.col("extract_name") == name).to(
            self._base[name].schema
        )

    def _tables_after(self, updates: DataFrame, ids: KeySet) -> dict[str, DataFrame]:
        """Return each extract's post-update rows for ``ids``, which must cover all updated ids."""
        restated_keys = stage(updates.select(*_RESTATEMENT_KEYS).distinct())
        unchanged = bloom_filter_join(
            self._rows.fetch(ids), restated_keys, _RESTATEMENT_KEYS, "left_anti"
        )
        # Partitioning by extract would sort each task's rows, possibly all rows of a hot key.
        combined = stage(unchanged.unionByName(updates))
        return {name: self._extract(combined, name) for name in self._base}

    def _pooled(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Union the prepared rows of all extracts, filling missing columns with nulls."""
        tagged_dfs = []
        for name, df in tables.items():
            lineage_columns = {"extract_name": F.lit(name), "filed_as": F.col("ipp")}
            tagged_dfs.append(self._prepare(name, df.withColumns(lineage_columns)))
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )

    def _compare(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows for the incoming ids, and incoming rows that are new or newer."""
        latest = stage(
            deliveries.get_latest_records(records), partition_by=["extract_name"]
        )
        incoming = self._pooled(
            {
                name: deliveries.records_to_rows(
                    latest, name, df.columns, "extracted_at", "file_id"
                )
                for name, df in self._base.items()
            }
        )
        existing = self._rows.fetch(KeySet.of(incoming.select("ipp")))
        existing_versions = existing.groupBy(*_RESTATEMENT_KEYS).agg(
            F.max(deliveries.extraction_sort_key()).alias("held")
        )
        is_newer = F.isnull("held") | (deliveries.extraction_sort_key() > F.col("held"))
        updates = lookup_join(
            incoming, existing_versions, _RESTATEMENT_KEYS, "left"
        ).filter(is_newer)
        return existing, stage(updates.drop("held"))
