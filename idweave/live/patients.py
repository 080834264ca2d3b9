"""The patient master table, updated incrementally by rebuilding only the affected patients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.live.table import LiveTable
from idweave.model import REGISTRY, Sources
from idweave.operators.key_sets import KeySet
from idweave.operators.upserts import DELETED, KeyedTable
from idweave.plans import master
from idweave.plans.resolution import get_merge_pairs
from idweave.sources.outputs import OutputFolder, Run


def live_patient_table(output: OutputFolder) -> KeyedTable:
    """Return the patient table that :class:`LiveMaster` maintains in the output folder."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in master.MASTER_TYPES.items())
    return KeyedTable(output, "patient_master", schema, ["ipp_canonique"])


class LiveMaster(LiveTable):
    """Live table with one row per patient, resolving merges by a single hop.

    Restating an id affects the id itself and its previous and new merge targets. Rebuilding those
    patients requires the rows of every id ever merged into them, so the full merge history is
    stored, indexed by target id.
    """

    def __init__(self, base: Sources, output: OutputFolder):
        super().__init__(base.by_name(), live_patient_table(output))
        self._ever_merged = KeyedTable(
            output,
            "ever_merged",
            "ipp string, ipp_canonique string",
            ["ipp", "ipp_canonique"],
            fetch_by=["ipp_canonique"],
        )

    def _build(self, run: Run, tables: Mapping[str, DataFrame]) -> None:
        self._ever_merged.replace(run, get_merge_pairs(tables[REGISTRY]))
        self.table.replace(run, master.consolidate(Sources.build(tables.get)))

    def _update(self, run: Run, existing: DataFrame, updates: DataFrame) -> None:
        merge_targets = get_merge_pairs(
            self._extract(existing.unionByName(updates), REGISTRY)
        ).select("ipp_canonique")
        affected_ids = KeySet.of(merge_targets.union(updates.select("ipp")))
        source_ids = KeySet.of(
            self._ever_merged.fetch(affected_ids).select("ipp").union(affected_ids.keys)
        )
        rebuilt = master.consolidate(
            Sources.build(self._tables_after(updates, source_ids).get)
        )

        # An id with two targets also yields a partial row for an unaffected patient; exclude it.
        changes = affected_ids.keys.join(rebuilt, "ipp_canonique", "left")
        self.table.upsert(
            run, changes.withColumn(DELETED, F.isnull("patient_fhir_json"))
        )
        self._ever_merged.upsert(run, get_merge_pairs(self._extract(updates, REGISTRY)))
