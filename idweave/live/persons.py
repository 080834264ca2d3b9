"""Person-level tables, updated incrementally as merge chains are extended, combined or split."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.live.table import LiveTable
from idweave.model import ADDRESSES, ANSWERS, PATIENTS, REGISTRY
from idweave.operators.key_sets import KeySet
from idweave.operators.upserts import KeyedTable
from idweave.plans import addresses, consent, identities, repair
from idweave.plans.registry import build_person_links
from idweave.plans.resolution import is_void, is_merged, get_merge_pairs
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, Run
from idweave.sources.scratch import stage


class LivePersonTable(LiveTable):
    """Live table whose rows for an id depend on the repaired rows of all that person's ids.

    Links between merged ids and their canonical id are stored in both directions. Two hops from
    the restated ids and their new merge targets reach every id whose person may change,
    regardless of chain length. Merge chains are re-resolved for those ids only.
    """

    def __init__(self, tables: InputFolder, extract_name: str, table: KeyedTable):
        super().__init__(
            {name: tables.table(name) for name in (REGISTRY, extract_name)}, table
        )
        self._same_person = KeyedTable(
            table.output,
            "same_person",
            "ipp string, other string",
            ["ipp"],
            fetch_by=["ipp"],
        )

    def apply(self, files: DataFrame) -> None:
        """Apply the files for this table's two source extracts and ignore the rest."""
        super().apply(files.filter(F.col("extract_name").isin(*self._base)))

    @abstractmethod
    def _begin(
        self, run: Run, tables: Mapping[str, DataFrame], links: DataFrame
    ) -> None:
        """Write the initial state, before any files are applied."""

    @abstractmethod
    def _derive(
        self, ids: KeySet, tables: Mapping[str, DataFrame], links: DataFrame
    ) -> DataFrame:
        """Compute the output rows for ``ids``, which include every id of each affected person."""

    def _prepare(self, name: str, df: DataFrame) -> DataFrame:
        return repair.repair_values(name, df.filter(~is_void("ipp")))

    def _build(self, run: Run, tables: Mapping[str, DataFrame]) -> None:
        links = stage(build_person_links(tables[REGISTRY]))
        self._same_person.replace(run, _symmetrize_links(links))
        self._begin(run, tables, links)

    def _update(self, run: Run, existing: DataFrame, updates: DataFrame) -> None:
        merge_targets = get_merge_pairs(self._extract(updates, REGISTRY)).select(
            "ipp_canonique"
        )
        ids = KeySet.of(updates.select("ipp").union(merge_targets))
        for _ in range(2):
            ids = KeySet.of(
                ids.keys.union(self._same_person.fetch(ids).select("other"))
            )
        tables = self._tables_after(updates, ids)
        links = stage(build_person_links(tables[REGISTRY]))
        self._same_person.restate(run, ids.keys, _symmetrize_links(links))
        self.table.restate(
            run, ids.keys.toDF("ipp_canonique"), self._derive(ids, tables, links)
        )


class LiveMoves(LivePersonTable):
    """Live table of each person's address changes."""

    def __init__(self, tables: InputFolder, output: OutputFolder):
        schema = (
            "ipp_canonique string, moved_on date, from_line string, from_postal_code string, "
            "to_line string, to_postal_code string"
        )
        super().__init__(
            tables, ADDRESSES, KeyedTable(output, "moves", schema, ["ipp_canonique"])
        )

    def _begin(
        self, run: Run, tables: Mapping[str, DataFrame], links: DataFrame
    ) -> None:
        self.table.replace(run, addresses.detect_moves(tables[ADDRESSES], links))

    def _derive(
        self, ids: KeySet, tables: Mapping[str, DataFrame], links: DataFrame
    ) -> DataFrame:
        return addresses.detect_moves(tables[ADDRESSES], links)


class LiveWithdrawals(LivePersonTable):
    """Live table of members of the initially released cohort who are excluded by later files."""

    def __init__(self, tables: InputFolder, output: OutputFolder):
        key = ["ipp_canonique"]
        schema = (
            "ipp_canonique string, final_ipp string, reason string, answer_date date"
        )
        super().__init__(
            tables, ANSWERS, KeyedTable(output, "withdrawals", schema, key)
        )
        self._patients = tables.patients
        self._released = KeyedTable(
            output, "released", "ipp_canonique string", key, fetch_by=key
        )

    def _begin(
        self, run: Run, tables: Mapping[str, DataFrame], links: DataFrame
    ) -> None:
        persons = identities.reconcile_persons(
            self._prepare(PATIENTS, self._patients), links
        )
        cohort = consent.research_cohort(persons, tables[ANSWERS], links)
        self._released.replace(run, cohort.select("ipp_canonique"))

    def _derive(
        self, ids: KeySet, tables: Mapping[str, DataFrame], links: DataFrame
    ) -> DataFrame:
        return consent.find_withdrawals(
            self._released.fetch(ids), tables[ANSWERS], links
        )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    pairs = F.stack(F.lit(2), "ipp", "ipp_canonique", "ipp_canonique", "ipp")
    return links.filter(is_merged()).select(pairs.alias("ipp", "other"))
