"""A published merge-on-read table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.key_sets import BUCKET, KeySet, cluster_by_key_bucket
from idweave.operators.skew import bloom_filter_join
from idweave.sources.outputs import OutputFolder, Run
from idweave.sources.scratch import stage

DELETED = "deleted"
_RUN_NUMBER = "run_number"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a snapshot plus change sets, so each run writes only its changes.

    After ``max_change_sets`` runs, the next one compacts the table into a new snapshot to keep
    reads cheap. A key may have multiple rows, and key comparison is null-safe. If ``fetch_by`` is
    set, rows are clustered by those columns for lookups; they must functionally depend on the key.
    """

    output: OutputFolder
    name: str
    schema: str
    keys: Sequence[str]
    fetch_by: Sequence[str] = ()
    max_change_sets: int = 32

    def read(self) -> DataFrame:
        """Read the table as of the latest published run."""
        return self._newest(self._versions(*self._live_runs(), self.schema))

    def fetch(self, key_set: KeySet) -> DataFrame:
        """Return current rows matching ``key_set`` on ``fetch_by`` without shuffling other rows."""
        snapshot_runs, change_runs = self._live_runs()
        if not snapshot_runs:
            return self.output.read_across([], self.name, self.schema)
        versions = self._versions(
            snapshot_runs, change_runs, f"{self.schema}, {BUCKET} int"
        )
        return self._newest(key_set.fetch(versions, self.fetch_by))

    def replace(self, run: Run, df: DataFrame) -> None:
        """Overwrite the table with ``df``, effective once the run is published."""
        self._write(run, self.name, df)

    def upsert(self, run: Run, changes: DataFrame) -> None:
        """Replace all rows for each key in ``changes``. Rows flagged ``deleted`` are tombstones."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        changes = changes.withColumn(_RUN_NUMBER, F.lit(run.number))
        snapshot_runs, change_runs = self._live_runs()
        if not snapshot_runs:
            self.replace(
                run, changes.filter(~F.col(DELETED)).drop(DELETED, _RUN_NUMBER)
            )
        elif len(change_runs) < self.max_change_sets:
            self._write(run, self._changes_name, changes)
        else:
            existing_versions = self._versions(snapshot_runs, change_runs, self.schema)
            self.replace(run, self._newest(existing_versions.unionByName(changes)))

    def restate(self, run: Run, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the keys in ``keys_df`` and upsert the rows in ``df``."""
        tombstones = keys_df.withColumn(DELETED, F.lit(True))
        upserts = df.withColumn(DELETED, F.lit(False))
        self.upsert(run, upserts.unionByName(tombstones, allowMissingColumns=True))

    @property
    def _changes_name(self) -> str:
        return f"{self.name}_changes"

    def _write(self, run: Run, name: str, df: DataFrame) -> None:
        run.write(
            name, cluster_by_key_bucket(df, self.fetch_by) if self.fetch_by else df
        )

    def _live_runs(self) -> tuple[list[Run], list[Run]]:
        """Return the latest snapshot run, if any, and all subsequent runs with change sets."""
        change_runs = []
        for run in self.output.newest_first():
            if run.has(self.name):
                return [run], change_runs
            if run.has(self._changes_name):
                change_runs.append(run)
        return [], change_runs

    def _versions(
        self, snapshot_runs: list[Run], change_runs: list[Run], schema: str
    ) -> DataFrame:
        """Union the snapshot with any change sets, whose rows include their run number."""
        snapshot = self.output.read_across(snapshot_runs, self.name, schema)
        if not change_runs:
            return snapshot
        schema = f"{schema}, {DELETED} boolean, {_RUN_NUMBER} int"
        changes = self.output.read_across(change_runs, self._changes_name, schema)
        return snapshot.unionByName(changes, allowMissingColumns=True)

    def _newest(self, versions: DataFrame) -> DataFrame:
        if _RUN_NUMBER not in versions.columns:
            return versions
        key = F.struct(*self.keys).alias("_row_key")
        run_num = F.col(_RUN_NUMBER)
        latest = (
            versions.filter(run_num.isNotNull())
            .groupBy(key)
            .agg(F.max(run_num).alias("_last"))
        )
        non_deleted = versions.filter(~F.col(DELETED).eqNullSafe(True)).select("*", key)
        return (
            bloom_filter_join(non_deleted, stage(latest), ["_row_key"], "left")
            .filter(run_num.eqNullSafe(F.col("_last")))
            .drop("_row_key", "_last", DELETED, _RUN_NUMBER)
        )
