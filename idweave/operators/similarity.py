"""Similarity joins that use signature blocking to avoid all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import minhash
from idweave.functions.text import ColumnOrName
from idweave.operators.frames import compute_once
from idweave.operators.skew import lookup_join, salted_join
from idweave.sources.scratch import stage

# The cost of a many-to-many join is quadratic in the rows per key, so keep slices small.
_PAIRING_SLICE_ROWS = 500

DEFAULT_MISS_RATE = 0.03

# Approximate number of sets collected to plan partitioning, regardless of input size.
_SAMPLED_SETS = 10_000

# A task uses about 30 bytes per signature. Splitting a block increases replication of its sets.
_SIGNATURES_PER_TASK = 2_000_000
_SIGNATURES_PER_BLOCK = 8_000_000

# Map tasks only route sets to blocks, so one can feed this many signature-computing reduce tasks.
_REDUCERS_PER_MAPPER = 16

_SUMMARY_COLUMNS = ("size", *[f"bits{word}" for word in range(minhash.SUMMARY_WORDS)])


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str
) -> DataFrame:
    """Inner join the inputs, salting hot keys by ``left_id`` to spread their pairs across tasks."""
    # A broadcast join would concentrate those pairs in whichever tasks read the left rows.
    hinted = right.hint("merge")
    return salted_join(
        left,
        hinted,
        on,
        "inner",
        slice_rows=_PAIRING_SLICE_ROWS,
        deal_by=F.xxhash64(left_id),
    )


def find_candidate_pairs(signed: DataFrame) -> DataFrame:
    """Return candidate row pairs as structs ``a`` and ``b`` with ``a.id < b.id``.

    ``signed`` has one row per ``id`` and ``signature``. A pair is emitted once per shared
    signature. Hot signatures are distributed across multiple tasks.
    """
    payload = F.struct(*[name for name in signed.columns if name != "signature"])

    def select_side(name: str) -> DataFrame:
        return signed.select("signature", payload.alias(name))

    pairs = join_many_to_many(select_side("a"), select_side("b"), ["signature"], "a.id")
    return pairs.filter(F.col("a.id") < F.col("b.id")).select("a", "b")


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs ``(a, b, ...)`` into pairs of their ``(group, id)`` members.

    Matching groups of identical rows and expanding afterwards keeps duplicates out of the search.
    A group paired with itself yields each member pair once. All output pairs have ``a < b``.
    """
    extra_cols = [name for name in group_pairs.columns if name not in ("a", "b")]

    def select_members(side: str) -> DataFrame:
        return members.select(
            F.col("group").alias(side), F.col("id").alias(f"id_{side}")
        )

    left_expanded = lookup_join(select_members("a"), stage(group_pairs), ["a"])
    pairs = join_many_to_many(left_expanded, select_members("b"), ["b"], "id_a")
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("a"),
        F.greatest("id_a", "id_b").alias("b"),
        *extra_cols,
    )


def _shuffle_to_blocks(
    sets: DataFrame, members: Column, signer: minhash.MinHashSigner
) -> DataFrame:
    """Replicate each set to its blocks' partitions, with a ``mask`` of its signatures per block."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, hashes in minhash.group_by_size(batch["members"]):
                replica_indices, blocks, masks = signer.blocks(hashes)
                replicas = batch.drop_columns("members").take(indices[replica_indices])
                yield replicas.append_column("block", pa.array(blocks)).append_column(
                    "mask", masks
                )

    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(signer.expected_signatures / _SIGNATURES_PER_TASK)
    return (
        sets.repartition(max(parallelism, num_tasks // _REDUCERS_PER_MAPPER), "id")
        .withColumn("members", members)
        .mapInArrow(replicate, f"{sets.schema.toDDL()}, block int, mask binary")
        .repartition(max(parallelism, num_tasks), "block")
    )


def find_signature_collisions(
    sets: DataFrame, members: Column, signer: minhash.MinHashSigner
) -> DataFrame:
    """Find sets that share a signature, returning two kinds of row.

    Most are paired within their partition as ``(id, partner)``, unless their summaries rule out a
    match. Sets whose ``signature`` is too frequent for one task are emitted unpaired, with their
    summaries.
    """
    limit = _PAIRING_SLICE_ROWS
    summary_cols = _SUMMARY_COLUMNS

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []
        summaries = []
        set_indices = []
        signatures = []
        num_sets = 0
        for batch in batches:
            for indices, hashes in minhash.group_by_size(batch["members"]):
                local_indices, group_signatures = signer.sign(
                    hashes, batch["mask"].take(indices)
                )
                ids.append(batch["id"].take(indices))
                summaries.append(signer.summaries(hashes))
                set_indices.append((local_indices + num_sets).astype(np.int32))
                signatures.append(group_signatures.view(np.int64))
                num_sets += len(indices)
        if not num_sets:
            return
        ids = pa.concat_arrays(ids)
        summaries = np.concatenate(summaries)
        set_indices = np.concatenate(set_indices)
        signatures = np.concatenate(signatures)
        order = np.argsort(signatures)
        set_indices = set_indices[order]
        signatures = signatures[order]

        output_cols = ["id", "partner", "signature", *summary_cols]
        is_regular = np.ones(len(signatures), bool)
        for value in np.unique(
            signatures[limit:][signatures[limit:] == signatures[:-limit]]
        ):
            span = slice(
                signatures.searchsorted(value), signatures.searchsorted(value, "right")
            )
            is_regular[span], hot_indices = False, set_indices[span]
            arrays = [
                ids.take(hot_indices),
                pa.nulls(len(hot_indices), ids.type),
                signatures[span],
            ]
            yield pa.record_batch([*arrays, *summaries[hot_indices].T], output_cols)
        set_indices = set_indices[is_regular]
        signatures = signatures[is_regular]
        for a, b in signer.close_pairs(signatures, set_indices, summaries):
            null_arrays = [pa.nulls(len(a), pa.int64())] * (len(output_cols) - 2)
            yield pa.record_batch([ids.take(a), ids.take(b), *null_arrays], output_cols)

    id_type = sets.schema["id"].dataType.simpleString()
    bigint_ddl = ", ".join(
        f"{name} bigint" for name in ("signature", *_SUMMARY_COLUMNS)
    )
    replicas = _shuffle_to_blocks(sets, members, signer).select(
        "id", "mask", members.alias("members")
    )
    return stage(
        replicas.mapInArrow(
            find_pairs, f"id {id_type}, partner {id_type}, {bigint_ddl}"
        )
    )


def jaccard_pairs(
    sets: DataFrame,
    threshold: float,
    miss_rate: float = DEFAULT_MISS_RATE,
    anchors: int = 0,
    *,
    items: ColumnOrName = "items",
    anchor_items: ColumnOrName = "anchors",
) -> DataFrame:
    """Return ``id`` pairs ``(a, b, similarity)`` with Jaccard similarity of at least ``threshold``.

    Every pair is verified, so there are no false positives and similarities are exact. The false
    negative rate is at most ``miss_rate`` at the threshold, lower for more similar pairs, and zero
    for identical sets. ``items`` must be non-empty and contain no duplicates. Each row is shuffled
    several times, so an expression over short columns is cheaper than a materialised array.

    If ``anchors`` is set, each set also has that many members in ``anchor_items``, drawn from a
    domain disjoint from ``items``. Sets with fewer anchors may have a higher false negative rate.
    """
    sets = stage(sets)
    anchor_items = anchor_items if anchors else F.slice(items, 1, 0)
    # Pad missing anchors with constants so identical sets still get identical signatures.
    padding = F.sequence(F.lit(0), F.lit(anchors)).cast("array<long>")
    padded_anchors = F.slice(F.concat(_hashes(anchor_items), padding), 1, anchors)
    members = F.concat(padded_anchors, _hashes(items))
    fraction = _SAMPLED_SETS / max(sets.count(), _SAMPLED_SETS)
    sample = (
        sets.sample(fraction, seed=0)
        .select(members)
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    signer = minhash.MinHashSigner(
        threshold, miss_rate, anchors, sample, fraction, _SIGNATURES_PER_BLOCK
    )
    collisions = find_signature_collisions(sets, members, signer)

    hamming_distance = sum(
        F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}")))
        for word in _SUMMARY_COLUMNS[1:]
    )
    local_pairs = collisions.filter(F.col("id") != F.col("partner"))
    candidates = (
        find_candidate_pairs(
            collisions.filter(F.isnotnull("signature")).drop("partner")
        )
        .filter(
            hamming_distance <= signer.may_differ(F.col("a.size") + F.col("b.size"))
        )
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .union(
            local_pairs.select(F.least("id", "partner"), F.greatest("id", "partner"))
        )
        .distinct()
    )

    for side in ("a", "b"):
        all_items = F.concat(anchor_items, items).alias(f"items_{side}")
        joined = candidates.join(sets.withColumnRenamed("id", side), side)
        candidates = joined.select(*candidates.columns, all_items)
    intersection_size = F.size(F.array_intersect("items_a", "items_b"))
    similarity = intersection_size / (
        F.size("items_a") + F.size("items_b") - intersection_size
    )
    scored_pairs = compute_once(candidates, similarity=similarity)
    return scored_pairs.filter(F.col("similarity") >= threshold).select(
        "a", "b", "similarity"
    )


def _hashes(items: ColumnOrName) -> Column:
    return F.transform(items, lambda item: F.xxhash64(item))
