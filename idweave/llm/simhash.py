"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search of sharded BK-trees.

A single tree over all fingerprints would be neither small enough to broadcast nor selective enough
to search. The distinct fingerprints are therefore sharded using the pigeonhole principle: if the 64
bits are split into ``radius + m`` blocks, two fingerprints within the radius match on at least
``m`` whole blocks, so both are assigned to the shard keyed by those bits.

A large cluster of near-duplicates skews its shards, which are then split into several trees of
bounded size. These are broadcast over multiple passes, and a fingerprint is no longer queried once
it is known to belong to the shard's dominant component. Each task emits a spanning forest of the
edges it finds rather than all pairs in a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from idweave.llm import bk_tree, corpus, ragged
from idweave.operators.graph import connected_components
from idweave.operators.ranking import first_per_key
from idweave.operators.skew import fits_broadcast, lookup_join
from idweave.sources.scratch import stage, staged

DEFAULT_SHINGLE_WORDS = 4
DEFAULT_RADIUS = 4

_SEED = 42

# These control how the search is distributed and never affect its results.
_TREE_NODES = 1024
_CHANCE_NODES_PER_SHARD = 64
_MAX_AGREEING_BLOCKS = 4
_GROWTH_PER_PASS = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency,
    and a text shorter than a shingle counts as a single shingle. A bit is set if it is set in the
    XXH64 of more than half the shingles, so ties and texts without words give zero.
    """
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    digests = b"".join(map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row, including duplicates.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    document id in the connected component, or null if all its ids are null. Null and empty texts
    have fingerprint zero, which is matched like any other. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, radius)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labeled = lookup_join(members, stage(component_ids), ["group"])
    return labeled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last. Ties on id are broken by row values, and identical rows are
    deduplicated.
    """
    key_counts = (
        _assign_components(docs, shingle_words, radius).groupBy("group", "key").count()
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "count")
    min_keys = stage(
        key_counts.groupBy("group").agg(F.min(sort_key).alias("best")).select("best.*")
    )

    def filter_docs(keys: DataFrame) -> DataFrame:
        return corpus.join_to_documents(docs, keys.select("key"), "semi")

    deduped = filter_docs(min_keys.filter(F.col("count") == 1))
    tied_keys = min_keys.filter(F.col("count") > 1)
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            first_per_key(filter_docs(tied_keys), ["key"], [F.to_json("doc")])
        )
    return deduped.select("doc.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_nodes: int = _TREE_NODES
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")
    distinct = stage(fingerprints.select("fingerprint").distinct())
    trees = stage(
        _build_shard_trees(distinct, shard_masks(radius, distinct.count()), tree_nodes)
    )

    # A tree's nodes are also its queries, so most shards need no shuffle.
    small_shards = trees.filter(F.col("parts") == 1).withColumn(
        "queries", F.col("nodes")
    )
    edges = _search(small_shards, radius)
    skewed = trees.filter(F.col("parts") > 1)
    return (
        edges
        if skewed.isEmpty()
        else edges.union(_find_large_shard_edges(skewed, radius, tree_nodes))
    )


def shard_masks(radius: int, count: int) -> list[int]:
    """Return signed bitmasks such that any pair within ``radius`` matches under at least one.

    Larger fingerprint counts use more and wider masks to limit chance collisions in a shard.
    """
    for num_matching in range(1, min(_MAX_AGREEING_BLOCKS, 64 - radius) + 1):
        num_blocks = radius + num_matching
        if count <= _CHANCE_NODES_PER_SHARD * 2 ** (64 * num_matching / num_blocks):
            break
    block_bits = [
        sum(1 << bit for bit in range(i, 64, num_blocks)) for i in range(num_blocks)
    ]
    masks = list(map(sum, combinations(block_bits, num_matching)))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return ``(key, fingerprint, group)`` per row; ``group`` is a representative fingerprint."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    fingerprint_col = corpus.per_text(compute_fingerprints, "value bigint")["value"]
    hashed = stage(
        docs.select(corpus.document_key(), fingerprint_col.alias("fingerprint"))
    )
    return _with_component(
        hashed, _find_components(find_near_duplicate_edges(hashed, radius))
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return ``(fingerprint, group)`` for each fingerprint that appears in an edge."""
    components = connected_components(edges).select("node", "component")
    return stage(components.toDF("fingerprint", "group"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's component as ``group``; an isolated fingerprint is its own component."""
    joined = lookup_join(df, components, ["fingerprint"], "left")
    return stage(joined.withColumn("group", F.coalesce("group", "fingerprint")))


def _build_shard_trees(
    distinct: DataFrame, masks: list[int], tree_nodes: int
) -> DataFrame:
    """Build BK-trees ``(shard, parts, part, nodes, parents)`` for shards with multiple members."""
    value = F.col("fingerprint")
    shard_keys = [
        F.xxhash64(F.lit(mask), value.bitwiseAND(F.lit(mask))) for mask in masks
    ]
    sharded = distinct.select(
        "fingerprint", F.explode(F.array(*shard_keys)).alias("shard")
    )

    def compute_parents(nodes: pa.Array) -> pa.Array:
        values, bounds = ragged.from_list_array(nodes)
        return ragged.to_list_array(bk_tree.build(values, bounds), bounds)

    chunks = _chunk_shards(sharded, tree_nodes, min_members=2)
    return chunks.withColumn(
        "parents", corpus.make_arrow_udf(compute_parents, "array<int>")("nodes")
    )


def _chunk_shards(members: DataFrame, size: int, min_members: int = 1) -> DataFrame:
    """Hash-partition shards into ``(shard, parts, part, nodes)`` chunks of about ``size`` nodes."""
    shard_sizes = members.groupBy("shard").count().filter(F.col("count") >= min_members)
    part_counts = stage(
        shard_sizes.select("shard", F.ceil(F.col("count") / size).alias("parts"))
    )
    part = F.pmod(F.xxhash64("shard", "fingerprint"), F.col("parts"))
    return (
        lookup_join(members.select("shard", "fingerprint"), part_counts, ["shard"])
        .groupBy("shard", "parts", part.alias("part"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    )


@staged
def _find_large_shard_edges(
    trees: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Find edges spanning the near-duplicate components of shards with multiple trees.

    A shard's members are queried against its trees in passes of increasing size. The largest
    component after the first pass is treated as dominant, and members connected to it are pruned
    from later passes. This preserves connectivity: for any edge, either both endpoints are in the
    dominant component or one of them has been queried against every tree.
    """

    def search_parts(members: DataFrame, start: int, end: int) -> DataFrame:
        targets = stage(trees.filter(F.col("part").between(start, end - 1)))
        queries = _chunk_shards(members, tree_nodes)["shard", "nodes"].toDF(
            "shard", "queries"
        )
        searches = queries.join(
            F.broadcast(targets) if fits_broadcast(targets) else targets, "shard"
        )
        # Searches are expensive relative to their input size, so partitions must not be coalesced.
        num_partitions = int(
            trees.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return _search(
            searches.repartition(num_partitions, "shard", "part", "queries"), radius
        )

    (max_parts,) = trees.agg(F.max("parts")).first()
    active = trees.select("shard", "parts", F.explode("nodes").alias("fingerprint"))
    parts_searched, representatives = 1, None
    edges = search_parts(active, 0, parts_searched)
    while parts_searched < max_parts:
        components = _find_components(edges)
        members = _with_component(
            active.filter(F.col("parts") > parts_searched), components
        )
        representatives = (
            _largest_component_representatives(members)
            if representatives is None
            else representatives
        )
        dominant = _with_component(representatives, components).select("shard", "group")
        active = stage(
            lookup_join(members, dominant, dominant.columns, "left_anti").drop("group")
        )
        edges = components.toDF("a", "b")
        if active.isEmpty():
            break
        edges = edges.union(
            search_parts(active, parts_searched, _GROWTH_PER_PASS * parts_searched)
        )
        parts_searched *= _GROWTH_PER_PASS
    return edges


def _largest_component_representatives(members: DataFrame) -> DataFrame:
    """Return a representative ``fingerprint`` for the largest component in each shard."""
    sizes = members.groupBy("shard", "group").count()
    largest = F.max(F.struct("count", "group"))["group"]
    return stage(sizes.groupBy("shard").agg(largest.alias("fingerprint")))


def _search(searches: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` connecting each row's ``queries`` to their matches in its tree."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield _find_spanning_edges(chunk, radius)

    return corpus.map_batches(
        searches["nodes", "parents", "queries"], find_edges, "a bigint, b bigint"
    )


def _split_batch(
    batch: pa.RecordBatch, max_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Query each row's tree and connect matched fingerprints to their component's minimum."""
    values, bounds = ragged.from_list_array(searches["nodes"])
    parents, _ = ragged.from_list_array(searches["parents"])
    queries, query_bounds = ragged.from_list_array(searches["queries"])
    vertices, vertex_ids = np.unique(
        np.concatenate([values, queries]), return_inverse=True
    )

    roots = np.arange(len(vertices))
    tree_ids = ragged.parent_indices(query_bounds)
    for query_idx, match_idx in bk_tree.search(
        values, parents, bounds, queries, tree_ids, radius
    ):
        roots = _union_sets(
            roots, vertex_ids[len(values) + query_idx], vertex_ids[match_idx]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    return pa.record_batch({"a": vertices[non_roots], "b": vertices[roots[non_roots]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]`` and return each item's root (its set's minimum)."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
