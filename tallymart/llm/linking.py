"""Find similarity-connected components within groups without enumerating all pairs.

A task compares the members of one tile and emits a spanning forest with at most one link per
member. Already connected pairs are skipped, so n duplicates take n - 1 comparisons.

A group that exceeds one tile is partitioned, and its leader is replicated to every partition.
Members connected to the leader need no further comparison with each other, so only the unmatched
members (flagged ``stray``) then probe all partitions. A large group of near-duplicates therefore
takes linear time without losing links. This does not hold for groups with many unmatched members,
so callers can supply a fallback linker for those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from tallymart.llm.tasks import hash_partition_id, explode_partition_ids, num_partitions
from tallymart.operators.components import component_roots
from tallymart.operators.joins import join_summary, union_all
from tallymart.session import materialize

# Takes a tile's contents and returns a predicate comparing one member with an array of others.
Comparer = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "part", "visit")
_FOREST_SCHEMA = pa.schema(
    {"group": pa.int64(), "node": pa.int64(), "root": pa.int64(), "stray": pa.bool_()}
)
_MAX_MEMBERS_PER_TILE = 4096
_MAX_PROBE_BATCHES = 16
_ROWS_PER_BATCH = 10_000
_LINKS_PER_TASK = 250_000


def spanning_links(
    members: DataFrame,
    nodes: DataFrame,
    comparer: Comparer,
    tile_bytes: int,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node, root`` links with the same connectivity as all similar pairs in each group.

    ``members`` has ``group`` and ``node`` columns. ``nodes`` holds each node's ``content`` and a
    ``popularity`` score that is high if it is likely to match many others. Both are read multiple
    times. ``fallback_linker`` receives the ``group, node, leader`` rows of all groups with too many
    unmatched members.
    """
    weight = greatest(
        octet_length("content") / tile_bytes, lit(1 / _MAX_MEMBERS_PER_TILE)
    )
    weighted = members.join(
        nodes.select("node", "popularity", weight.alias("weight")), "node"
    )
    group_stats = weighted.groupBy("group").agg(
        ceil(F.sum("weight")).cast("int").alias("parts"),
        F.max(struct("popularity", "node"))["node"].alias("leader"),
    )
    enriched = materialize(
        join_summary(weighted.drop("popularity"), group_stats, ["group"])
    )
    partition_id = hash_partition_id(col("parts"), "node")
    is_leader = col("node") == col("leader")

    target_partitions = when(is_leader, sequence(lit(0), col("parts") - 1)).otherwise(
        array(partition_id)
    )
    assignments = enriched.select(
        "group",
        explode(target_partitions).alias("part"),
        lit(0).alias("visit"),
        "node",
        lit(True).alias("asks"),
        (is_leader & (col("parts") > 1)).alias("leads"),
    )
    forest = materialize(_compare_tiles(assignments, nodes, comparer))
    link_dfs = [forest]
    unmatched = forest.filter("stray")
    if not unmatched.isEmpty():
        unmatched = materialize(
            enriched.join(unmatched, ["group", "node"], "left_semi")
        )
        batch_counts = unmatched.groupBy("group").agg(
            ceil(F.sum("weight")).cast("int").alias("visits")
        )
        batch_counts = materialize(batch_counts)
        needs_fallback = col("visits") > _MAX_PROBE_BATCHES
        if fallback_linker and not batch_counts.filter(needs_fallback).isEmpty():
            fallback_members = enriched.join(
                batch_counts.filter(needs_fallback), "group", "left_semi"
            )
            link_dfs.append(
                fallback_linker(fallback_members.select("group", "node", "leader"))
            )
            batch_counts = batch_counts.filter(~needs_fallback)
        link_dfs.append(
            _compare_tiles(
                _replicate_unmatched(unmatched, enriched, batch_counts), nodes, comparer
            )
        )
    return union_all(df.select("node", "root") for df in link_dfs).filter(
        "node != root"
    )


def _replicate_unmatched(
    unmatched: DataFrame, members: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Build tiles that pair each batch of unmatched members with every partition of its group."""
    partition_count = col("parts")
    batch_count = col("visits")
    probe_side = unmatched.join(batch_counts, "group").select(
        "group",
        explode_partition_ids(partition_count),
        hash_partition_id(batch_count, "node"),
        "node",
        lit(True),
    )
    build_side = members.join(batch_counts, "group").select(
        "group",
        hash_partition_id(partition_count, "node"),
        explode_partition_ids(batch_count),
        "node",
        lit(False),
    )
    return (
        probe_side.union(build_side)
        .toDF(*_TILE_KEYS, "node", "asks")
        .withColumn("leads", lit(False))
    )


def connected_components(
    links: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node in its connected component.

    Roots are omitted from the output. Bounded partitions of links are first reduced locally to star
    graphs, which removes links duplicated across tiles and saves distributed iterations.
    """
    links = materialize(links)
    partitioned = links.withColumn(
        "lot", hash_partition_id(num_partitions(links.count(), links_per_task), "node")
    )
    return component_roots(
        partitioned.groupBy("lot").applyInArrow(_reduce_to_stars, links.schema)
    )


def _reduce_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = node_indices.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "root": nodes[roots]})


def _compare_tiles(
    assignments: DataFrame, nodes: DataFrame, comparer: Comparer
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        tiles = (list(tile) for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)))
        links = (link for tile in tiles for link in _spanning_forest(tile, comparer))
        while link_batch := list(islice(links, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(link_batch, _FOREST_SCHEMA)

    with_content = assignments.join(nodes.select("node", "content"), "node")
    ordered = with_content.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("leads"), "node"
    )
    return ordered.mapInArrow(
        compare_partition, "group long, node long, root long, stray boolean"
    )


def _spanning_forest(tile: list[dict], comparer: Comparer) -> Iterator[dict]:
    """Link probe rows (``asks``) to similar non-probe rows, or to each other if all are probes."""
    is_similar = comparer([member["content"] for member in tile])
    is_probe = np.array([member["asks"] for member in tile])
    roots = np.array([member["node"] for member in tile])
    is_candidate = is_probe.copy() if is_probe.all() else ~is_probe
    for member in np.flatnonzero(is_probe):
        is_candidate[member] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[member]))
        if len(candidates) and len(
            matches := candidates[is_similar(member, candidates)]
        ):
            merged_roots = np.append(roots[matches], roots[member])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    for member, root in zip(tile, roots.tolist()):
        is_unmatched = tile[0]["leads"] and root != int(roots[0])
        if is_unmatched or root != member["node"]:
            yield {
                "group": member["group"],
                "node": member["node"],
                "root": root,
                "stray": is_unmatched,
            }
