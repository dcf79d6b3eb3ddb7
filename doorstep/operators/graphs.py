"""Graph algorithms on edge tables: connected components, ordered propagation, shortest paths."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    every,
    explode,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from doorstep.batches import map_batches
from doorstep.operators.joins import (
    broadcast_if_small,
    prevent_broadcast,
    union_by_name,
)
from doorstep.session import stage, stage_table


def connected_components(edges: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Return ``(node, component)`` for every integer node in the two columns of ``edges``.

    The component ID is an arbitrary member node. Each task contracts the components in its own
    bounded partition of the edges. Nodes that appear in several partitions connect those local
    components, and the resulting, much smaller graph is solved recursively.
    """

    def find_components(edges: DataFrame, depth: int) -> DataFrame:
        edges = stage(edges.toDF("a", "b"))
        num_tasks = ceil(edges.count() / task_links)
        partitioned = (
            edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        local_roots = map_batches(
            partitioned,
            partial(_contract_links, seed=depth),
            "node bigint, component bigint",
        )
        if num_tasks <= 1:
            return stage(local_roots)
        min_component = F.min("component").over(Window.partitionBy("node"))
        labeled = stage(local_roots.withColumn("root", min_component))
        cross_edges = (
            labeled.where("root != component").select("root", "component").distinct()
        )
        merged = broadcast_if_small(
            find_components(cross_edges, depth + 1).toDF("root", "merged")
        )
        members = labeled.where("root = component").join(merged, "root", "left")
        return stage(
            members.select("node", coalesce("merged", "root").alias("component"))
        )

    return find_components(edges, 0)


def propagate_in_order(
    edges: DataFrame, values: DataFrame, step: Callable, task_nodes: int = 200_000
) -> DataFrame:
    """Propagate values along edges as if nodes were updated sequentially in ascending order.

    ``edges`` has ``source``, ``target`` and ``weight``, with source < target; ``values`` has
    ``node`` and ``value``. Only nodes with an edge are returned. Each node is updated with
    ``step(own value, source's final value, weight)`` for each of its sources in order. Every task
    processes one range of nodes and finalizes those with no pending dependency in another range,
    so the iteration count is bounded by both the longest path and the number of ranges.
    """
    endpoints = edges.selectExpr("source AS node", "true AS final")
    endpoints = endpoints.union(edges.selectExpr("target", "false"))
    endpoints = endpoints.groupBy("node").agg(every("final").alias("final"))
    connected = values.join(prevent_broadcast(endpoints), "node")
    state = stage_table(
        connected.select(
            "node", to_json(struct("node")).alias("name"), "value", "final"
        )
    )
    schema = state.selectExpr("name", "value AS updated", "final AS done").schema
    propagate = partial(_propagate_partition, step=step, schema=to_arrow_schema(schema))

    while pending_count := (pending := state.where("NOT final")).count():
        sources = state.toDF("source", "source_name", "source_value", "source_final")
        pending_edges = (
            edges.join(
                prevent_broadcast(pending.withColumnRenamed("node", "target")), "target"
            )
            .join(prevent_broadcast(sources), "source")
            .repartitionByRange(ceil(pending_count / task_nodes), "target")
            .sortWithinPartitions("target", "source")
            .drop("target", "source")
        )
        state = stage_table(
            state.join(
                prevent_broadcast(map_batches(pending_edges, propagate, schema)),
                "name",
                "left",
            ).select(
                "node",
                "name",
                when(col("done"), col("updated"))
                .otherwise(col("value"))
                .alias("value"),
                coalesce("done", "final").alias("final"),
            )
        )
    return state.select("node", "value")


def shortest_path_lengths(
    pairs: DataFrame, memberships: DataFrame, limit: int, hub_size: int = 500
) -> DataFrame:
    """Return ``(origin, goal, hops)`` for pairs of distinct nodes at most ``limit`` hops apart.

    ``memberships`` has ``node`` and ``junction``; nodes that share a junction are one hop apart.
    A bidirectional BFS covers half the limit from each end. It excludes hubs (nodes and junctions
    with more than ``hub_size`` memberships), since expanding them would grow the result
    quadratically. Paths through a hub come from a single BFS that starts at the hub.
    """
    pairs, memberships = pairs.toDF("origin", "goal"), stage(memberships)
    non_hub_memberships, seeds = memberships, []
    for hop_cost, column in enumerate(("node", "junction")):
        hubs = stage(memberships.groupBy(column).count().where(col("count") > hub_size))
        if not hubs.isEmpty():
            non_hub_memberships = non_hub_memberships.join(hubs, column, "left_anti")
            hub = struct(
                lit(hop_cost).alias("toll"), col(column).cast("string").alias("name")
            )
            seeds.append(
                memberships.join(hubs, column).select(hub.alias("start"), "node")
            )

    def join_half_paths(
        forward: DataFrame, backward: DataFrame, hop_cost: Column | int
    ) -> DataFrame:
        paths = pairs.join(
            prevent_broadcast(forward.toDF("origin", "via", "outward")), "origin"
        )
        paths = paths.join(
            prevent_broadcast(backward.toDF("goal", "via", "inward")), ["goal", "via"]
        )
        hops = col("outward") + hop_cost + col("inward")
        return paths.select("origin", "goal", hops.alias("hops"))

    starts = pairs.select(explode(array("origin", "goal")).alias("start")).distinct()
    reachable = _breadth_first_search(
        starts.withColumn("node", col("start")), non_hub_memberships, ceil(limit / 2)
    )
    candidates = join_half_paths(
        reachable.where(col("hops") <= limit // 2), reachable, 0
    )
    if seeds:
        hub_distances = _breadth_first_search(
            union_by_name(*seeds), memberships, limit
        ).select("node", "start", "hops")
        candidates = candidates.union(
            join_half_paths(hub_distances, hub_distances, col("via.toll"))
        )
    shortest = candidates.groupBy("origin", "goal").agg(F.min("hops").alias("hops"))
    return shortest.where(col("hops") <= limit)


def _breadth_first_search(
    seeds: DataFrame, memberships: DataFrame, limit: int
) -> DataFrame:
    """Run a BFS from all ``(start, node)`` seeds at once, traversing shared junctions."""
    visited = seeds.withColumn("hops", lit(0))
    memberships = prevent_broadcast(memberships)
    for hops in range(limit):
        junctions = visited.where(col("hops") == hops).join(memberships, "node")
        neighbours = (
            junctions.select("start", "junction")
            .distinct()
            .join(memberships, "junction")
        )
        visited = visited.union(neighbours.select("start", "node", lit(hops + 1)))
        visited = stage(
            visited.groupBy("start", "node").agg(F.min("hops").alias("hops"))
        )
    return visited


def _contract_links(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges. All tasks choose roots by the same seeded hash."""
    chunks = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not chunks:
        return
    node_ids = np.concatenate(chunks, axis=1).ravel()
    hashes = node_ids.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**63, size=2, dtype=np.uint64
    ):
        hashes = (hashes ^ hashes >> 32) * (multiplier | 1)
    _, first_index, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(first_index))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        {"node": node_ids[first_index], "component": node_ids[first_index[parent]]}
    )


def _propagate_partition(
    batches: Iterator[pa.RecordBatch], step: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    finalized = {}
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, incoming_edges in groupby(rows, itemgetter("name")):
        for index, edge in enumerate(incoming_edges):
            if not (edge["source_final"] or edge["source_name"] in finalized):
                break
            if index == 0:
                value = edge["value"]
            source_value = finalized.get(edge["source_name"], edge["source_value"])
            value = step(value, source_value, edge["weight"])
        else:
            finalized[name] = value
    columns = [list(finalized), list(finalized.values()), [True] * len(finalized)]
    yield from pa.table(columns, schema=schema).to_batches(max_chunksize=1_000)
