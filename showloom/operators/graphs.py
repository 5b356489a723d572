"""Iterative graph algorithms implemented as joins.

Every iteration is materialized to the shared checkpoint directory, so query plans stay short and
losing an executor costs at most the current iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.operators.frames import union_all
from showloom.operators.joins import skew_join
from showloom.sources.scratch import materialize_with_count

# Number of Arrow batches a task holds in memory at once: a million edges at Spark's batch size.
BATCHES_PER_BLOCK = 100
EDGES_PER_BLOCK = 1_000_000


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` pointers from each ``node`` and return its path's ``end`` and ``hops``.

    Each node has at most one pointer. Both results are null if its path enters a cycle. Pointer
    jumping doubles the distance covered per iteration, so the iteration count is logarithmic in the
    longest path. Once an iteration resolves no paths, all remaining paths lead into cycles.
    """
    initial_paths = pointers.selectExpr(
        "node", "target", "1L AS hops", "false AS ended"
    )
    pending, pending_count = materialize_with_count(initial_paths, "paths")
    resolved: list[DataFrame] = []
    while pending_count:
        successors = union_all([pending, *resolved]).toDF(
            "target", "next", "next_hops", "next_ended"
        )
        extended = skew_join(pending, successors, "target", "left").selectExpr(
            "node",
            "coalesce(next, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths, resolved_count = materialize_with_count(
            extended, "paths", F.col("ended")
        )
        resolved.append(paths.filter("ended"))
        pending = paths.filter("NOT ended")
        pending_count = pending_count - resolved_count if resolved_count else 0
    return union_all([pending, *resolved]).select(
        "node",
        F.when(F.col("ended"), F.col("target")).alias("end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def relabel(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_column`` with its label, if it has one."""
    labelled = skew_join(df, labels.toDF(node_column, "_label"), node_column, "left")
    return labelled.withColumn(node_column, F.coalesce("_label", node_column)).select(
        df.columns
    )


def _random_priority(node_column: str, seed: int) -> Column:
    """Hash a node to its priority for one iteration. Nodes merge into the lowest-valued neighbour."""
    return F.xxhash64(F.lit(seed), node_column)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return canonical_edges.toDF("a", "b").distinct()


def _contract_local_components(
    edges: DataFrame, seed: int, max_edges: int | None
) -> DataFrame:
    """Simplify the edges and contract each task's local components, preserving connectivity.

    Each task processes its edges in bounded blocks and links every node directly to the node with
    the lowest priority in its component of the block. Full blocks contract better, so the edges are
    coalesced to the number of partitions that ``max_edges`` would fill. The UDF is nested so that
    it is pickled by value and executors do not need this package installed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in ("a", "b") for batch in block]
            )
            priorities = [
                batch[side].to_numpy()
                for side in ("a_draw", "b_draw")
                for batch in block
            ]
            sort_order = np.argsort(np.concatenate(priorities))
            encoded = endpoints.take(sort_order).dictionary_encode()
            codes = np.empty(len(endpoints), dtype=np.int64)
            codes[sort_order] = encoded.indices.to_numpy()
            (a, b), nodes = np.split(codes, 2), encoded.dictionary

            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(root[leaves])], ["a", "b"]
            )

    simplified = _simplify_edges(edges)
    if max_edges:
        simplified = simplified.coalesce(math.ceil(max_edges / EDGES_PER_BLOCK))
    with_priorities = simplified.withColumns(
        {"a_draw": _random_priority("a", seed), "b_draw": _random_priority("b", seed)}
    )
    return with_priorities.mapInArrow(contract_partition, simplified.schema)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the lowest priority among itself and its neighbours."""
    a, b = (
        F.struct(_random_priority(side, seed).alias("draw"), F.col(side).alias("node"))
        for side in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def with_connected_components(
    nodes: DataFrame, node_column: str, edges: DataFrame, jvm_only: bool = False
) -> DataFrame:
    """Add ``component``, a label shared by all nodes connected by the edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into a
    pseudo-randomly chosen neighbour, which shrinks the graph by an expected constant factor per
    iteration. The iteration count is therefore logarithmic in the number of nodes, even on long
    chains. Each label is an arbitrary node of its component. ``jvm_only`` skips the task-local
    contraction in Python, at the cost of more iterations.
    """
    contractions: list[DataFrame] = []

    def reduce_and_materialize(
        edges: DataFrame, max_edges: int | None = None
    ) -> tuple[DataFrame, int]:
        reduced = (
            _simplify_edges(edges)
            if jvm_only
            else _contract_local_components(edges, len(contractions), max_edges)
        )
        return materialize_with_count(reduced, "edges")

    edges, edge_count = reduce_and_materialize(edges)
    while edge_count:
        representatives = _select_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        edges, edge_count = reduce_and_materialize(
            relabel(relabel(edges, "a", representatives), "b", representatives),
            edge_count,
        )

    # Compose the mappings from the smallest graph to the largest so that each is joined only once.
    levels = [nodes.withColumn("component", F.col(node_column)), *contractions]
    labels = levels.pop()
    for level in reversed(levels):
        labels = relabel(level, "component", labels)
    return labels
