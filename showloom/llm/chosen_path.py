"""Tree construction for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples 1/threshold MinHash functions on average and has one child per resulting token.
Two sets at the threshold therefore share one child in expectation, and less similar pairs share
fewer, so only similar sets keep colliding at deeper levels. A small node becomes a leaf, whose
members are compared exhaustively. Independent trees are added until the false-negative probability
is low enough for the depths reached.

Branching never splits a large cluster of near-duplicates. So if an oversized node holds over half
of its parent's load, its most central member, the pivot, is compared with all the others. Members
that match the pivot are already connected and need no pairwise comparison; the few unmatched
members are compared with them in leaf-sized tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.llm.rows import join_with_prefilter
from showloom.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from showloom.operators.frames import union_all
from showloom.operators.joins import flag_matching, skew_join, with_group_aggregates
from showloom.sources.scratch import materialize, materialize_with_metrics

# Depth assumed when planning the initial trees. More trees are added if they turn out deeper.
EXPECTED_DEPTH = 3


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Similarity criteria and the target recall for pairs exactly at the threshold.

    ``node_limit`` bounds the work per task without affecting results: a node is a leaf if its
    member count, plus one per thousand shingles, does not exceed the limit.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    node_limit: int = 2000
    seed: int = 0

    def __post_init__(self):
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.1 to 1, and recall between 0 and 1"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of matching sketch positions for a pair at the threshold."""
        matches = np.arange(SKETCH_TOKENS + 1)
        coeffs = np.array([float(math.comb(SKETCH_TOKENS, count)) for count in matches])
        return (
            coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (SKETCH_TOKENS - matches)
        )

    def least_agreement(self) -> int:
        """Return the minimum number of sketch matches required to compare a pair's full sets."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def miss_chance(self, depths: Iterable[int]) -> float:
        """Return the probability that trees of these depths all miss a pair at the threshold."""
        similarity = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_miss = np.ones_like(similarity)
        for depth in depths:
            p_tree_miss = np.zeros_like(similarity)
            for _ in range(depth):
                p_branch_miss = 1 - similarity * (1 - p_tree_miss)
                p_tree_miss = p_branch_miss**branches * (
                    1 - p_extra_branch + p_extra_branch * p_branch_miss
                )
            p_miss *= p_tree_miss
        p_miss[: self.least_agreement()] = 1
        return float(self._agreement_odds()[1:] @ p_miss[1:])

    def trees_to_add(self, depths: list[int]) -> int:
        """Return how many more trees the target recall requires, given the existing depths."""
        planned_depth = max(depths, default=EXPECTED_DEPTH)
        num_new_trees = 0
        while (
            self.miss_chance(depths + [planned_depth] * num_new_trees) > 1 - self.recall
        ):
            num_new_trees += 1
        return num_new_trees


@dataclass
class ChosenPathForest:
    """Chosen-path trees over a table of sets, each with a ``set`` key, ``tokens`` and ``weight``.

    ``confirm`` verifies candidate groups of sorted ``members`` and returns edges ``a`` < ``b`` that
    connect the similar sets within each group.
    """

    sets: DataFrame
    search: SimilaritySearchConfig
    confirm: Callable[[DataFrame], DataFrame]
    depths: list[int] = field(default_factory=list)
    leaves: list[DataFrame] = field(default_factory=list)
    pivot_links: list[DataFrame] = field(default_factory=list)

    def links(self) -> DataFrame:
        """Return edges with the same connected components as all similar pairs the trees find."""
        while num_new_trees := self.search.trees_to_add(self.depths):
            self.depths += [1] * num_new_trees
            self._grow(len(self.depths) - num_new_trees, len(self.depths) - 1)
        members = F.sort_array(F.collect_list("set")).alias("members")
        groups = union_all(self.leaves).groupBy("node").agg(members).drop("node")
        return union_all([*self.pivot_links, self.confirm(groups)])

    def _grow(self, first_tree: int, last_tree: int) -> None:
        trees = F.explode(F.sequence(F.lit(first_tree), F.lit(last_tree)))
        root = F.xxhash64(F.lit(self.search.seed), "tree")
        nodes = self.sets.withColumn("tree", trees).withColumn("node", root)
        nodes = nodes.withColumn("load", F.lit(math.inf))
        is_oversized = F.col("load") > self.search.node_limit
        needs_pivot = is_oversized & (2 * F.col("load") > F.col("parent_load"))
        is_splittable = is_oversized & ~needs_pivot
        while True:
            children, metrics = materialize_with_metrics(
                self._children(nodes),
                "nodes",
                crowded=F.count_if(is_oversized),
                stubborn=F.count_if(needs_pivot),
                trees=F.collect_set(F.when(is_splittable, F.col("tree"))),
            )
            self.leaves.append(children.filter(~is_oversized).select("node", "set"))
            frontier = [children.filter(is_splittable)]
            active_trees = set(metrics["trees"])
            if metrics["stubborn"]:
                unresolved, unresolved_trees = self._settle(
                    children.filter(needs_pivot)
                )
                frontier.append(unresolved)
                active_trees.update(unresolved_trees)
            if not active_trees:
                return
            for tree in active_trees:
                self.depths[tree] += 1
            members = union_all(frontier).select("tree", "node", "load", "set")
            nodes = join_with_prefilter(members, self.sets, "set", metrics["crowded"])

    def _children(self, nodes: DataFrame) -> DataFrame:
        """Return the members of child nodes with at least two sets, with each child's ``load``."""
        uniform = F.pmod(F.xxhash64("node"), 2**20) / 2**20
        branches = F.sequence(F.lit(1), F.floor(uniform + 1 / self.search.threshold))
        position = F.pmod(F.xxhash64("node", "branch"), SKETCH_TOKENS).cast("int")
        token = F.substring("tokens", position * TOKEN_BYTES + 1, TOKEN_BYTES)
        child = F.xxhash64(
            "node", "branch", token, F.substring("sketch", position + 1, 1)
        )
        children = nodes.withColumn("branch", F.explode(branches)).select(
            "tree",
            child.alias("node"),
            F.col("load").alias("parent_load"),
            "set",
            "weight",
        )
        sizes = children.groupBy("node").agg(
            F.count("*").alias("n"), F.sum("weight").alias("load")
        )
        return skew_join(children, sizes.filter("n > 1").drop("n"), "node")

    def _settle(self, oversized: DataFrame) -> tuple[DataFrame, list[int]]:
        """Compare members with their node's pivot and tile the remaining comparisons.

        Return the members that need further splitting and the indices of their trees.
        """
        with_node_counts = with_group_aggregates(oversized, "set", reach=F.count("*"))
        pivots = with_node_counts.groupBy("node").agg(
            F.max(F.struct("reach", "set"))["set"].alias("pivot")
        )
        pair_cols = {"a": F.least("set", "pivot"), "b": F.greatest("set", "pivot")}
        candidates = (
            skew_join(oversized, pivots, "node").withColumns(pair_cols).filter("a != b")
        )
        candidates = materialize(candidates.drop("parent_load", "pivot"), "nodes")
        edges = self.confirm(candidates.select(F.array("a", "b").alias("members")))
        self.pivot_links.append(edges)

        is_linked = F.col("linked")
        half_limit = self.search.node_limit / 2
        with_weights = with_group_aggregates(
            flag_matching(candidates, edges, ["a", "b"], "linked").drop("a", "b"),
            "node",
            tied=F.sum(F.when(is_linked, F.col("weight"))),
            loose=F.sum(F.when(~is_linked, F.col("weight"))),
        )
        needs_split = F.col("loose") > half_limit
        remaining, metrics = materialize_with_metrics(
            with_weights.filter("loose > 0"),
            "nodes",
            trees=F.collect_set(F.when(needs_split, F.col("tree"))),
        )
        num_tiles = F.greatest(F.ceil(F.col("tied") / half_limit), F.lit(1))
        hashed_tile = F.when(is_linked, F.array(F.pmod(F.xxhash64("set"), num_tiles)))
        tile = F.explode(hashed_tile.otherwise(F.sequence(F.lit(0), num_tiles - 1)))
        tiled = remaining.filter(~needs_split).withColumn("tile", tile)
        self.leaves.append(
            tiled.select(F.xxhash64("node", "tile").alias("node"), "set")
        )
        return remaining.filter(needs_split), metrics["trees"]
