"""Detect communities of actors who mostly work with each other.

Every show starts in its own community (the ``circle`` column), and two steps alternate. In *label
propagation*, actors and then shows adopt the dominant community among their neighbours. That alone
converges to small fragments, so a *merge* step combines each community with its most strongly
connected neighbour. Both repeat until convergence. Ties are broken by hash for determinism.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.graphs import follow_pointers, relabel
from showloom.operators.joins import skew_join, with_group_aggregates
from showloom.operators.ranking import top_per_group
from showloom.sources.scratch import materialize, materialize_with_metrics

# Vote weights are integers so that their sums do not depend on the order of addition.
_FULL_VOTE_WEIGHT = 100_000


@dataclass(frozen=True)
class CommunityConfig:
    """Parameters for community detection.

    An actor's total vote weight is capped at that of ``regular_shows`` shows; otherwise prolific
    actors would pull everyone into one community. Two communities merge if the edge weight between
    them exceeds both the weight expected by chance and ``min_tie`` times the geometric mean of
    their volumes (total edge weights). The first threshold tests for modularity gain and drops as
    the catalogue grows; the second is independent of size. The algorithm has converged when the
    fraction of communities that merge in an iteration is at most ``settled_share``.
    """

    settled_share: float = 0.005
    regular_shows: int = 4
    min_tie: float = 0.025


def _select_top_community(
    votes: DataFrame, node_column: str, weight: Column
) -> DataFrame:
    """Return the ``circle`` with the most ``votes`` for each show or actor."""
    totals = votes.groupBy(node_column, "circle").agg(F.sum(weight).alias("votes"))
    return top_per_group(totals, [node_column], [F.desc("votes"), "circle"], 1).drop(
        "place"
    )


def _assign_actor_communities(credits: DataFrame, show_labels: DataFrame) -> DataFrame:
    return _select_top_community(
        skew_join(credits, show_labels, "show_id"), "actor_id", F.lit(1)
    )


def _propagate_labels(credits: DataFrame, show_labels: DataFrame) -> DataFrame:
    """Relabel each show by a weighted vote of its cast. Shows with no votes keep their label."""
    # Exclude single-show actors, who would only propagate that show's label back to it.
    multi_show_credits = credits.filter("shows > 1")
    votes = skew_join(
        multi_show_credits,
        _assign_actor_communities(multi_show_credits, show_labels),
        "actor_id",
    )
    new_labels = _select_top_community(
        union_all([votes, show_labels]), "show_id", F.zeroifnull("vote")
    )
    return new_labels.drop("votes")


def _compute_community_edges(credits: DataFrame, show_labels: DataFrame) -> DataFrame:
    """Sum the ``votes`` between shows in ``circle`` and actors in ``other``, in both directions."""
    # Single-show actors belong to their show's community, so pre-aggregate to reduce the shuffle.
    single_show_votes = (
        credits.filter("shows = 1").groupBy("show_id").agg(F.sum("vote").alias("vote"))
    )
    self_loops = single_show_votes.join(show_labels, "show_id").selectExpr(
        "circle", "circle AS other", "vote"
    )

    # An actor's weight is constant across shows, so one count gives both their community and edges.
    votes = skew_join(credits.filter("shows > 1"), show_labels, "show_id")
    vote_counts = deduplicate_with_counts(votes.select("actor_id", "vote", "circle"))
    actor_community = F.min(F.struct(-F.col("copies"), "circle"))["circle"]
    actor_edges = with_group_aggregates(vote_counts, "actor_id", other=actor_community)
    edges = union_all(
        [self_loops, actor_edges.selectExpr("circle", "other", "vote * copies AS vote")]
    )
    reverse_edge = F.struct(
        F.col("other").alias("circle"), F.col("circle").alias("other")
    )
    return (
        edges.select(
            F.inline(F.array(F.struct("circle", "other"), reverse_edge)), "vote"
        )
        .groupBy("circle", "other")
        .agg(F.sum("vote").alias("votes"))
    )


def _find_merge_targets(
    credits: DataFrame, show_labels: DataFrame, total_weight: int, min_strength: float
) -> DataFrame:
    """Map each ``circle`` to its most strongly linked larger ``other``; null if none qualifies."""
    edges = materialize(_compute_community_edges(credits, show_labels), "ties")
    volumes = edges.groupBy("circle").agg(F.sum("votes").alias("volume"))
    with_volumes = skew_join(
        skew_join(edges, volumes, "circle"), volumes.toDF("other", "larger"), "other"
    )
    mean_volume = F.sqrt("volume") * F.sqrt("larger")
    strength = F.col("votes") / mean_volume
    expected_strength = mean_volume / (2 * total_weight)
    is_target_larger = F.array("volume", "circle") < F.array("larger", "other")
    can_merge = (
        is_target_larger & (strength > min_strength) & (strength > expected_strength)
    )
    candidate = F.when(can_merge, F.struct((-strength).alias("looseness"), "other"))
    return with_volumes.groupBy("circle").agg(F.min(candidate)["other"].alias("other"))


def merge_communities(show_labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel each show by resolving the ``circle`` to ``other`` merges transitively."""
    roots = follow_pointers(merges.select("circle", "other").toDF("node", "target"))
    return relabel(show_labels, "circle", roots.select("node", "end"))


def detect_communities(
    credits: DataFrame, config: CommunityConfig = CommunityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return each show's ``circle``, and each actor's with their number of ``shows`` in it."""
    with_counts = with_group_aggregates(credits, "actor_id", shows=F.count("*"))
    weight = F.least(F.lit(1.0), config.regular_shows / F.col("shows"))
    credits, totals = materialize_with_metrics(
        with_counts.withColumn("vote", F.ceil(weight * _FULL_VOTE_WEIGHT)),
        "credits",
        votes=F.sum("vote"),
    )
    show_labels = (
        credits.select("show_id").distinct().withColumn("circle", F.xxhash64("show_id"))
    )
    converged = not totals["votes"]
    while not converged:
        show_labels = materialize(_propagate_labels(credits, show_labels), "circles")
        merges, counts = materialize_with_metrics(
            _find_merge_targets(credits, show_labels, totals["votes"], config.min_tie),
            "mergers",
            circles=F.count("*"),
            merging=F.count("other"),
        )
        if counts["merging"]:
            show_labels = materialize(
                merge_communities(show_labels, merges.dropna()), "circles"
            )
        converged = counts["merging"] <= config.settled_share * counts["circles"]
    return show_labels, _assign_actor_communities(
        credits, show_labels
    ).withColumnRenamed("votes", "shows")
