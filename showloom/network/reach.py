"""Connected components, shortest-path distances and PageRank for the actor network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.graphs import with_connected_components
from showloom.operators.joins import (
    join_aggregate,
    measure_key_distributions,
    skew_join,
    with_group_aggregates,
)
from showloom.sources.scratch import materialize, materialize_with_count

# Number of BFS steps per query (one pass), and number of passes before their results are compacted.
STEPS_PER_PASS = 4
PASSES_PER_MERGE = 8

# Number of PageRank iterations between checkpoints.
PASSES_PER_CHECKPOINT = 4


def label_by_min_actor_id(actors: DataFrame, label_column: str) -> DataFrame:
    """Replace an arbitrary group label with the group's smallest actor id, and add its size."""
    aggregates = {
        f"{label_column}_id": F.min("actor_id"),
        f"{label_column}_size": F.count("*"),
    }
    return with_group_aggregates(
        materialize(actors, label_column), label_column, **aggregates
    ).drop(label_column)


def find_actor_components(credits: DataFrame) -> DataFrame:
    """Find each actor's connected component in the co-star graph.

    Linking each cast to one of its members gives the same connectivity as linking all its pairs.
    """
    with_lead = materialize(
        with_group_aggregates(credits, "show_id", lead=F.min("actor_id")), "casts"
    )
    edges = with_lead.select("actor_id", "lead").toDF("a", "b")
    actors = with_connected_components(
        with_lead.select("actor_id").distinct(), "actor_id", edges
    )
    return label_by_min_actor_id(actors, "component")


def _min_distances(distances: DataFrame, node_column: str) -> DataFrame:
    return distances.groupBy(node_column).agg(F.min("distance").alias("distance"))


def _expand_frontier(credits: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the ``distance`` of every actor in the frontier or reachable from it in one pass."""
    reached = frontier
    for _ in range(STEPS_PER_PASS):
        shows = _min_distances(skew_join(credits, reached, "actor_id"), "show_id")
        costars = skew_join(credits, shows, "show_id").selectExpr(
            "actor_id", "distance + 1"
        )
        reached = _min_distances(frontier.union(costars), "actor_id")
    return reached


def degrees_of_separation(credits: DataFrame) -> DataFrame:
    """Return each actor's shortest distance from the most credited actor, or null if unreachable.

    Uses breadth-first search. Each pass runs several steps in one query, so Spark shuffles the
    credits once by actor and once by show and reuses both exchanges. Credits of visited actors
    behind the frontier are pruned, so later passes read only the unexplored part of the graph.
    """
    credits = materialize(credits.select("show_id", "actor_id"), "credits")
    actors = deduplicate_with_counts(credits.select("actor_id"))
    source = actors.orderBy(F.desc("copies"), "actor_id").limit(1)
    frontier, frontier_size = materialize_with_count(
        source.selectExpr("actor_id", "0 distance"), "reached"
    )
    pass_results, depth = [frontier], 0
    while frontier_size:
        depth += STEPS_PER_PASS
        is_frontier = F.col("distance") == depth
        reached, frontier_size = materialize_with_count(
            _expand_frontier(credits, frontier), "reached", is_frontier
        )
        pass_results.append(reached)
        if len(pass_results) > PASSES_PER_MERGE:
            pass_results = [materialize(union_all(pass_results), "reached")]
        if frontier_size:
            frontier = reached.filter(is_frontier)
            visited = reached.filter(~is_frontier)
            credits = materialize(
                skew_join(credits, visited, "actor_id", "left_anti"), "credits"
            )
    return _min_distances(union_all([actors, *pass_results]), "actor_id")


def influence(credits: DataFrame, passes: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each actor's PageRank ``score`` in the bipartite show-actor graph. Scores sum to 1.

    In each iteration, actors split their score evenly among their shows, and shows split their
    total evenly among their cast. Several iterations run as one query, so Spark shuffles the
    credits once by actor and once by show and reuses both exchanges.
    """
    credits = materialize(credits.select("show_id", "actor_id"), "credits")
    show_stats, actor_stats = measure_key_distributions(
        credits, ["show_id", "actor_id"]
    )
    uniform_score = 1 / max(actor_stats.keys, 1)
    incoming, score = credits, F.lit(uniform_score)
    for iteration in range(passes):
        outgoing = incoming.groupBy("actor_id").agg(
            (score / F.count("*")).alias("share")
        )
        if iteration and iteration % PASSES_PER_CHECKPOINT == 0:
            outgoing = materialize(outgoing, "shares")
        by_show = join_aggregate(credits, outgoing, actor_stats).groupBy("show_id")
        incoming = join_aggregate(
            credits, by_show.agg(F.avg("share").alias("share")), show_stats
        )
        score = (1 - damping) * uniform_score + damping * F.sum("share")
    return incoming.groupBy("actor_id").agg(score.alias("score"))
