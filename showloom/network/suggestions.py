"""Recommend actors that a director has not cast yet but is likely to.

Candidates come from *pools*: the communities of the director's earlier shows, and the whole
catalogue. Within a pool, an actor's likelihood is their share of its shows. A pool's ranking is the
same for all directors, so only its top N actors, plus one for each that a director has already
cast, can be recommended. This finds the overall top N without cross joining directors and actors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.network.circles import detect_communities
from showloom.operators.flatten import explode_range
from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.joins import skew_join, with_group_aggregates
from showloom.operators.ordered import with_group_row_numbers
from showloom.operators.ranking import top_per_group
from showloom.sources.scratch import materialize

# Sentinel label for the whole catalogue. Real communities are labelled by 64-bit hashes.
_GLOBAL_POOL_ID = 0


def _with_global_pool(df: DataFrame) -> DataFrame:
    return df.withColumn("circle", F.lit(_GLOBAL_POOL_ID))


def _rank_pool_actors(
    credits: DataFrame, show_labels: DataFrame, actor_labels: DataFrame
) -> DataFrame:
    """Return each pool's actors with their ``rank`` in it and their ``share`` of its shows."""
    global_pool = _with_global_pool(
        deduplicate_with_counts(credits.select("actor_id"), "shows")
    )
    members = union_all([actor_labels, global_pool]).withColumn(
        "fewer", -F.col("shows")
    )
    ranked = with_group_row_numbers(members, ["circle"], ["fewer", "actor_id"], "rank")
    pool_sizes = deduplicate_with_counts(
        union_all([show_labels, _with_global_pool(show_labels)]).select("circle"),
        "pool_shows",
    )
    return skew_join(ranked, pool_sizes, "circle").selectExpr(
        "circle", "rank", "actor_id", "shows / pool_shows AS share"
    )


def _compute_pool_affinities(
    director_shows: DataFrame, show_labels: DataFrame, community_weight: float
) -> DataFrame:
    """Compute the probability (``leaning``) that each director casts a role from each pool."""
    with_counts = with_group_aggregates(
        director_shows, "director_id", made=F.count("*")
    )
    community_affinities = (
        skew_join(with_counts, show_labels, "show_id")
        .groupBy("director_id", "circle")
        .agg((community_weight * F.count("*") / F.max("made")).alias("leaning"))
    )
    directors = _with_global_pool(director_shows.select("director_id").distinct())
    return union_all(
        [
            community_affinities,
            directors.withColumn("leaning", F.lit(1 - community_weight)),
        ]
    )


def suggest_actors(
    credits: DataFrame,
    director_bridge: DataFrame,
    top_n: int = 10,
    community_weight: float = 0.35,
) -> DataFrame:
    """Recommend the ``top_n`` actors that each director is likeliest to cast for the first time.

    ``community_weight`` is the probability that a role is cast from one of the director's
    communities. An actor's ``score`` is their highest across all pools.
    """
    credits = materialize(credits, "credits")
    show_labels, actor_labels = detect_communities(credits)
    pools = materialize(_rank_pool_actors(credits, show_labels, actor_labels), "pools")
    director_shows = (
        director_bridge.select("show_id", "director_id").dropna().distinct()
    )
    already_cast = (
        skew_join(director_shows, credits, "show_id")
        .select("director_id", "actor_id")
        .distinct()
    )

    excluded_ranks = skew_join(already_cast, pools, "actor_id")
    # Extra candidates are only needed if the director has already cast one of the pool's top N.
    extra_count = F.when(F.min("rank") <= top_n, F.count("rank")).otherwise(0)
    candidate_limits = (
        union_all(
            [
                _compute_pool_affinities(director_shows, show_labels, community_weight),
                excluded_ranks,
            ]
        )
        .groupBy("director_id", "circle")
        .agg(F.max("leaning").alias("leaning"), (extra_count + top_n).alias("depth"))
        .dropna(subset="leaning")
    )
    scores = (
        skew_join(
            explode_range(candidate_limits, "depth", "rank"),
            pools.hint("merge"),
            ["circle", "rank"],
        )
        .groupBy("director_id", "actor_id")
        .agg(F.max(F.col("leaning") * F.col("share")).alias("score"))
        .join(already_cast, ["director_id", "actor_id"], "left_anti")
    )
    top_actors = top_per_group(
        scores, ["director_id"], [F.desc("score"), "actor_id"], top_n
    )
    return top_actors.select("director_id", "place", "actor_id", "score")
