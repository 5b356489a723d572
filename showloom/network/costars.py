"""Co-occurrence analysis: co-star pairs and shows with overlapping casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.operators.overlap import find_top_partners, find_cooccurring_pairs


def get_distinct_credits(bridge: DataFrame) -> DataFrame:
    """Return the casting bridge's distinct (show_id, actor_id) pairs with a non-null actor_id."""
    return bridge.select("show_id", "actor_id").dropna(subset="actor_id").distinct()


def find_frequent_costars(credits: DataFrame) -> DataFrame:
    """Find actor pairs with two or more shared shows; ``overlap`` is their Jaccard similarity."""
    pairs = find_cooccurring_pairs(credits.toDF("group", "member"))
    union_size = F.col("a_groups") + F.col("b_groups") - F.col("shared")
    scored = pairs.select("a", "b", "shared", F.col("shared") / union_size)
    return scored.toDF("actor_a", "actor_b", "shared_shows", "overlap")


def find_related_shows(credits: DataFrame, top_n: int = 5) -> DataFrame:
    """For each show, find the ``top_n`` others that share the most actors (at least two)."""
    top_matches = find_top_partners(credits.toDF("member", "group"), top_n)
    ranked = top_matches.select("member", "place", "partner", "shared")
    return ranked.toDF("show_id", "place", "related_show_id", "shared_actors")
