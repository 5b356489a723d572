"""Genre association rules and approximate distinct actor counts per genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.lists import list_items
from showloom.reports.business import roll_up_genres_and_years
from showloom.sources.scratch import materialize

# A sketch has 2^14 registers: a standard error of 0.8%, in at most 16 kB per group.
SKETCH_BITS = 14


def _extend_subsets(subsets: DataFrame) -> DataFrame:
    """Emit each ``subset`` as is, plus one extension for each remaining genre in ``later``."""
    subset = F.col("subset")
    remaining = F.col("later")

    def append_genre(genre: Column, index: Column) -> Column:
        return F.struct(
            F.array_append(subset, genre).alias("subset"),
            F.slice(remaining, index + 2, F.size(remaining)).alias("later"),
        )

    unextended = F.struct(subset, F.slice(remaining, 1, 0).alias("later"))
    extended = F.transform(remaining, append_genre)
    return subsets.select("titles", F.inline(F.array_append(extended, unextended)))


def association_rules(titles: DataFrame, inverse_min_support: int = 1000) -> DataFrame:
    """Mine association rules with one or two antecedent genres and a single consequent.

    A rule needs at least two titles and a support of at least ``1 / inverse_min_support``. Titles
    are first counted by genre list and infrequent genres are pruned, so itemsets are only generated
    from the frequent genres of each distinct list. The number of frequent genres is at most
    ``inverse_min_support`` times the average list length.
    """
    genre_lists = titles.select(
        F.sort_array(list_items(F.col("listed_in"))).alias("genres")
    )
    baskets = materialize(
        genre_lists.groupBy("genres").agg(F.count("*").alias("titles")), "baskets"
    )
    total = baskets.filter(F.size("genres") > 0).agg(F.sum("titles")).first()[0] or 0
    is_frequent = (F.col("titles") >= 2) & (
        F.col("titles") * inverse_min_support >= total
    )

    genres = (
        baskets.select(F.explode("genres").alias("then_genre"), "titles")
        .groupBy("then_genre")
        .agg(F.sum("titles").alias("titles"))
        .filter(is_frequent)
    )
    frequent_genres = genres.agg(F.collect_list("then_genre")).scalar()
    subsets = baskets.select(
        "titles",
        F.slice("genres", 1, 0).alias("subset"),
        F.array_intersect("genres", frequent_genres).alias("later"),
    )
    for _ in range(3):
        subsets = _extend_subsets(subsets)
    support = (
        subsets.groupBy("subset")
        .agg(F.sum("titles").alias("titles"))
        .filter(is_frequent)
    )

    rules = (
        support.filter(F.size("subset") > 1)
        .withColumn("then_genre", F.explode("subset"))
        .withColumn("given", F.array_remove("subset", F.col("then_genre")))
        .join(support.toDF("given", "given_titles"), "given")
        .join(genres.toDF("then_genre", "then_titles"), "then_genre")
    )
    confidence = F.col("titles") / F.col("given_titles")
    return rules.select(
        F.array_join("given", ",").alias("given_genres"),
        "then_genre",
        F.col("titles").alias("num_titles"),
        confidence.alias("confidence"),
        (confidence * total / F.col("then_titles")).alias("lift"),
    )


def estimate_distinct_actors(titles: DataFrame) -> DataFrame:
    """Estimate the number of distinct actors per genre and release year, per genre and in total.

    One HyperLogLog sketch is built per genre and year, and the rollups merge those sketches, so
    actor names are never shuffled.
    """
    title_genres = titles.select(
        F.explode(list_items(F.col("listed_in"))).alias("genres"),
        "release_year",
        "cast_list",
    )
    sketches = (
        title_genres.withColumn("actor", F.explode(list_items(F.col("cast_list"))))
        .groupBy("genres", "release_year")
        .agg(F.hll_sketch_agg(F.xxhash64("actor"), SKETCH_BITS).alias("actors"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("actors"))
    return roll_up_genres_and_years(sketches, estimate, "approx_actors")
