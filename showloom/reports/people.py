"""Reports on actors and directors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.model import CASTING, COUNTRIES, DIRECTORS, Tables
from showloom.operators.joins import matching, skew_join
from showloom.operators.overlap import find_cooccurring_pairs
from showloom.operators.ranking import top_per_group
from showloom.warehouse.links import (
    linked_names,
    names_by_dimension,
    show_names,
    show_names_with,
)


def top_actors_by_country(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the top actors per country by show count. Co-productions count for each country."""
    credits = skew_join(
        linked_names(tables, CASTING), show_names(tables, COUNTRIES), "show_id"
    )
    counts = credits.groupBy("country", "actor").agg(F.count("*").alias("num_shows"))
    ranked = top_per_group(counts, ["country"], [F.desc("num_shows"), "actor"], top_n)
    return ranked.select("country", "place", "actor", "num_shows")


def _longest_streak_and_gap(years: Column) -> Column:
    """Compute the longest consecutive ``streak`` and longest ``gap`` in a sorted array of years."""

    def make_state(last: Column, run: Column, streak: Column, gap: Column) -> Column:
        values = {"last": last, "run": run, "streak": streak, "gap": gap}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    def update_state(acc: Column, year: Column) -> Column:
        gap = year - acc["last"] - 1
        run = F.when(gap == 0, acc["run"] + 1).otherwise(1)
        return make_state(
            year, run, F.greatest(acc["streak"], run), F.greatest(acc["gap"], gap)
        )

    return F.aggregate(
        years, make_state(F.lit(None), F.lit(0), F.lit(0), F.lit(0)), update_state
    )


def summarize_careers(tables: Tables) -> DataFrame:
    """Return each actor's show count, first and last year, longest streak and longest break.

    Only distinct years are collected, so each actor's array stays small regardless of show count.
    """
    actors = (
        show_names_with(tables, CASTING, "release_year")
        .groupBy("actor")
        .agg(
            F.count_distinct("show_id").alias("num_shows"),
            F.sort_array(F.collect_set("release_year")).alias("years"),
        )
    )
    return actors.withColumn("runs", _longest_streak_and_gap(F.col("years"))).select(
        "actor",
        "num_shows",
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.size("years").cast("long").alias("active_years"),
        F.col("runs.streak").alias("longest_streak"),
        F.col("runs.gap").alias("longest_break"),
    )


def find_partnerships(tables: Tables) -> DataFrame:
    """Find director-actor pairs with two or more shows, and their share of the director's shows."""
    years = (
        tables["shows"]
        .groupBy("show_id")
        .agg(
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    credits = skew_join(
        names_by_dimension(tables, (DIRECTORS, CASTING)), years, "show_id"
    ).select(
        F.col("name").alias("member"),
        F.col("show_id").alias("group"),
        (F.col("dimension") == DIRECTORS.table).alias("directs"),
        "first_year",
        "last_year",
    )
    pairs = find_cooccurring_pairs(
        credits, side="directs", lowest=["first_year"], highest=["last_year"]
    )
    return pairs.select(
        F.col("a").alias("director"),
        F.col("b").alias("actor"),
        F.col("shared").alias("num_shows"),
        "first_year",
        "last_year",
        (F.col("shared") / F.col("a_groups")).alias("director_share"),
    )


def directing_actors(tables: Tables) -> DataFrame:
    """Return people who both direct and act, with directed, acted and self-directed show counts."""
    credits = matching(
        names_by_dimension(tables, (DIRECTORS, CASTING)), tables["shows"], "show_id"
    )
    is_director = F.col("dimension") == DIRECTORS.table
    roles = credits.groupBy(F.col("name").alias("person"), "show_id").agg(
        F.bool_or(is_director).alias("directs"), F.bool_or(~is_director).alias("acts")
    )
    return (
        roles.groupBy("person")
        .agg(
            F.count_if("directs").alias("directed"),
            F.count_if("acts").alias("acted"),
            F.count_if(F.col("directs") & F.col("acts")).alias("self_directed"),
        )
        .filter((F.col("directed") > 0) & (F.col("acted") > 0))
    )
