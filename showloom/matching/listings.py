"""Detection of duplicate listings and titles with nearly identical casts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.functions.lists import list_items
from showloom.functions.text import fold_case_and_spacing
from showloom.operators.joins import with_group_aggregates
from showloom.operators.overlap import find_similar_sets
from showloom.sources.scratch import materialize

CAST_SIMILARITY_THRESHOLD = Fraction(3, 5)

# Smaller casts overlap by chance too often to indicate related titles.
MIN_CAST_SIZE = 3


def find_duplicate_listings(titles: DataFrame) -> DataFrame:
    """Find titles with the same type, release year and name, and the id to keep in each group.

    Names are compared ignoring case and spacing. The earliest added listing is kept, with ties
    broken by the smallest id.
    """
    dedup_keys = ["show_type", "release_year", "title"]
    normalized = titles.withColumn("title", fold_case_and_spacing(F.col("title")))
    normalized = materialize(
        normalized.select("show_id", "date_added", *dedup_keys), "listings"
    )
    grouped = with_group_aggregates(
        normalized.filter(F.col("title") != ""),
        dedup_keys,
        keep_show_id=F.min(F.struct("date_added", "show_id"))["show_id"],
        group_size=F.count("*"),
    )
    return grouped.filter(F.col("group_size") > 1).select(
        "show_id", "keep_show_id", "group_size"
    )


def find_similar_casts(
    titles: DataFrame, threshold: Fraction = CAST_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all pairs of titles whose casts have a Jaccard similarity of at least ``threshold``."""
    casts = titles.select("show_id", list_items(F.col("cast_list"))).toDF("id", "items")
    pairs = find_similar_sets(casts.filter(F.size("items") >= MIN_CAST_SIZE), threshold)
    return pairs.toDF("show_a", "show_b", "similarity")
