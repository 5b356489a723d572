"""Normalization and fuzzy matching of people's names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.text import fold_case_and_spacing, strip_accents
from showloom.operators.edit_distance import one_edit_edges, one_edit_pairs
from showloom.operators.graphs import with_connected_components
from showloom.operators.joins import find_new_keys, with_group_aggregates
from showloom.sources.scratch import materialize


def count_mentions(documents: DataFrame, names: Column) -> DataFrame:
    """Count the documents containing each ``spelling``. ``names`` is an array of distinct names."""
    spellings = documents.select(F.explode(names).alias("spelling"))
    return spellings.groupBy("spelling").agg(F.count("*").alias("mentions"))


def _most_frequent_spelling() -> Column:
    return F.min(F.struct(-F.col("mentions"), "spelling"))["spelling"]


def with_preferred_spellings(mentions: DataFrame) -> DataFrame:
    """Add each name's most frequent variant, ignoring case, spacing, accents and Unicode form."""
    normalized = fold_case_and_spacing(strip_accents(F.col("spelling")))
    spellings = materialize(mentions.withColumn("person", normalized), "spellings")
    return with_group_aggregates(
        spellings, "person", preferred=_most_frequent_spelling()
    ).drop("person")


def cluster_spellings(mentions: DataFrame) -> DataFrame:
    """Add the ``usual_spelling`` and ``cluster_size`` of each spelling's cluster.

    Clusters are the connected components of lowercased spellings linked by an edit distance of 1.
    """
    spellings = materialize(
        mentions.withColumn("lowered", F.lower("spelling")), "spellings"
    )
    vertices = spellings.select("lowered").distinct()
    clustered = with_connected_components(
        spellings, "lowered", one_edit_edges(vertices)
    )
    return with_group_aggregates(
        materialize(clustered.drop("lowered"), "clusters"),
        "component",
        usual_spelling=_most_frequent_spelling(),
        cluster_size=F.count("*"),
    ).drop("component")


def find_likely_typos(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Find and count the known names at edit distance 1 from each unknown staged name.

    Both DataFrames must have a single column of names.
    """
    known = known.toDF("name").distinct()
    unknown = materialize(find_new_keys(staged.toDF("name"), known, "name"), "unknown")
    pairs = materialize(
        one_edit_pairs(unknown, known).toDF("staged_name", "known_name"), "typos"
    )
    return with_group_aggregates(pairs, "staged_name", candidates=F.count("*"))
