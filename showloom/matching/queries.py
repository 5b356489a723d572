"""Matching jobs that run on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.matching import linking, listings, names
from showloom.model import CASTING, DIRECTORS
from showloom.operators.flatten import distinct_items
from showloom.operators.joins import flag_matching
from showloom.sources.folder import TableFolder
from showloom.staging.titles import (
    current_titles,
    list_field_items,
    latest_documents,
    people,
)
from showloom.warehouse.links import with_name_lists


def unify_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every staged director or actor name to its most frequent spelling."""
    documents = TableFolder(spark, data_dir)["raw_titles"]
    return names.with_preferred_spellings(names.count_mentions(documents, people()))


def cluster_director_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged director names that are transitively linked by an edit distance of 1."""
    documents = TableFolder(spark, data_dir)["raw_titles"]
    return names.cluster_spellings(
        names.count_mentions(documents, list_field_items("director"))
    )


def match_misspelled_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stored actors at edit distance 1 from each unknown staged actor name."""
    tables = TableFolder(spark, data_dir)
    staged = distinct_items(tables["raw_titles"], "cast_list", "actor")
    return names.find_likely_typos(staged, tables["casting"].select("actor"))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current titles that are listed under multiple ids, and the id to keep."""
    return listings.find_duplicate_listings(
        current_titles(TableFolder(spark, data_dir)["raw_titles"])
    )


def approx_similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current titles with nearly the same cast, such as sequels and duplicates."""
    return listings.find_similar_casts(
        current_titles(TableFolder(spark, data_dir)["raw_titles"])
    )


def link_titles_across_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each staged title to its matching stored show without relying on ids."""
    tables = TableFolder(spark, data_dir)
    titles = latest_documents(tables["raw_titles"])
    stored = with_name_lists(tables["shows"], tables, (DIRECTORS, CASTING))
    links = linking.link_titles(
        titles.withColumn("people", people()),
        stored.withColumn(
            "people", F.concat(DIRECTORS.array_column, CASTING.array_column)
        ),
        one_per_id=True,
    )
    ids = flag_matching(
        titles.select("show_id"), tables["shows"], "show_id", "is_stored"
    )
    return ids.join(links, "show_id", "left")
