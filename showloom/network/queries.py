"""Network jobs over a folder's casting bridge. Ids missing from other tables are still included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showloom.network import circles, costars, reach, suggestions
from showloom.sources.folder import TableFolder


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return costars.get_distinct_credits(TableFolder(spark, data_dir)["rt_show_casting"])


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs who appeared together more than once, with their Jaccard similarity."""
    return costars.find_frequent_costars(_read_credits(spark, data_dir))


def related_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related shows for each show, ranked by number of shared actors."""
    return costars.find_related_shows(_read_credits(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's connected component, labelled by its smallest actor id."""
    return reach.find_actor_components(_read_credits(spark, data_dir))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's degrees of separation from the actor with the most shows."""
    return reach.degrees_of_separation(_read_credits(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's PageRank centrality, which credit counts alone do not capture."""
    return reach.influence(_read_credits(spark, data_dir))


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's co-star community, labelled by its smallest actor id, and its size."""
    _, actor_labels = circles.detect_communities(_read_credits(spark, data_dir))
    members = actor_labels.select("actor_id", "circle").toDF("actor_id", "community")
    return reach.label_by_min_actor_id(members, "community")


def suggest_actors_for_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten actors that each director has not cast yet, ranked by likelihood."""
    director_bridge = TableFolder(spark, data_dir)["rt_show_directors"]
    return suggestions.suggest_actors(_read_credits(spark, data_dir), director_bridge)
