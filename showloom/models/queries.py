"""Jobs that train and apply the models on the latest staged document of each title in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showloom.models import gaps, themes
from showloom.sources.folder import TableFolder
from showloom.staging.titles import latest_documents


def _read_latest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_documents(TableFolder(spark, data_dir)["raw_titles"])


def predict_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every title, so unrated titles can be imputed rather than dropped."""
    return gaps.predict_ratings(_read_latest_titles(spark, data_dir))


def predict_movie_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every movie's running time, to impute missing or unparseable durations."""
    return gaps.predict_minutes(_read_latest_titles(spark, data_dir))


def predict_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every title's main country from its directors and actors."""
    return gaps.predict_countries(_read_latest_titles(spark, data_dir))


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three genres for every title from its text, to complete or validate its listing."""
    return gaps.predict_genres(_read_latest_titles(spark, data_dir))


def cluster_titles_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into themes based on their descriptions, without using genres."""
    return themes.find_themes(_read_latest_titles(spark, data_dir))
