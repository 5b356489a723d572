"""Entry points that run each report against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showloom.reports import genres, people, trends
from showloom.sources.folder import TableFolder
from showloom.staging.titles import current_titles


def _read_current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_titles(TableFolder(spark, data_dir)["raw_titles"])


def genre_calendar_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in releases per genre, treating missing years as zero."""
    return trends.calendar_year_changes(TableFolder(spark, data_dir))


def movie_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie duration quartiles and outlier counts per rating."""
    return trends.duration_distribution(TableFolder(spark, data_dir)["shows"])


def series_seasons_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season statistics per rating for series, which the movie reports exclude."""
    return trends.series_lengths(TableFolder(spark, data_dir)["shows"])


def monthly_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shows added per month and type, with running and trailing 12-month totals."""
    return trends.monthly_growth(TableFolder(spark, data_dir)["shows"])


def approx_age_when_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 age of titles when added to the catalogue, per country."""
    return trends.age_when_added(_read_current_titles(spark, data_dir))


def top_actors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five actors with the most shows in each country."""
    return people.top_actors_by_country(TableFolder(spark, data_dir))


def director_actor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-actor pairs who have worked together more than once."""
    return people.find_partnerships(TableFolder(spark, data_dir))


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's career span, longest streak of active years and longest break."""
    return people.summarize_careers(TableFolder(spark, data_dir))


def people_in_both_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who both direct and act, and how often they direct themselves."""
    return people.directing_actors(TableFolder(spark, data_dir))


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre association rules for the current titles, with confidence and lift."""
    return genres.association_rules(_read_current_titles(spark, data_dir))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct actor count per genre and release year, with totals."""
    return genres.estimate_distinct_actors(_read_current_titles(spark, data_dir))
