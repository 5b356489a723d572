"""Entry points for the staging jobs, which read ``raw_titles`` from a data directory."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.functions.keys import format_padded_key
from showloom.functions.missing import null_if_nan_marker
from showloom.model import DIRECTORS, SHOW_COLUMNS, TITLE_FIELDS
from showloom.operators.cleaning import TextTrimmer, clean_text
from showloom.operators.flatten import distinct_items, flatten_list
from showloom.operators.ordered import with_group_row_numbers
from showloom.sources.folder import TableFolder
from showloom.sources.store import Store
from showloom.staging import mending, profiling, titles, versions

DOMINANT_SHARE = 0.002


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["raw_titles"]


def preview_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema of the staged files and return the first five documents."""
    return profiling.preview(
        spark.read.parquet(TableFolder(spark, data_dir).path("raw_titles"))
    )


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders with nulls, remove line breaks and trim whitespace in all documents."""
    return clean_text(_read_documents(spark, data_dir).select("raw_id", *TITLE_FIELDS))


def trim_text_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim text fields using an ML pipeline stage that can precede model stages."""
    return PipelineModel([TextTrimmer()]).transform(_read_documents(spark, data_dir))


def parse_added_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's ``date_added``, distinguishing missing from invalid values."""
    return titles.read_added_dates(_read_documents(spark, data_dir))


def drop_incomplete_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned show columns of complete documents, without deduplicating versions."""
    return titles.clean_titles(_read_documents(spark, data_dir)).select(
        "raw_id", *SHOW_COLUMNS
    )


def quarantine_incomplete_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete and incomplete documents separately and return the rejection reasons."""
    target = Store.scratch(spark, "sorted-titles")
    quarantine = titles.quarantine_incomplete(_read_documents(spark, data_dir), target)[
        "quarantine"
    ]
    show_id = null_if_nan_marker("show_id").alias("show_id")
    return quarantine.select("raw_id", show_id, "missing_fields", "bad_date")


def distinct_raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents, returning the first occurrence of each and its number of copies."""
    return versions.deduplicate_documents(_read_documents(spark, data_dir))


def backfill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing fields in each title's latest document from earlier versions."""
    return versions.backfill(_read_documents(spark, data_dir))


def flatten_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct title listing into one row per genre."""
    listings = _read_documents(spark, data_dir).select(
        "show_id", "title", "release_year", "listed_in"
    )
    return flatten_list(listings, "listed_in", "genre")


def distinct_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct directors across all documents."""
    return distinct_items(_read_documents(spark, data_dir), "director", "director")


def ordinal_within_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each ``director`` value, ordered by ``raw_id``."""
    director = null_if_nan_marker("director").alias("director")
    documents = _read_documents(spark, data_dir).select("raw_id", director)
    numbered = with_group_row_numbers(documents, ["director"], ["raw_id"], "ordinal")
    return numbered.withColumn(
        "ordinal_key", format_padded_key(F.col("ordinal"), DIRECTORS.key_digits)
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the title history and return each version's validity period and changed fields."""
    history = versions.version_history(_read_documents(spark, data_dir))
    release = Store.scratch(spark, "history").publish({"title_history": history})
    return release["title_history"].drop(*versions.VALUE_FIELDS)


def catalog_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the title count per rating."""
    return versions.month_end_ratings(_read_documents(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's nulls, placeholders, blanks, cardinality, maximum length and mode."""
    return profiling.profile_fields(_read_documents(spark, data_dir))


def validate_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate non-missing values, returning one row per document and violated rule."""
    return profiling.find_rule_violations(_read_documents(spark, data_dir))


def mend_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and corrected values for repairable types, dates, ratings and durations."""
    return mending.preview_repairs(_read_documents(spark, data_dir))


def cleaning_loss_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure title loss from cleaning by type and release year, to detect bias in reports."""
    return profiling.cleaning_loss(_read_documents(spark, data_dir))


def approx_frequent_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cast names that appear in at least 0.2% of documents and may be placeholders."""
    frequent_actors = profiling.frequent_items(
        _read_documents(spark, data_dir), "cast_list", DOMINANT_SHARE
    )
    return frequent_actors.toDF("actor", "approx_rows")
