"""Entry points that run the streaming jobs to completion on a replay of a directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showloom.model import SCHEMAS
from showloom.sources.folder import TableFolder
from showloom.sources.store import Store
from showloom.streaming.feeds import replay
from showloom.streaming.intake import CleanTitles, DeduplicateDeliveries, StageRecords
from showloom.streaming.monitors import DailyQuality, UnknownNames
from showloom.streaming.upkeep import (
    CountGenreYears,
    MaintainCasting,
    UpsertShows,
    resolve_cast_names,
)


def _replay_table(
    spark: SparkSession, data_dir: str, table: str = "raw_titles"
) -> DataFrame:
    return replay(spark, TableFolder(spark, data_dir).path(table), SCHEMAS[table])


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming CSV records and return accepted, quarantined and skipped counts per file."""
    job = StageRecords(Store.scratch(spark, "staging"))
    return job.catch_up(_replay_table(spark, data_dir, "csv_records"))["file_audit"]


def stream_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming documents, quarantine incomplete ones and return the clean table."""
    job = CleanTitles(Store.scratch(spark, "clean-titles"))
    return job.catch_up(_replay_table(spark, data_dir))["clean_titles"]


def stream_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries, regardless of how often or how late the source resends them."""
    job = DeduplicateDeliveries(Store.scratch(spark, "deliveries"))
    return job.catch_up(_replay_table(spark, data_dir))["deliveries"]


def stream_upsert_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert title versions, which may arrive out of order, and return the ``shows`` table."""
    job = UpsertShows(Store.scratch(spark, "shows"))
    return job.catch_up(_replay_table(spark, data_dir))["shows"]


def stream_maintain_casting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current title's actors with the surrogate keys assigned on first arrival."""
    job = MaintainCasting(Store.scratch(spark, "casting"))
    return resolve_cast_names(job.catch_up(_replay_table(spark, data_dir)))


def stream_genre_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count current titles per genre and release year as titles arrive or change."""
    job = CountGenreYears(Store.scratch(spark, "genre-years"))
    return job.catch_up(_replay_table(spark, data_dir))["genre_year_counts"]


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's volume, completeness and lateness metrics per export day."""
    job = DailyQuality(Store.scratch(spark, "quality"))
    return job.catch_up(_replay_table(spark, data_dir))["daily_quality"]


def stream_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names in incoming documents that have no match in the warehouse dimensions."""
    job = UnknownNames(
        Store.scratch(spark, "unknown-names"), TableFolder(spark, data_dir)
    )
    return job.catch_up(_replay_table(spark, data_dir))["unknown_names"]
