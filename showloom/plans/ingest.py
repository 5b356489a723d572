"""Load source CSV records into the staging table without cleaning them.

The input is either ``csv_records``, a table with one record per row, or a folder of files that
``read_source_files`` converts to that format. ``parse_records`` validates both the same way.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.functions.csv_records import (
    is_well_formed,
    null_if_unknown,
    split_record,
    unquote,
)
from showloom.functions.numbers import whole_number
from showloom.model import SOURCE_NAMES, TITLE_FIELDS, TITLE_SCHEMA
from showloom.operators.constraints import SchemaMismatch
from showloom.operators.joins import skew_join
from showloom.operators.ordered import with_sequential_index
from showloom.sources.csv_files import POSITIONS_PER_FILE, read_record_texts
from showloom.sources.store import Store
from showloom.staging.titles import current_titles

log = logging.getLogger(__name__)

STAGING = "staging"
QUARANTINE = "quarantine"

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

HEADER_LINE = ",".join(SOURCE_NAMES.get(field, field) for field in TITLE_FIELDS)


class NothingToLoad(UserWarning):
    """Warning issued when the input contains no records."""


def read_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as ``csv_records``, with ids ordered by file name and position.

    Raises ``SchemaMismatch`` if a file does not start with the expected header.
    """
    text = F.col("record_text")
    position = F.col("position")
    records = read_record_texts(spark, folder, len(TITLE_FIELDS))
    first_header = F.min(F.when(text == HEADER_LINE, position))
    files = records.groupBy("file_name").agg(
        first_header.eqNullSafe(F.min(position)).alias("fits")
    )
    files = with_sequential_index(files, ["file_name"], "rank")
    if invalid_file := files.filter("NOT fits").first():
        raise SchemaMismatch(
            f"{invalid_file.file_name} does not start with {HEADER_LINE}"
        )
    return skew_join(records, files, "file_name").selectExpr(
        f"rank * {POSITIONS_PER_FILE} + position AS record_id",
        "file_name",
        "record_text",
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining it into every dependent filter."""
    return df.withColumn(name, F.explode(F.array(value)))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse a batch or stream of ``csv_records`` into the twelve fields of ``TITLE_SCHEMA``.

    Each record also gets a status in ``verdict``, and a ``reason`` if it is quarantined. Header
    lines and empty records are marked as skipped.
    """
    text = F.col("record_text")
    fields = F.col("fields")
    records = _with_column_evaluated_once(records, "fields", split_record(text))
    unquoted = F.transform(fields, unquote)
    records = _with_column_evaluated_once(
        records, "values", F.transform(unquoted, null_if_unknown)
    )
    values = {name: F.get("values", index) for index, name in enumerate(TITLE_FIELDS)}

    is_skipped = text.isin("", HEADER_LINE)
    year = values["release_year"]
    reason = (
        F.when(is_skipped, None)
        .when(~is_well_formed(text, fields), "bad_quote_or_line_break")
        .when(F.size(fields) != len(TITLE_FIELDS), "wrong_field_count")
        .when(year.isNotNull() & whole_number(year).isNull(), "bad_release_year")
    )
    status = (
        F.when(is_skipped, SKIPPED)
        .when(F.isnull("reason"), ACCEPTED)
        .otherwise(QUARANTINED)
    )
    return records.withColumn("reason", reason).select(
        "record_id",
        "file_name",
        "record_text",
        *(
            values[field.name].try_cast(field.dataType).alias(field.name)
            for field in TITLE_SCHEMA
        ),
        status.alias("verdict"),
        "reason",
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records for the staging table: ``record_id`` and the twelve fields."""
    return parsed.filter(F.col("verdict") == ACCEPTED).select(
        "record_id", *TITLE_FIELDS
    )


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their source file and rejection reason."""
    malformed = parsed.filter(F.col("verdict") == QUARANTINED)
    return malformed.select("record_id", "file_name", "record_text", "reason")


def has_staged_records(staging: Store) -> bool:
    """Return whether the store has a non-empty staging table."""
    staged = staging.current()
    return STAGING in staged and not staged[STAGING].isEmpty()


def staged_titles(staging: Store) -> DataFrame:
    """Return the current staged titles, keeping the highest ``record_id`` for each title."""
    return current_titles(staging.current()[STAGING], version=["record_id"])


def ingest(source: DataFrame | str, target: Store) -> bool:
    """Stage a ``csv_records`` DataFrame or a CSV folder, and return whether anything was written.

    The load is idempotent: it is skipped if the staging table already contains rows.
    """
    if has_staged_records(target):
        log.info("%s already holds staged titles; nothing is loaded", target.root)
        return False
    records = (
        source
        if isinstance(source, DataFrame)
        else read_source_files(target.spark, source)
    )
    parsed = parse_records(records)
    if parsed.filter(F.col("verdict") != SKIPPED).isEmpty():
        warnings.warn(
            "the source holds no records; nothing is staged",
            NothingToLoad,
            stacklevel=2,
        )
        return False
    target.publish(
        {STAGING: accepted_records(parsed), QUARANTINE: quarantined_records(parsed)}
    )
    return True
