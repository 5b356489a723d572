"""Transform staged documents into clean titles.

Staging holds one document per delivery of a title version. A document is *complete* if none of its
twelve fields is missing and its ``date_added`` can be parsed. A title's *current* version is its
latest complete document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.dates import parse_added_date
from showloom.functions.lists import list_items, matching_condition_names
from showloom.functions.missing import is_missing, null_if_nan_marker
from showloom.functions.text import single_line
from showloom.model import DIMENSIONS, TITLE_FIELDS, VERSION_ORDER, Dimension
from showloom.operators.cleaning import markers_to_null, trim_text
from showloom.operators.ranking import latest_per_key
from showloom.sources.store import Release, Store


def is_complete() -> Column:
    """Return whether a document has all twelve fields and a valid ``date_added``. Never null."""
    return (
        ~is_missing(*TITLE_FIELDS) & parse_added_date(F.col("date_added")).isNotNull()
    )


def list_field_items(field: str) -> Column:
    """Split a staged list field into an array, or return null if the field is missing."""
    return list_items(null_if_nan_marker(field))


def people() -> Column:
    """Return an array of the distinct directors and actors in a staged document."""
    return list_items(
        F.concat_ws(
            ",", null_if_nan_marker("director"), null_if_nan_marker("cast_list")
        )
    )


def filter_with_show_id(documents: DataFrame) -> DataFrame:
    """Drop documents with a missing ``show_id`` and trim the remaining IDs."""
    return documents.filter(~is_missing("show_id")).withColumn(
        "show_id", F.trim("show_id")
    )


def tidy(documents: DataFrame) -> DataFrame:
    """Collapse descriptions to a single line, parse ``date_added`` and trim all text fields."""
    normalized_columns = {
        "description": single_line(F.col("description")),
        "date_added": parse_added_date(F.col("date_added")),
    }
    return trim_text(documents.withColumns(normalized_columns))


def clean_titles(documents: DataFrame) -> DataFrame:
    """Filter to complete documents and normalize them, keeping all versions and redeliveries."""
    return tidy(documents.filter(is_complete()))


def current_titles(
    documents: DataFrame, version: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the cleaned current version of each title."""
    # Clean first so the result stays partitioned by show_id for a downstream join.
    return latest_per_key(clean_titles(documents), ["show_id"], version)


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return each title's latest document, complete or not, trimmed and with missing fields null."""
    latest = latest_per_key(filter_with_show_id(documents), ["show_id"], VERSION_ORDER)
    return trim_text(markers_to_null(latest))


def explode_dimension_names(
    titles: DataFrame,
    keep: Sequence[str] = (),
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Explode list fields into one row per title, ``dimension`` and ``name`` in a single scan."""
    stack_args = ", ".join(f"'{dim.table}', {dim.list_field}" for dim in dimensions)
    stacked = titles.selectExpr(
        *keep, f"stack({len(dimensions)}, {stack_args}) AS (dimension, names)"
    )
    return stacked.select(
        *keep, "dimension", F.explode(list_items(F.col("names"))).alias("name")
    )


def read_added_dates(documents: DataFrame) -> DataFrame:
    """Parse ``date_added`` and report its status as ``parsed``, ``missing`` or ``invalid``."""
    status = F.when(is_missing("date_added"), "missing").when(
        F.isnull("date"), "invalid"
    )
    return documents.withColumn("date", parse_added_date(F.col("date_added"))).select(
        "raw_id",
        F.col("date").alias("date_added"),
        status.otherwise("parsed").alias("status"),
    )


def rejected_documents(documents: DataFrame) -> DataFrame:
    """Return incomplete documents with ``missing_fields`` and ``bad_date`` columns added."""
    rejection_reasons = {
        "missing_fields": matching_condition_names(
            {field: is_missing(field) for field in TITLE_FIELDS}
        ),
        "bad_date": ~is_missing("date_added")
        & parse_added_date(F.col("date_added")).isNull(),
    }
    return documents.filter(~is_complete()).withColumns(rejection_reasons)


def quarantine_incomplete(documents: DataFrame, target: Store) -> Release:
    """Publish every document to either ``complete_titles`` or ``quarantine``, dropping none."""
    return target.publish(
        {
            "complete_titles": documents.filter(is_complete()),
            "quarantine": rejected_documents(documents),
        }
    )
