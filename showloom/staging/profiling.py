"""Data profiling and quality checks to run on staged documents before loading them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.dates import parse_added_date
from showloom.functions.lists import matching_condition_names
from showloom.functions.missing import is_nan_marker, is_missing, null_if_nan_marker
from showloom.model import MOVIE, SERIES, TITLE_FIELDS, VERSION_ORDER
from showloom.operators.cleaning import markers_to_null, trim_text
from showloom.operators.frames import constant_rows, deduplicate_with_counts, union_all
from showloom.staging.titles import filter_with_show_id, is_complete, list_field_items

EARLIEST_RELEASE_YEAR = 1900

MINUTES_PATTERN = r"^[0-9]{1,9} min\z"
SEASONS_PATTERN = r"^[0-9]{1,9} Seasons?\z"


def preview(
    documents: DataFrame, rows: int = 5, report: Callable[[str], None] = print
) -> DataFrame:
    """Report the schema and return the first ``rows`` raw documents, ordered by ``raw_id``."""
    report(documents.schema.treeString())
    return documents.select("raw_id", *TITLE_FIELDS).orderBy("raw_id").limit(rows)


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return missing-value counts, cardinality, maximum length and mode for each field.

    All metrics are derived from one table of value counts, so the documents are scanned once.
    """
    string_df = documents.withColumn(
        "release_year", F.col("release_year").cast("string")
    )
    unpivoted = string_df.unpivot([], list(TITLE_FIELDS), "field_name", "value")
    value_counts = deduplicate_with_counts(unpivoted, "rows")
    zero_counts = constant_rows(
        documents.sparkSession,
        "field_name string, rows bigint",
        ({"field_name": field, "rows": 0} for field in TITLE_FIELDS),
    )
    value, row_count = F.col("value"), F.col("rows")
    is_present = ~is_missing("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        union_all([value_counts, zero_counts])
        .groupBy("field_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(is_nan_marker("value")).alias("marker_rows"),
            count_rows_where(F.trim(value) == "").alias("blank_rows"),
            F.count_if(is_present).alias("distinct_values"),
            F.max(F.when(is_present, F.length(value))).alias("max_length"),
            F.min_by(value, F.when(is_present, F.struct(-row_count, value))).alias(
                "top_value"
            ),
            F.max(F.when(is_present, row_count).otherwise(0)).alias("top_rows"),
        )
    )


def find_rule_violations(documents: DataFrame) -> DataFrame:
    """Return one row per document and violated validation rule.

    A rule that depends on a missing field evaluates to null and does not count as a violation.
    """
    show_type = F.col("show_type")
    release_year = F.col("release_year")
    in_minutes = F.col("duration").rlike(MINUTES_PATTERN)
    in_seasons = F.col("duration").rlike(SEASONS_PATTERN)
    rules = {
        "unknown_type": ~show_type.isin(MOVIE, SERIES),
        "bad_duration": ~(in_minutes | in_seasons),
        "wrong_unit": ((show_type == MOVIE) & in_seasons)
        | ((show_type == SERIES) & in_minutes),
        "duration_in_rating": F.col("rating").rlike(
            f"{MINUTES_PATTERN}|{SEASONS_PATTERN}"
        ),
        "implausible_year": ~release_year.between(
            EARLIEST_RELEASE_YEAR, F.year("exported_at")
        ),
        "added_before_release": F.year(parse_added_date(F.col("date_added")))
        < release_year,
    }
    cleaned = trim_text(markers_to_null(documents))
    return cleaned.select(
        "raw_id", F.explode(matching_condition_names(rules)).alias("rule")
    )


def cleaning_loss(documents: DataFrame) -> DataFrame:
    """Compute the fraction of titles with no complete document, by type and release year."""
    group_key = F.struct(
        F.trim(null_if_nan_marker("show_type")).alias("show_type"), "release_year"
    )
    titles = (
        filter_with_show_id(documents.withColumn("complete", is_complete()))
        .groupBy("show_id")
        .agg(
            F.max_by(group_key, F.struct(*VERSION_ORDER)).alias("newest"),
            F.bool_or("complete").alias("survives"),
        )
    )
    return (
        titles.select("newest.*", "survives")
        .groupBy("show_type", "release_year")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(~F.col("survives")).alias("lost_titles"),
        )
        .withColumn("loss_rate", F.col("lost_titles") / F.col("titles"))
    )


def frequent_items(documents: DataFrame, field: str, min_support: float) -> DataFrame:
    """Return each ``item`` of a list field found in at least a ``min_support`` share of documents.

    The ``rows`` count is exact. Map-side partial aggregation makes the most frequent items the
    cheapest to shuffle.
    """
    items = documents.select(F.explode(list_field_items(field)).alias("item"))
    counts = items.groupBy("item").agg(F.count("*").alias("rows"))
    return counts.filter(
        F.col("rows") / documents.agg(F.count("*")).scalar() >= min_support
    )
