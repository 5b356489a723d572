"""Title versioning: deduplication, backfilling of missing fields and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showloom.functions.lists import matching_condition_names
from showloom.model import TITLE_FIELDS, VERSION_ORDER
from showloom.operators.cleaning import markers_to_null, trim_text
from showloom.operators.joins import MIN_HOT_ROWS
from showloom.operators.ordered import OrderedGroups, apply_group_windows
from showloom.operators.ranking import latest_per_key
from showloom.sources.scratch import materialize
from showloom.staging.titles import filter_with_show_id, is_complete

VALUE_FIELDS = tuple(field for field in TITLE_FIELDS if field != "show_id")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on the title fields, keeping the lowest ``raw_id`` and a ``copies`` count."""
    deduplicated = documents.groupBy(*TITLE_FIELDS).agg(
        F.min("raw_id").alias("raw_id"), F.count("*").alias("copies")
    )
    return deduplicated.select("raw_id", *TITLE_FIELDS, "copies")


def backfill(documents: DataFrame) -> DataFrame:
    """Return one row per title with the latest non-missing value of each field.

    ``filled_fields`` counts the fields missing from the latest document and filled from older ones.
    """
    cleaned = filter_with_show_id(documents).transform(markers_to_null)
    version_key = F.struct(*VERSION_ORDER)
    non_null_count = F.expr(
        " + ".join(f"INT({field} IS NOT NULL)" for field in VALUE_FIELDS)
    )
    latest_values = [
        F.max_by(field, F.when(F.isnotnull(field), version_key)).alias(field)
        for field in VALUE_FIELDS
    ]
    merged = cleaned.groupBy("show_id").agg(
        *latest_values,
        F.max_by(non_null_count, version_key).alias("_present_in_newest"),
    )
    filled_count = non_null_count - F.col("_present_in_newest")
    return merged.select(*TITLE_FIELDS, filled_count.alias("filled_fields"))


def version_history(
    documents: DataFrame, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with the field values and validity period of each title version.

    A complete document starts a new version if any trimmed field differs from the previous export.
    A redelivery therefore creates no version, but reverting to earlier values does. ``valid_to``
    is null for the latest version, and ``changed_fields`` is empty for the first.
    """
    cleaned = trim_text(documents.filter(is_complete())).select(
        *VERSION_ORDER, *TITLE_FIELDS
    )
    previous = F.col("_before")

    def filter_changed_rows(lagged: DataFrame) -> DataFrame:
        changed_fields = matching_condition_names(
            {field: F.col(field) != previous[field] for field in VALUE_FIELDS}
        )
        changed_rows = lagged.filter(~previous.eqNullSafe(F.struct(*VALUE_FIELDS)))
        return changed_rows.withColumn("changed_fields", changed_fields).drop("_before")

    def build_versions(deliveries: OrderedGroups) -> OrderedGroups:
        return (
            deliveries.lag(F.struct(*VALUE_FIELDS), "_before")
            .transform(filter_changed_rows)
            .row_number("version")
            .lead(F.col("exported_at"), "valid_to")
        )

    return apply_group_windows(
        cleaned, ["show_id"], VERSION_ORDER, build_versions, min_hot_rows
    ).select(
        "show_id",
        F.col("version").cast("int"),
        "raw_id",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        "changed_fields",
        *VALUE_FIELDS,
    )


def month_end_ratings(documents: DataFrame) -> DataFrame:
    """Count titles per rating at the end of each month that has complete documents.

    To avoid replicating titles across months, each title emits a +1 delta for its new rating and
    a -1 delta for its previous one. Only the running totals of these deltas are forward-filled.
    """
    ratings = documents.filter(is_complete()).select(
        *VERSION_ORDER,
        F.trim("show_id").alias("show_id"),
        F.trim("rating").alias("rating"),
        F.trunc(F.to_date("exported_at"), "month").alias("month"),
    )
    latest_per_month = latest_per_key(ratings, ["show_id", "month"], VERSION_ORDER)
    previous_rating = F.lag("rating").over(
        Window.partitionBy("show_id").orderBy("month")
    )
    delta_pair = F.array(
        F.struct("rating", F.lit(1).alias("move")),
        F.struct(F.col("previous").alias("rating"), F.lit(-1).alias("move")),
    )
    deltas = materialize(
        latest_per_month.withColumn("previous", previous_rating)
        .select("month", F.inline(delta_pair))
        .dropna()
        .groupBy("rating", "month")
        .agg(F.sum("move").alias("move")),
        "rating-moves",
    )
    rating_window = Window.partitionBy("rating").orderBy("month")
    running_totals = deltas.withColumns(
        {
            "num_shows": F.sum("move").over(rating_window),
            "until": F.lead("month").over(rating_window),
            "months": deltas.agg(F.collect_set("month")).scalar(),
        }
    )
    start, end = F.col("month"), F.col("until")
    snapshot_months = F.filter(
        "months", lambda month: (month >= start) & (end.isNull() | (month < end))
    )
    return running_totals.filter(F.col("num_shows") > 0).select(
        F.explode(snapshot_months).alias("snapshot_month"), "rating", "num_shows"
    )
