"""Repair malformed field values when the intended value is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.dates import ADDED_DATE_FORMAT, parse_added_date, parse_date
from showloom.functions.missing import is_missing
from showloom.model import MOVIE, SERIES
from showloom.staging.profiling import MINUTES_PATTERN, SEASONS_PATTERN

# Unambiguous date formats accepted in addition to the source format.
FALLBACK_DATE_FORMATS = ("yyyy-MM-dd", "d MMMM yyyy")

# Replacement for a rating that was overwritten by the title's duration.
UNRATED = "Unrated"

_LENIENT_MINUTES_PATTERN = r"^([0-9]{1,4}(?:\.[0-9]{1,4})?) ?min\z"
_DATE_PREFIX_PATTERN = r"^([A-Za-z]+ [0-9]{1,2}, [0-9]{4}) "


def _normalize_show_type() -> Column:
    show_type = F.trim("show_type")
    canonical = F.when(F.lower(show_type) == MOVIE.lower(), MOVIE).when(
        F.lower(show_type) == SERIES.lower(), SERIES
    )
    return F.when(canonical != show_type, canonical).otherwise(F.col("show_type"))


def _normalize_date_added() -> Column:
    raw = F.col("date_added")
    prefix_date = parse_added_date(
        F.regexp_extract(F.trim(raw), _DATE_PREFIX_PATTERN, 1)
    )
    parsed = F.coalesce(prefix_date, parse_date(raw, FALLBACK_DATE_FORMATS))
    normalized = F.when(
        parse_added_date(raw).isNull(), F.date_format(parsed, ADDED_DATE_FORMAT)
    )
    return F.coalesce(normalized, raw)


def _repair_expressions() -> dict[str, Column]:
    rating = F.trim("rating")
    duration = F.trim("duration")
    rating_is_duration = rating.rlike(f"{MINUTES_PATTERN}|{SEASONS_PATTERN}")
    minutes = F.round(
        F.regexp_extract(duration, _LENIENT_MINUTES_PATTERN, 1).try_cast("decimal(8,4)")
    )
    needs_reformat = duration.rlike(_LENIENT_MINUTES_PATTERN) & ~duration.rlike(
        MINUTES_PATTERN
    )
    return {
        "show_type": _normalize_show_type(),
        "date_added": _normalize_date_added(),
        "rating": F.when(rating_is_duration, UNRATED).otherwise(F.col("rating")),
        "duration": F.when(is_missing("duration") & rating_is_duration, rating)
        .when(needs_reformat, F.concat(minutes.cast("string"), F.lit(" min")))
        .otherwise(F.col("duration")),
    }


def repair_documents(documents: DataFrame) -> DataFrame:
    """Repair malformed values in the documents. Run this before cleaning.

    Normalizes show type casing, converts dates to the source format, and rounds minutes to
    ``<n> min``. A duration found in ``rating`` is replaced with ``UNRATED`` and fills ``duration``
    if that is missing. No field is cleared, so a complete document stays complete.
    """
    return documents.withColumns(_repair_expressions())


def preview_repairs(documents: DataFrame) -> DataFrame:
    """Return one row per document and field that ``repair_documents`` would change.

    ``found`` holds the original value and ``mended`` holds the repaired value.
    """
    changes = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(field).alias("found"),
            value.alias("mended"),
        )
        for field, value in _repair_expressions().items()
    ]
    return documents.select("raw_id", F.inline(F.array(*changes))).filter(
        "NOT found <=> mended"
    )
