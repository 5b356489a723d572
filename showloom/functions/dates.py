"""Parsing of free-text dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source dates look like "March 4, 2019" or "Mar 04, 2019". Year 0 is not a valid calendar year.
ADDED_DATE_FORMAT = "MMMM d, yyyy"
SHORT_DATE_FORMAT = "MMM d, yyyy"
_ADDED_DATE_PATTERN = r"^[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse trimmed text with the first matching Spark date pattern, or return null."""
    return F.coalesce(*(F.try_to_date(F.trim(text), pattern) for pattern in formats))


def parse_added_date(text: Column) -> Column:
    """Parse a ``date_added`` string, returning null for other formats and invalid dates.

    The regex check is needed because the date formats alone accept signed years and days with too
    many digits, as well as trailing text under Spark's legacy parser policy.
    """
    trimmed = F.trim(text)
    is_short_month = F.substring(trimmed, 4, 1) == " "
    parsed_date = F.when(
        is_short_month, F.try_to_date(trimmed, SHORT_DATE_FORMAT)
    ).otherwise(F.try_to_date(trimmed, ADDED_DATE_FORMAT))
    return F.when(trimmed.rlike(_ADDED_DATE_PATTERN), parsed_date)


def month_index(date: Column) -> Column:
    """Return the number of months since year 0, for month arithmetic and window ranges."""
    return F.year(date) * 12 + F.month(date) - 1
