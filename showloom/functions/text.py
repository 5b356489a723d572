"""Expressions for whitespace cleanup, word extraction and text normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def single_line(text: Column) -> Column:
    """Replace each run of CR and LF characters with a single space."""
    # Most text has no line break, and checking for one is much cheaper than the regex replacement.
    has_break = F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r"))
    return F.call_function(
        "if", has_break, F.regexp_replace(text, r"[\r\n]+", " "), text
    )


def strip_blanks(text: Column) -> Column:
    """Strip surrounding spaces, tabs and non-breaking spaces; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(" \t\xa0"))


def fold_case_and_spacing(text: Column) -> Column:
    """Normalize text for comparison: lowercase, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n\xa0]+", " "))


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove non-spacing marks.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. The UDF is nested so that
    it is pickled by value and executors do not need this package installed.
    """

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    return F.regexp_replace(decompose(text), r"\p{Mn}", "")


def words(text: Column) -> Column:
    """Extract the distinct lowercased words from text in any Unicode script."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
