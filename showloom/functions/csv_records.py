"""Strict RFC 4180 validation of CSV records stored in a string column.

``from_csv`` tolerates unclosed and stray quotes and rewrites line breaks inside fields, which makes
it unsuitable for loads that must quarantine malformed records and leave valid ones unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent a missing value in the source CSV files.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_record(record: Column) -> Column:
    """Split a record into an array of fields, keeping quotes. Stop at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def is_well_formed(record: Column, fields: Column) -> Column:
    """Check whether ``split_record`` parsed the entire record.

    This holds when quotes only enclose whole fields and all line breaks are inside quotes.
    """
    return F.array_join(fields, ",") == record


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_unknown(text: Column) -> Column:
    """Convert empty strings and ``NULL_TOKENS`` to null, leaving other values unchanged."""
    return F.when(~text.isin("", *NULL_TOKENS), text)
