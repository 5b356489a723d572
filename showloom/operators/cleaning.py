"""Schema-agnostic cleaning steps that apply to every string column of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from showloom.functions.literals import quote_identifier
from showloom.functions.missing import NAN_MARKERS, null_if_nan_marker
from showloom.functions.text import single_line, strip_blanks


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns, regardless of collation."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def map_text_columns(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to each string column in a single projection, preserving column order."""
    return df.withColumns(
        {name: transform(df[quote_identifier(name)]) for name in text_columns(df)}
    )


def markers_to_null(df: DataFrame, markers: Sequence[str] = NAN_MARKERS) -> DataFrame:
    """Replace strings that exactly match a missing-value marker with null."""
    return df.replace(list(markers), None)


def trim_text(df: DataFrame) -> DataFrame:
    """Remove leading and trailing spaces from all string columns."""
    return map_text_columns(df, F.trim)


def clean_text(df: DataFrame) -> DataFrame:
    """Convert missing-value markers to null, replace line breaks and trim whitespace.

    Line breaks are replaced before trimming; otherwise a trailing line break would leave a
    trailing space.
    """
    with_nulls = df.withColumns(
        {name: null_if_nan_marker(name) for name in text_columns(df)}
    )
    return map_text_columns(with_nulls, lambda text: strip_blanks(single_line(text)))


class TextTrimmer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Persistable Spark ML pipeline stage that applies ``trim_text``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return trim_text(dataset)
