"""The catalogue's data model: table schemas, the four dimensions and the key constraints.

A title arrives as one flat record with comma-separated lists of people, genres and countries. The
warehouse stores its scalar fields in ``shows``. Each list is normalized into a dimension table of
keyed names (its members) and a bridge table that links shows to them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

KEY_PREFIX = "dt"
MOVIE = "Movie"
SERIES = "TV Show"

TITLE_FIELDS = (
    "show_id",
    "show_type",
    "title",
    "director",
    "cast_list",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)
SHOW_COLUMNS = (
    "show_id",
    "show_type",
    "title",
    "release_year",
    "date_added",
    "rating",
    "duration",
    "description",
)

# Source column names of the two fields that are renamed because they are SQL keywords.
SOURCE_NAMES = {"show_type": "type", "cast_list": "cast"}

# Sort key for the staged versions of a title; greater values are newer.
VERSION_ORDER = ("exported_at", "raw_id")


@dataclass(frozen=True)
class Dimension:
    """The warehouse tables and columns that store one list field of a title."""

    table: str
    bridge: str
    id_column: str
    name_column: str
    list_field: str
    array_column: str
    key_digits: int


DIRECTORS = Dimension(
    table="directors",
    bridge="rt_show_directors",
    id_column="director_id",
    name_column="director",
    list_field="director",
    array_column="directors",
    key_digits=5,
)
CASTING = Dimension(
    table="casting",
    bridge="rt_show_casting",
    id_column="actor_id",
    name_column="actor",
    list_field="cast_list",
    array_column="actors",
    key_digits=6,
)
GENRES = Dimension(
    table="genres",
    bridge="rt_show_genres",
    id_column="genre_id",
    name_column="genres",
    list_field="listed_in",
    array_column="genres",
    key_digits=3,
)
COUNTRIES = Dimension(
    table="countries",
    bridge="rt_show_countries",
    id_column="country_id",
    name_column="country",
    list_field="country",
    array_column="countries",
    key_digits=3,
)
DIMENSIONS = (DIRECTORS, CASTING, GENRES, COUNTRIES)

LIST_FIELDS = tuple(dim.list_field for dim in DIMENSIONS)
DIMENSION_TABLES = tuple(dim.table for dim in DIMENSIONS)
BRIDGE_TABLES = tuple(dim.bridge for dim in DIMENSIONS)

# In load order: every bridge table comes after the two tables it references.
WAREHOUSE_TABLES = (
    "shows",
    *(name for dim in DIMENSIONS for name in (dim.table, dim.bridge)),
)


@dataclass(frozen=True)
class ForeignKey:
    """A bridge table column that references the column of the same name in a parent table."""

    table: str
    column: str
    parent: str


PARENT_KEYS = {"shows": "show_id", **{dim.table: dim.id_column for dim in DIMENSIONS}}
PRIMARY_KEYS = {
    **{table: (column,) for table, column in PARENT_KEYS.items()},
    **{dim.bridge: ("show_id", dim.id_column) for dim in DIMENSIONS},
}
FOREIGN_KEYS = tuple(
    ForeignKey(dim.bridge, PARENT_KEYS[parent], parent)
    for dim in DIMENSIONS
    for parent in ("shows", dim.table)
)


def _build_schema(*columns: str, **types: DataType) -> StructType:
    """Build a schema whose columns are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


TITLE_SCHEMA = _build_schema(*TITLE_FIELDS, release_year=IntegerType())
DOCUMENT_SCHEMA = _build_schema(
    "raw_id", *TITLE_FIELDS, raw_id=LongType(), release_year=IntegerType()
)

SCHEMAS = {
    "csv_records": _build_schema(
        "record_id", "file_name", "record_text", record_id=LongType()
    ),
    "raw_titles": StructType(
        [
            *DOCUMENT_SCHEMA,
            StructField("exported_at", TimestampNTZType()),
            StructField("loaded_at", TimestampNTZType()),
        ]
    ),
    "corrections": _build_schema(
        "correction_id",
        "made_at",
        "target_table",
        "edit_kind",
        "row_key",
        "field_name",
        "new_value",
        correction_id=LongType(),
        made_at=TimestampNTZType(),
    ),
    "shows": _build_schema(
        *SHOW_COLUMNS, release_year=IntegerType(), date_added=DateType()
    ),
    **{dim.table: _build_schema(dim.id_column, dim.name_column) for dim in DIMENSIONS},
    **{dim.bridge: _build_schema("show_id", dim.id_column) for dim in DIMENSIONS},
}
