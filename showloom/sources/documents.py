"""Read staged documents from JSON files or any document store with a Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showloom.model import DOCUMENT_SCHEMA
from showloom.operators.cleaning import markers_to_null


@dataclass(frozen=True)
class Source:
    """A data source: a Spark format name, an optional path and reader options."""

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Load the source with the given schema, or with its own schema if none is given."""
        return spark.read.options(**self.options).load(self.path, self.format, schema)


def read_documents(
    spark: SparkSession, source: Source, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Read a collection with an explicit schema; missing fields and NaN objects become null.

    The source stores missing values in string fields as NaN objects. Declaring the field as a
    string makes Spark return those objects as raw JSON, which is then replaced with null.
    """
    return markers_to_null(source.read(spark, schema))
