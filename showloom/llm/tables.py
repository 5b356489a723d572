"""Schemas and helpers for the corpus tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{corpus_dir}/{name}.parquet"
    )


def sparing_extra_columns(stage: Stage) -> Stage:
    """Wrap a pipeline stage so that it returns exactly its input columns.

    Columns outside the ``documents`` schema pass through under temporary aliases, so their values
    are preserved even if their names collide with an operator's output columns.
    """
    schema_cols = {field.split()[0] for field in TABLE_SCHEMAS["documents"].split(",")}

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [
            name if name in schema_cols else f"extra_{i}"
            for i, name in enumerate(docs.columns)
        ]
        return stage(spark, docs.toDF(*names), sf_dir).select(names).toDF(*docs.columns)

    return wrapper
