"""Queries that load a folder of tables into scratch stores and return the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.model import CASTING, DIMENSIONS, SCHEMAS, WAREHOUSE_TABLES
from showloom.operators.frames import empty_frame, union_all
from showloom.plans import ingest, normalize
from showloom.sources.documents import Source
from showloom.sources.folder import TableFolder
from showloom.sources.scratch import materialize, scratch_path
from showloom.sources.store import Release, Store
from showloom.staging.titles import current_titles
from showloom.warehouse.links import show_names_with, with_name_lists


def _build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Release:
    source = Source("parquet", TableFolder(spark, data_dir).path("raw_titles"))
    return normalize.normalize(source, Store.scratch(spark, "warehouse"))


def ingest_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV records twice and return the staging table. The second load is a no-op."""
    records = TableFolder(spark, data_dir)["csv_records"]
    target = Store.scratch(spark, "staging")
    ingest.ingest(records, target)
    ingest.ingest(records, target)
    staged = target.current()
    if ingest.STAGING not in staged:
        return ingest.accepted_records(ingest.parse_records(records.limit(0)))
    return staged[ingest.STAGING]


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the staged titles, and return each show with its dimension values."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    return with_name_lists(warehouse["shows"], warehouse, DIMENSIONS)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load between the actor dimension and its bridge, resume it and return the casts."""
    titles = current_titles(TableFolder(spark, data_dir)["raw_titles"])
    root = scratch_path(spark, "warehouse")
    normalize.load_resumably(titles, Store(spark, root), up_to=CASTING.table)
    warehouse = normalize.load_resumably(titles, Store(spark, root))
    return show_names_with(warehouse, CASTING, "title").select(
        "show_id", "title", "actor"
    )
